"""Measure text, bar times and the labels the marts print."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable measure: optional sign, digits with an optional fraction (or a bare
# fraction), after surrounding white space is removed.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A character that a usable measure never holds, white space around it included.
NOT_IN_DECIMAL_TEXT = r"[^0-9.+\- \t\n\r\f]"

BAR_MINUTES = 15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\r\f"


def strip_space(c) -> Column:
    """Text with leading and trailing white space (spaces, tabs, line breaks) removed."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def is_decimal_text(c) -> Column:
    """True when the trimmed text is a finite decimal number; NULL text gives false."""
    return F.coalesce(strip_space(c).rlike(DECIMAL_TEXT), F.lit(False))


def measure_value(c) -> Column:
    """Measure text as a double: trimmed text read as a decimal number, else NULL.

    NULL, "", "None", "NaN", "-", "n/a" and other non-numbers all give NULL, so
    one bad bar never fails a whole job.  The cast ignores surrounding white space
    and rejects misplaced signs and points itself; it only needs to be kept from
    exponents, names such as "NaN" and type suffixes, all of which hold a letter.
    """
    return F.when(~_col(c).rlike(NOT_IN_DECIMAL_TEXT), _col(c).try_cast("double"))


def bar_day(c) -> Column:
    """Calendar day of a zone-less bar time; a 00:00 bar belongs to its new day."""
    return F.to_date(_col(c))


def day_start(c) -> Column:
    """The bar's calendar day as a zone-less midnight timestamp."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def interval_label(c, minutes: int = BAR_MINUTES) -> Column:
    """"HH:MM:SS - HH:MM:SS" from ``t - minutes`` to ``t``: the stamp marks the bar's end.

    A 00:00 bar reads "23:45:00 - 00:00:00"; NULL time gives NULL.
    """
    t = _col(c)
    start = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))
    return F.concat(F.date_format(start, "HH:mm:ss"), F.lit(" - "), F.date_format(t, "HH:mm:ss"))


def percent_change(open_col, close_col) -> Column:
    """close / open * 100 - 100, NULL when either is NULL or open is 0."""
    o, c = _col(open_col), _col(close_col)
    return F.when(o != 0, c / o * 100 - 100)


def date_pair_label(previous, latest) -> Column:
    """"YYYY-MM-DD - YYYY-MM-DD", older first; only the latest when there is no previous."""
    return F.concat_ws(
        " - ", F.date_format(_col(previous), "yyyy-MM-dd"), F.date_format(_col(latest), "yyyy-MM-dd")
    )


def micros(c) -> Column:
    """Microseconds since the epoch of a zone-less time, for tie-breaking orderings."""
    return F.unix_micros(_col(c).cast("timestamp"))


def view_name(symbol) -> Column:
    """Name of a symbol's fact view: core_<lower-case symbol>_curdata."""
    return F.concat(F.lit("core_"), F.lower(_col(symbol)), F.lit("_curdata"))


def safe_view_name(symbol) -> Column:
    """View name with every character outside a-z, 0-9 and _ replaced by _."""
    return F.regexp_replace(view_name(symbol), r"[^a-z0-9_]", "_")
