"""Decoding of landed quote responses.

A response is a JSON object with a metadata object and a series object that maps
each bar time to five measure fields.  Parsing uses a declared schema; the
series is exploded with its document position, so a repeated bar time yields
two rows and the later one wins in deduplication.  Unquoted measures keep the
text they have in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barhouse import schemas as S

BAR_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Reasons a payload cannot be loaded, in the order they are tested.
NOT_JSON = "not_json"
NO_SERIES = "no_series"
NO_SYMBOL = "no_symbol"
BAD_BAR = "bad_bar"

# A measure that is a bare JSON number; quoted before parsing, so that it is never reformatted.
_BARE_MEASURE = (
    '("(?:' + "|".join(f.replace(".", r"\.") for f in S.SERIES_FIELDS) + r')"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)

# Cheap test for text that may hold such a number; most responses quote everything.
_MAYBE_BARE = r":\s*-?[0-9][^:]*?[,}]"

_FIELD_NAMES = dict(zip(S.MEASURES, S.SERIES_FIELDS))


def bar_time(key) -> Column:
    """Series key read as a zone-less yyyy-MM-dd HH:mm:ss time; NULL when it is not one."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.rlike(BAR_TIME_TEXT), k.try_cast("timestamp_ntz"))


def _entry_is_bad(entry: Column) -> Column:
    any_missing = bar_time(entry["key"]).isNull()
    for f in S.SERIES_FIELDS:
        any_missing = any_missing | entry["value"][f].isNull()
    return any_missing


def decode(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (metadata and series entries), ``symbol`` and ``reason`` (NULL when loadable).

    Each body is parsed once, as the only element of an array: text after the object would make more than
    one element, or no array at all.  A series with an entry that is no object comes out as NULL, so only
    bodies without a series are looked at again, to tell a bad entry from a missing series.
    """
    quoted = F.when(F.col("body").rlike(_MAYBE_BARE), F.regexp_replace("body", _BARE_MEASURE, '$1"$2"')).otherwise(F.col("body"))
    parsed = payloads.withColumn("_all", F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), ArrayType(S.PAYLOAD_JSON)))
    first = F.when(F.size("_all") == 1, F.element_at("_all", 1))
    series = F.map_entries(first[S.SERIES_KEY])
    loose = F.from_json("body", S.LOOSE_PAYLOAD_JSON)[S.SERIES_KEY]
    opened = parsed.withColumn("doc", F.when(first.isNotNull(), F.struct(first[S.META_KEY].alias(S.META_KEY), series.alias(S.SERIES_KEY)))).drop("_all")
    series, symbol = F.col("doc")[S.SERIES_KEY], F.col("doc")[S.META_KEY][S.SYMBOL_KEY]
    reason = (
        F.when(F.col("doc").isNull(), F.lit(NOT_JSON))
        .when(series.isNull() & F.when(series.isNull(), loose.isNull()), F.lit(NO_SERIES))
        .when(symbol.isNull(), F.lit(NO_SYMBOL))
        .when(series.isNull() | F.exists(series, _entry_is_bad), F.lit(BAD_BAR))
    )
    return opened.withColumn("symbol", symbol).withColumn("reason", reason)


def _exploded(decoded: DataFrame, columns: list[str], explode) -> DataFrame:
    # Entries of rejected payloads are blanked rather than filtered out: a filter would move below
    # the parsing and parse every body a second time.
    entries = F.when(F.col("reason").isNull(), F.col("doc")[S.SERIES_KEY])
    rows = decoded.select(*columns, F.col("symbol").alias("currency"), explode(entries).alias("position", "entry"))
    return rows.select(
        *columns,
        F.col("position").cast("bigint").alias("position"),
        bar_time("entry.key").alias("date"),
        "currency",
        *[F.col("entry.value")[field].alias(m) for m, field in _FIELD_NAMES.items()],
    )


def flatten(decoded: DataFrame) -> DataFrame:
    """One row per series entry of every loadable payload, in document order.

    Output follows ``schemas.PAYLOAD_BARS``: request_seq, batch_id, position,
    date, currency (the response's own symbol text) and the five measures as text.
    """
    return _exploded(decoded, ["request_seq", "batch_id"], F.posexplode)


def flatten_all(decoded: DataFrame) -> DataFrame:
    """Like ``flatten``, with one more row (NULL position) for every payload without entries or with a ``reason``."""
    rejected = decoded.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    return _exploded(rejected, S.QUARANTINE.fieldNames(), F.posexplode_outer)
