"""The core layer: symbol dimension and typed bar facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.functions.measures import measure_value
from barhouse.operators.ordinal import global_ordinal, ordinal_within


def first_appearance(raw: DataFrame) -> DataFrame:
    """One row per symbol text with the smallest (batch_id, index) among its rows.

    Positions are compared in two steps, since Spark finds the least number of a group by hashing but has
    to sort all rows for the least pair.
    """
    batches = raw.where(F.col("currency").isNotNull()).groupBy("currency", "batch_id").agg(F.min("index").alias("index"))
    return batches.groupBy("currency").agg(F.min(F.struct("batch_id", "index")).alias("first"))


def symbol_dimension(raw: DataFrame) -> DataFrame:
    """Dense ids from 0 for the symbols of raw_data, in order of first appearance.

    Symbols are exact text.  Ids follow scan order, so they may change when a load
    adds rows earlier in (batch_id, index) order; the dimension and the facts are
    therefore always rebuilt together.
    """
    return number_symbols(first_appearance(raw))


def number_symbols(firsts: DataFrame) -> DataFrame:
    """The dimension from each symbol's first position (``currency``, ``first``)."""
    numbered = global_ordinal(firsts, "cur_id", [F.col("first.batch_id"), F.col("first.index")])
    return numbered.select("cur_id", F.col("currency").alias("cur_name"))


def typed_bars(raw: DataFrame, dim: DataFrame, keep_text: bool = False) -> DataFrame:
    """raw_data rows of known symbols with their cur_id and measures as doubles.

    With ``keep_text`` the original measure text is kept as ``<measure>_text`` for
    text-order comparisons.
    """
    bars = raw.where(F.col("currency").isNotNull())
    joined = bars.join(dim.withColumnRenamed("cur_name", "currency"), "currency")
    cols = [
        "batch_id",
        "index",
        "cur_id",
        F.col("currency").alias("cur_name"),
        "date",
        *[measure_value(m).alias(m) for m in S.MEASURES],
    ]
    if keep_text:
        cols += [F.col(m).alias(f"{m}_text") for m in S.MEASURES]
    return joined.select(*cols)


def number_facts(bars: DataFrame) -> DataFrame:
    """Add ``id``: a symbol's rows numbered from 0 in (batch_id, index) order.

    Numbering runs per (symbol, batch) and is shifted by the sizes of the
    symbol's earlier batches, so a symbol holding a third of the log is still
    spread over many tasks.
    """
    return ordinal_within(bars, "id", ["cur_id"], "batch_id", [F.col("batch_id"), F.col("index")])


def core_facts(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Typed facts (``schemas.CORE_FACTS``) of raw_data given its dimension."""
    return number_facts(typed_bars(raw, dim)).select(*S.CORE_FACTS.fieldNames())
