"""Bar-level helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.functions.measures import measure_value


def typed(raw: DataFrame) -> DataFrame:
    """raw_data rows of known symbols with ``cur_name`` and doubles, without dimension ids.

    Every non-NULL symbol is in the dimension, so reports that need no ids skip
    the dimension join entirely.
    """
    return raw.where(F.col("currency").isNotNull()).select(
        "batch_id", "index", F.col("currency").alias("cur_name"), "date", *[measure_value(m).alias(m) for m in S.MEASURES]
    )


def unpivot_measures(df: DataFrame, ids: list[str], value_name: str = "raw_text") -> DataFrame:
    """One row per input row and measure: ``measure`` names it, ``value_name`` holds its value."""
    return df.unpivot(ids, list(S.MEASURES), "measure", value_name)
