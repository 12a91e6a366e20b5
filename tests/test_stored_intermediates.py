"""Intermediate tables: what is discarded, and what may not be."""

import os

import pytest

from barhouse.operators.sizing import discard, materialize


def test_discard_takes_only_what_materialize_stored(spark, scratch):
    stored = materialize(spark.range(5).repartition(2, "id"))
    folder = os.path.dirname(stored.inputFiles()[0].removeprefix("file://"))
    assert sorted(r.id for r in stored.collect()) == list(range(5))
    discard(stored)
    assert not os.path.exists(folder)
    with pytest.raises(KeyError):
        discard(stored)

    spark.range(3).write.parquet(f"{scratch}/given")
    with pytest.raises(KeyError):
        discard(spark.read.parquet(f"{scratch}/given"))
    assert os.path.exists(f"{scratch}/given")
