"""Adding up numpy arrays of fixed size from all tasks, without sending every task's array to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PART = 8192  # numbers in one row


def _add(parts: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(p, np.float32) for p in parts["numbers"]], axis=0, dtype=np.float64)
    return pd.DataFrame({"part": parts["part"].iloc[:1], "numbers": [total.astype(np.float32).tobytes()]})


def summed_array(rows: DataFrame, task_array: Callable[[Iterable[pd.DataFrame]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all tasks of ``task_array(batches)``, an array of ``size`` numbers; zeros without rows."""

    def parts(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        numbers = np.asarray(task_array(batches), np.float32)
        for part, at in enumerate(range(0, size, PART)):
            yield pd.DataFrame({"part": [part], "numbers": [numbers[at : at + PART].tobytes()]})

    schema = "part int, numbers binary"
    total = np.zeros(size, np.float32)
    for row in rows.mapInPandas(parts, schema).groupBy("part").applyInPandas(_add, schema).collect():
        numbers = np.frombuffer(row["numbers"], np.float32)
        total[row["part"] * PART : row["part"] * PART + len(numbers)] = numbers
    return total
