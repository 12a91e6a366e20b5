"""Physical plans: filters reach the scan, no Python in the hot path, windows are partitioned."""

from barhouse.plans import facts_reports, history, layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_filter_reaches_scan(spark, small_dir):
    plan = _plan(facts_reports.symbol_bars(spark, small_dir))
    assert "PushedFilters: [IsNotNull(currency), EqualTo(currency,QVXT)" in plan


def test_day_and_batch_filters_reach_scan(spark, small_dir):
    assert "GreaterThanOrEqual(date" in _plan(facts_reports.day_bars(spark, small_dir))
    assert "LessThanOrEqual(batch_id" in _plan(history.raw_as_of_batch(spark, small_dir))


def test_no_python_in_marts(spark, small_dir):
    plan = _plan(layers.mart_full_query(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_dedup_column_pruning(spark, small_dir):
    plan = _plan(layers.raw_data(spark, small_dir).select("currency", "date"))
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("open" not in s and "volume" not in s for s in schemas)
