"""Physical plans: no Python on record paths, no window over a whole file, pushed-down filters."""

import pytest

from tapeworks.plans import jobs

RECORD_JOBS = [
    "stamp_production_records",
    "stamp_wellbore_records",
    "production_reports",
    "wellbore_completions",
    "wells",
    "oil_production",
    "production_by_month_district",
    "wells_per_lease",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RECORD_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_hierarchy_window_is_blocked(spark, sf001):
    plan = _plan(jobs.stamp_wellbore_records(spark, sf001))
    assert "SinglePartition" not in plan
    assert "__hier_block" in plan


def test_prefix_filter_reaches_the_scan(spark, sf001):
    df = jobs.scan_record_prefix(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(record_index), LessThan(record_index,100000)]" in plan


def test_first_rows_is_a_top_k(spark, sf001):
    from pyspark.sql import functions as F

    from tapeworks.operators.profiling import first_rows, frequency_table

    counts = frequency_table(jobs.wellbore_roots(spark, sf001), "orig_compl_year")
    top = first_rows(counts, 10, F.desc("count"), "value")
    assert "TakeOrderedAndProject" in _plan(top)
    rows = top.collect()
    assert len(rows) == 10 and rows == sorted(rows, key=lambda r: (-r["count"], r["value"]))
