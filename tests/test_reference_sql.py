"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tapeworks.plans import jobs


def test_approximate_percentiles_within_rank_error(spark, sf001):
    from tapeworks.plans.profiles import PERCENTILE_COLUMNS, PERCENTILES, _depth_values
    from tapeworks.plans.tapeset import TapeSet

    depths = sorted(r.depth for r in _depth_values(TapeSet(spark, sf001, gate=False)).collect())
    n = len(depths)
    row = jobs.depth_percentiles_approx(spark, sf001).first()
    assert row.depth_rows == n and row.above_40000 == sum(1 for d in depths if d > 40000)
    for p, name in zip(PERCENTILES, PERCENTILE_COLUMNS):
        value = row[name]
        assert value in depths
        below = sum(1 for d in depths if d < value)
        at_or_below = sum(1 for d in depths if d <= value)
        assert below <= p * n + 0.001 * n and at_or_below >= p * n - 0.001 * n
