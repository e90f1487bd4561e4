"""Tests for computing the same seasonal means without an extra sort by phase when the period is short."""

import numpy as np
import pytest
from tests.test_scaling import get_physical_plan
from tillcast.plans import diagnostics, series


@pytest.mark.parametrize(
    "job", [diagnostics.residual_outliers, diagnostics.seasonal_decomposition]
)
def test_weekly_decomposition_has_same_sort_count_as_rolling_stats(
    spark, awkward_dir, job
):
    job_sort_count, rolling_sort_count = (
        get_physical_plan(query(spark, awkward_dir)).count("Sort [")
        for query in (job, series.rolling_stats)
    )
    assert job_sort_count == rolling_sort_count
