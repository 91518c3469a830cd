"""Tests comparing approximate aggregations with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from branchwork.definitions import load_sql_definition
from branchwork.reports.estimates import (
    approx_earner_reach,
    approx_income_quantiles,
    approx_rolling_sellers,
)
from tests.support import run_sql, get_sample_dir


@pytest.fixture(params=["sample", "unruly", "empty"])
def source(request):
    return (
        get_sample_dir("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def query_values_by_key(source, query_name):
    return {
        (key1, key2): value
        for key1, key2, value in run_sql(source, load_sql_definition(query_name))[1]
    }


@pytest.mark.parametrize(
    "job, sql",
    [
        (approx_earner_reach, "exact_earner_reach"),
        (approx_rolling_sellers, "exact_rolling_sellers"),
    ],
)
def test_distinct_counts_are_within_three_percent(spark, source, job, sql):
    exact_counts = query_values_by_key(source, sql)
    for *key, estimate in job(spark, source).collect():
        assert estimate == pytest.approx(exact_counts.pop(tuple(key)), rel=0.03, abs=1)
    assert not exact_counts


def test_quantiles_are_observed_incomes_within_rank_tolerance(either_spark, source):
    incomes_by_group = query_values_by_key(source, "sorted_incomes")
    for period, rank, earner_count, *quantiles in approx_income_quantiles(
        either_spark, source
    ).collect():
        incomes = incomes_by_group.pop((period, rank))
        assert earner_count == len(incomes)
        for probability, income in zip([0.5, 0.9, 0.99], quantiles):
            assert income in incomes
            assert bisect_right(incomes, income) >= (probability - 0.002) * earner_count
            assert bisect_left(incomes, income) <= (probability + 0.002) * earner_count
    assert not incomes_by_group
