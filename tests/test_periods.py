"""Arithmetic on period ids."""

import pytest

from branchwork.functions.periods import next_period


def test_next_period_rolls_over_at_year_end():
    assert [next_period(period) for period in (202111, 202112, 202201)] == [
        202112,
        202201,
        202202,
    ]


@pytest.mark.parametrize("period", [202100, 202113])
def test_next_period_rejects_invalid_month(period):
    with pytest.raises(ValueError, match="not a period"):
        next_period(period)
