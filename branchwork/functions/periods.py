"""Arithmetic on period ids, which are a year followed by a two-digit number from 1 to 12."""

PERIODS_PER_YEAR = 12

# Sequential period index that is continuous across years and preserves id order. An invalid id, such as 202113, gets
# the index of the last valid period before it.
PERIOD_INDEX = f"floor(periodo / 100) * {PERIODS_PER_YEAR} + least(pmod(periodo, 100), {PERIODS_PER_YEAR})"


def period_index(period: int) -> int:
    year, period_num = divmod(period, 100)
    return year * PERIODS_PER_YEAR + min(period_num, PERIODS_PER_YEAR)


def next_period(period: int) -> int:
    year, period_num = divmod(period, 100)
    if not 1 <= period_num <= PERIODS_PER_YEAR:
        raise ValueError(f"{period} is not a period.")
    return period + 1 if period_num < PERIODS_PER_YEAR else (year + 1) * 100 + 1
