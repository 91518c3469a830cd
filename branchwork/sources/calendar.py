"""The period calendar: valid periods, their order and their closing dates."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.sources.catalog import Source, read_table
from branchwork.sources.tables import CALENDAR

# Default periods, used when a job's caller doesn't specify any.
OPEN_PERIOD = 202207
CLOSED_PERIOD = 202206
CUTOFF_PERIOD = 202205

# Sanity limit: at twelve periods a year, no valid calendar has more rows than this.
MAX_PERIODS = 10_000


@dataclass(frozen=True, order=True)
class Period:
    id: int
    start: date
    end: date
    deadline: date


@dataclass(frozen=True)
class Calendar:
    """All periods in ascending order. They are inlined in query plans as literals, so lookups need no join."""

    periods: tuple[Period, ...]

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> "Calendar":
        rows = read_table(spark, source, CALENDAR).head(MAX_PERIODS + 1)
        if len(rows) > MAX_PERIODS:
            raise ValueError(f"{CALENDAR.name} has more than {MAX_PERIODS} periods.")
        periods = (
            Period(period, start, end, end + timedelta(grace_days))
            for start, end, period, _, grace_days in rows
        )
        return cls(tuple(sorted(periods)))

    def open_period(self, day: date) -> int:
        """Return the latest period that contains ``day``."""
        for period in reversed(self.periods):
            if period.start <= day <= period.end:
                return period.id
        raise LookupError(f"No period holds {day}.")

    def closed_period(self, day: date) -> int:
        """Return the latest period that ended before ``day``."""
        for period in reversed(self.periods):
            if period.end < day:
                return period.id
        raise LookupError(f"No period ended before {day}.")

    def with_ordinal(self, df: DataFrame) -> DataFrame:
        """Keep rows with a valid ``periodo`` and add its ``ordinal``, a 1-based index that continues across years."""
        ordinal_expr = f"CAST(array_position({self._ids}, periodo) AS int) AS ordinal"
        return df.selectExpr("*", ordinal_expr).filter("ordinal > 0")

    def period(self, ordinal: str = "ordinal") -> Column:
        """Return the period ID for the given ordinal."""
        return expr(f"element_at({self._ids}, {ordinal})")

    def deadline(self, ordinal: str = "ordinal") -> Column:
        """Return the posting deadline (inclusive) of the period with the given ordinal."""
        date_literals = ", ".join(
            f"DATE '{period.deadline}'" for period in self.periods
        )
        return expr(
            f"element_at(CAST(array({date_literals}) AS array<date>), {ordinal})"
        )

    @property
    def _ids(self) -> str:
        return f"CAST(array({', '.join(str(period.id) for period in self.periods)}) AS array<int>)"
