"""Exact sums of points and amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from branchwork.sources.tables import TOTAL_TYPE


def total(amount: str, where: str | None = None) -> Column:
    """Sum ``amount``, optionally filtered by the ``where`` condition. Nulls and empty sums count as 0."""
    value_expr = f"if({where}, {amount}, NULL)" if where else amount
    return expr(f"CAST(coalesce(sum({value_expr}), 0) AS {TOTAL_TYPE})")
