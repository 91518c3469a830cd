"""Ledger payment codes."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Codes that pay a leader on a descendant's sales, mapped to the generation each one pays for.
GENERATION_CODES = {"POUT1": 1, "POUT2": 2, "POUT3": 3}


def generation_for_code(
    col_name: str = "codigo", codes: Mapping[str, int] = GENERATION_CODES
) -> Column:
    """Map a payment code to its generation, or null. Matching ignores case, but not whitespace or accents.

    Each code's few case variants are precomputed to avoid a case conversion on every ledger row.
    """
    code_col = col(col_name)
    return coalesce(
        *(
            when(code_col.isin(_case_variants(code)), generation)
            for code, generation in codes.items()
        )
    )


def _case_variants(code: str) -> list[str]:
    return sorted(
        map("".join, product(*({char.upper(), char.lower()} for char in code)))
    )
