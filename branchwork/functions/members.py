"""Member status predicates: current, placed, new, active and leader.

Predicates are SQL strings so that they can be embedded in larger expressions. A null never satisfies one.
"""

COMPANY_ID = 1
LEADER_RANK = 2

IS_CURRENT = "baja = 0"
IS_PLACED = "armadonum > 0"
IS_UNPLACED = "(armadoini = 0 AND armadofin = 0 AND armadonum = 0)"
IS_NEWCOMER = f"({IS_UNPLACED} AND {IS_CURRENT} AND ingreso IS NOT NULL)"
HAS_SPONSOR = "brk_sponsor <> 0"


def is_listed(company_id: int = COMPANY_ID) -> str:
    """Return the predicate for inclusion in the performance table: current members, excluding the company itself."""
    return f"({IS_CURRENT} AND clave <> {company_id:d})"


def is_leader(rank: str, leader_rank: int = LEADER_RANK) -> str:
    return f"{rank} >= {leader_rank:d}"


def is_active(sales: str) -> str:
    """Return the predicate for active members: any non-zero sales, including net returns."""
    return f"{sales} <> 0"
