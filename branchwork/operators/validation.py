"""Row-level and referential integrity checks for the member master."""

from pyspark.sql import DataFrame

from branchwork.functions.members import COMPANY_ID, IS_UNPLACED
from branchwork.operators.skew import lookup_join
from branchwork.sources.folders import materialize

LINK_COLUMNS = ("upline", "brk_sponsor", "sj_celula")

VALIDATION_CHECKS = {
    "no_upline": f"coalesce(upline, 0) = 0 AND clave <> {COMPANY_ID}",
    "unknown_upline": "upline_is_unknown",
    "unknown_sponsor": "brk_sponsor_is_unknown",
    "unknown_group": "sj_celula_is_unknown",
    "own_upline": "upline = clave",
    "own_sponsor": "brk_sponsor = clave",
    "bad_position": f"({IS_UNPLACED} OR (armadoini > 0 AND armadofin > 0 AND armadonum > 0)) IS NOT TRUE",
    "no_status": "baja IS NULL",
    "no_enrolment": "ingreso IS NULL",
}


def with_validation_errors(members: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing the checks that each member fails.

    The foreign keys are skewed, so each distinct id is looked up once. Only unknown ids, usually few, are joined back.
    """
    link_ids = (
        members.selectExpr(f"explode(array({', '.join(LINK_COLUMNS)})) AS clave")
        .filter("clave <> 0")
        .distinct()
    )
    unknown_ids = materialize(link_ids.join(members, "clave", "left_anti"))
    flagged = members
    for column in LINK_COLUMNS:
        flags = unknown_ids.selectExpr(
            f"clave AS {column}", f"true AS {column}_is_unknown"
        )
        flagged = lookup_join(flagged, flags, [column], "left")
    error_exprs = ", ".join(
        f"if({condition}, '{check}', NULL)"
        for check, condition in VALIDATION_CHECKS.items()
    )
    return flagged.selectExpr(
        *members.columns, f"array_compact(array({error_exprs})) AS problems"
    )
