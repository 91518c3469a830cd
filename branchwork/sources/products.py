"""Declared schemas of the derived tables produced by jobs."""

from dataclasses import replace

from branchwork.sources.tables import (
    AMOUNT_TYPE,
    BRIDGES,
    HISTORY,
    LEDGER,
    MEMBERS,
    TABLES,
    TOTAL_TYPE,
    MergedTable,
    Table,
)

# Source tables as published by the ingestion jobs, each with an extra column hidden from readers of the source table.
COUNTED_LEDGER = replace(LEDGER, columns={**LEDGER.columns, "copies": "bigint"})
ROOTED_MEMBERS = replace(MEMBERS, columns={**MEMBERS.columns, "root_id": "bigint"})

QUARANTINE = Table(
    "member_quarantine", {**MEMBERS.columns, "problems": "array<string>"}
)

# For each bridge table, the rebuilt versions withheld from publication, using the bridge's normalized column names.
HELD_VERSIONS = {
    bridge: Table(
        f"{bridge.name}_held",
        {
            **dict(zip(bridge.plain_columns[:-1], bridge.columns.values())),
            "run_id": "string",
            "reason": "string",
        },
        split_by="run_id",
    )
    for bridge in BRIDGES
}

FAMILY_DELTA = Table(
    "family_delta", {"owner": "bigint", "child": "bigint", "change_type": "string"}
)

SCORECARD = Table(
    "leader_scorecard",
    {
        "clave": "bigint",
        "nivel_ant": "int",
        "vta_personal": AMOUNT_TYPE,
        "family_size": "bigint",
        "group_size": "bigint",
        "recruits": "bigint",
        "descendants": "bigint",
        "commission": TOTAL_TYPE,
    },
)

RETIRED_PAIRS = Table(
    "retired_pairs",
    {"bridge": "string", "owner": "bigint", "child": "bigint", "reason": "string"},
)

REVERSALS = Table(
    "ledger_reversals",
    {**LEDGER.columns, "matched": "boolean", "paid_at": "timestamp_ntz"},
)

LATEST_GROUPS = MergedTable(
    "latest_groups",
    {"owner": "bigint", "child": "bigint", "periodo": "int", "row_count": "bigint"},
    keys=("owner", "child", "periodo"),
    merges=("sum(row_count) AS row_count",),
)

GENERATION_LABELS = MergedTable(
    "generation_labels",
    {"periodo": "int", "owner": "bigint", "child": "bigint", "generation": "int"},
    split_by="periodo",
    keys=("periodo", "owner", "child"),
    merges=("max(generation) AS generation",),
)

EARNER_WEEKS = MergedTable(
    "earner_weeks",
    {
        "destino": "bigint",
        "week_start": "date",
        "payments": "bigint",
        "reversals": "bigint",
        "amount": TOTAL_TYPE,
        "month": "date",
    },
    split_by="month",
    keys=("destino", "month", "week_start"),
    merges=(
        "sum(payments) AS payments",
        "sum(reversals) AS reversals",
        "sum(amount) AS amount",
    ),
)

DOWNLINE_SALES = MergedTable(
    "downline_sales",
    {"owner": "bigint", "periodo": "int", "sale_rows": "bigint", "points": TOTAL_TYPE},
    split_by="periodo",
    keys=("owner", "periodo"),
    merges=("sum(sale_rows) AS sale_rows", "sum(points) AS points"),
)

_POINTS = "coalesce(sum(points), 0)"
_COMMISSION = "coalesce(sum(commission), 0)"

SALES_COMMISSIONS = MergedTable(
    "sales_commissions",
    {
        "clave": "bigint",
        "periodo": "int",
        "points": TOTAL_TYPE,
        "commission": TOTAL_TYPE,
        "outcome": "string",
    },
    split_by="periodo",
    keys=("clave", "periodo"),
    merges=(
        f"{_POINTS} AS points",
        f"{_COMMISSION} AS commission",
        f"if(({_POINTS} > 0) = ({_COMMISSION} > 0), 'ok', if({_POINTS} > 0, 'unpaid', 'unbacked')) AS outcome",
    ),
)

# Journals of the distinct rows each stream has already aggregated, used to deduplicate redelivered rows.
_PAYMENT_COLUMNS = {
    name: dtype for name, dtype in LEDGER.columns.items() if name != "concepto"
} | {"remark_digest": "binary"}
EARNER_WEEKS_JOURNAL = Table(
    "earner_weeks_journal", {**_PAYMENT_COLUMNS, "month": "date"}, split_by="month"
)
DOWNLINE_SALES_JOURNAL = Table(
    "downline_sales_journal", HISTORY.columns, split_by="periodo"
)
SALES_COMMISSIONS_JOURNAL = Table(
    "sales_commissions_journal",
    {**HISTORY.columns, **_PAYMENT_COLUMNS},
    split_by="periodo",
)

_TABLES_BY_NAME = {
    table.name: table
    for table in (
        *TABLES,
        *HELD_VERSIONS.values(),
        *(QUARANTINE, FAMILY_DELTA, SCORECARD, RETIRED_PAIRS, REVERSALS),
        *(
            LATEST_GROUPS,
            GENERATION_LABELS,
            EARNER_WEEKS,
            DOWNLINE_SALES,
            SALES_COMMISSIONS,
        ),
        *(EARNER_WEEKS_JOURNAL, DOWNLINE_SALES_JOURNAL, SALES_COMMISSIONS_JOURNAL),
    )
}


def get_table(name: str) -> Table:
    """Look up a source or derived table by name."""
    if name not in _TABLES_BY_NAME:
        raise ValueError(
            f"Unknown table {name}; choose from {', '.join(_TABLES_BY_NAME)}."
        )
    return _TABLES_BY_NAME[name]
