"""Commission ledger audits: reconciliation against the tree and internal consistency checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.functions.codes import GENERATION_CODES
from branchwork.functions.members import is_leader
from branchwork.functions.money import total
from branchwork.operators.ledger import (
    deduplicate_payments,
    generation_labels,
    generation_pairs,
    generation_payments,
    drop_null_payment_keys,
)
from branchwork.operators.ranking import top_n_per_group, sum_before
from branchwork.operators.rings import (
    EDGES_PER_TASK,
    find_strongly_connected_components,
)
from branchwork.operators.skew import repartition_by_row_count, lookup_join
from branchwork.operators.versions import LIVE, PAIR_KEYS
from branchwork.reports.inputs import placed_tree
from branchwork.sources.calendar import CLOSED_PERIOD
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.folders import materialize
from branchwork.sources.tables import LEDGER, PERFORMANCE


def reconcile_ledger(
    spark: SparkSession, source: Source, closed_period: int = CLOSED_PERIOD
) -> DataFrame:
    """Return a period's generation payments that match no leader-descendant pair, with the reason and amount.

    The descendants rebuild silently skips these payments.
    """
    ledger = read_table(spark, source, LEDGER).filter(f"periodo = {closed_period:d}")
    payment_totals = _aggregate_payments(
        generation_payments(ledger), ["destino", "fuente"]
    )
    is_live = f"{PERFORMANCE.status} = {LIVE}"
    members = (
        read_table(spark, source, PERFORMANCE)
        .groupBy("clave")
        .agg(
            expr(f"bool_or({is_live}) AS is_live"),
            expr(f"bool_or({is_leader('nivel_ant')}) AS ever_leader"),
            expr(f"max(if({is_live}, armadoini, NULL)) AS low"),
            expr(f"max(if({is_live}, armadofin, NULL)) AS high"),
            expr(f"max(if({is_live}, armadonum, NULL)) AS position"),
        )
        .filter("is_live")
    )
    earners = members.selectExpr(
        "clave AS destino", "is_live AS earner_is_live", "ever_leader", "low", "high"
    )
    sellers = members.selectExpr(
        "clave AS fuente", "is_live AS seller_is_live", "position"
    )
    reason = """CASE WHEN destino IS NULL OR fuente IS NULL THEN 'missing_id'
                     WHEN destino = fuente THEN 'self_payment'
                     WHEN earner_is_live IS NULL THEN 'earner_not_live'
                     WHEN seller_is_live IS NULL THEN 'source_not_live'
                     WHEN ever_leader IS NOT TRUE THEN 'earner_not_leader'
                     WHEN (position BETWEEN low AND high) IS NOT TRUE THEN 'not_below' END AS reason"""
    with_earners = lookup_join(
        payment_totals, earners, ["destino"], "left", hot_in=ledger
    )
    return (
        lookup_join(with_earners, sellers, ["fuente"], "left", hot_in=ledger)
        .selectExpr("destino", "fuente", reason, "payments", "amount")
        .filter("reason IS NOT NULL")
    )


def audit_generations(
    spark: SparkSession, source: Source, closed_period: int = CLOSED_PERIOD
) -> DataFrame:
    """Find pairs whose paid generation differs from the leader count from earner (exclusive) to seller (inclusive)."""
    tree = placed_tree(spark, source)
    payments = generation_pairs(
        read_table(spark, source, LEDGER), closed_period
    ).filter("owner <> child")
    with_earners = lookup_join(
        generation_labels(payments), tree.owners, ["owner"], hot_in=payments
    )
    sellers = tree.owners.selectExpr(
        "owner AS child",
        "owner_position AS position",
        "owner_rank AS rank",
        "position BETWEEN low AND high AS in_own",
    )
    # The sweep counts leaders positioned in the earner's interval whose own interval contains the seller. Correct for
    # the endpoints: it may include the earner, who never counts, and may omit a seller who counts as a leader.
    correction_expr = f"""if({is_leader("rank")} AND in_own IS NOT TRUE, 1, 0)
        - if({is_leader("owner_rank")} AND owner_position BETWEEN low AND high, 1, 0) AS correction"""
    paid_pairs = materialize(
        lookup_join(with_earners, sellers, ["child"], hot_in=payments)
        .filter("position BETWEEN low AND high")
        .selectExpr(
            *PAIR_KEYS,
            "label AS ledger_generation",
            "position",
            "low",
            "high",
            correction_expr,
        )
    )
    bounds = paid_pairs.selectExpr(
        "* EXCEPT (low, high)",
        "stack(2, 1, high, -1, try_subtract(low, 1)) AS (sign, key)",
    )
    leaders = tree.leaders.selectExpr(
        "low", "high", "owner_position AS key", "1L AS one"
    )
    return (
        tree.grid.covers_up_to(leaders, bounds, "owner, child", sum_before, "one")
        .groupBy(*PAIR_KEYS, "ledger_generation")
        .agg(
            expr(
                "CAST(sum(sign * covered) + max(correction) AS int) AS tree_generation"
            )
        )
        .filter("ledger_generation <> tree_generation")
    )


def generation_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs paid under multiple generations in one period, with the winning and most recently paid generation.

    Using fixed-size aggregates per generation lets Spark process the whole ledger with hash aggregation.
    """
    generations = sorted(set(GENERATION_CODES.values()))
    paid_generations = ", ".join(
        f"max(if(generation = {gen}, generation, NULL))" for gen in generations
    )
    last_paid_at = {
        gen: f"max(if(generation = {gen} AND importe > 0, registrado, NULL))"
        for gen in generations
    }
    when_clauses = " ".join(
        f"WHEN {last_paid_at[gen]} THEN {gen}" for gen in reversed(generations)
    )
    return (
        generation_payments(drop_null_payment_keys(read_table(spark, source, LEDGER)))
        .groupBy("periodo", "destino", "fuente")
        .agg(
            expr(f"array_compact(array({paid_generations})) AS generations"),
            expr("max(generation) AS winning_generation"),
            expr(
                f"CASE greatest({', '.join(last_paid_at.values())}) {when_clauses} END AS latest_generation"
            ),
            expr("min(generation) AS lowest_generation"),
        )
        .filter("lowest_generation < winning_generation")
        .drop("lowest_generation")
    )


def circular_payments(
    spark: SparkSession, source: Source, arrows_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find members in a cycle of generation payments within one period. A valid tree cannot produce such cycles."""
    payments = generation_payments(
        drop_null_payment_keys(read_table(spark, source, LEDGER))
    ).filter("importe > 0")
    components = find_strongly_connected_components(
        payments.selectExpr("periodo AS graph", "fuente AS tail", "destino AS head"),
        arrows_per_task,
    )
    return components.selectExpr(
        "CAST(graph AS int) AS periodo", "node AS clave", "ring_id", "ring_size"
    )


def ledger_audit_sample(
    spark: SparkSession, source: Source, units: int = 50
) -> DataFrame:
    """Draw a stratified sample of ``units`` paid pairs per period and generation that an auditor can reproduce.

    Selects the pairs with the smallest ``ticket``, the SHA-256 of ``period|generation|earner|seller``. Sampling uses
    only these four columns, so only the sampled pairs' ledger rows need to be deduplicated and aggregated.
    """
    sample_keys = ["periodo", "generation", "destino", "fuente"]
    payments = generation_payments(
        drop_null_payment_keys(read_table(spark, source, LEDGER))
    )
    hash_expr = f"sha2(concat_ws('|', {', '.join(f'string({column})' for column in sample_keys)}), 256) AS ticket"
    candidates = (
        repartition_by_row_count(payments.select(*sample_keys))
        .distinct()
        .selectExpr("*", hash_expr)
    )
    sampled_pairs = materialize(
        top_n_per_group(candidates, ["periodo", "generation"], ["ticket"], units).drop(
            "place"
        )
    )
    return _aggregate_payments(
        lookup_join(payments, sampled_pairs, sample_keys), [*sample_keys, "ticket"]
    )


def _aggregate_payments(payments: DataFrame, keys: list[str]) -> DataFrame:
    totals = (expr("count(*) AS payments"), total("importe").alias("amount"))
    return deduplicate_payments(payments).groupBy(*keys).agg(*totals)
