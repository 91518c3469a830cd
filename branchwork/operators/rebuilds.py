"""Build new versions of the five tables and the changes that promote them to live.

Stored tables must be passed with their plain column names.

Unplaced members all have position 0, so their intervals contain one another. This produces meaningless pairs whose
count grows quadratically. ``include_unplaced=False`` excludes these members and is recommended at scale.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from branchwork.functions.members import COMPANY_ID, LEADER_RANK, is_leader
from branchwork.operators.family import family_pairs
from branchwork.operators.frames import null_safe_isin
from branchwork.operators.ledger import generation_labels, label_live_descendants
from branchwork.operators.members import member_snapshot
from branchwork.operators.metrics import with_metrics
from branchwork.operators.skew import lookup_join
from branchwork.operators.tree import Tree
from branchwork.operators.versions import (
    LIVE,
    PAIR_KEYS,
    STAGED,
    Change,
    retire_live,
    retire_snapshot,
    select_version,
)
from branchwork.sources.tables import PERFORMANCE


def live_members(performance: DataFrame, include_unplaced: bool = True) -> DataFrame:
    live = select_version(performance, LIVE, PERFORMANCE.status)
    return live if include_unplaced else live.filter("armadonum IS DISTINCT FROM 0")


def build_performance_change(
    members: DataFrame, company_id: int = COMPANY_ID
) -> Change:
    """Build the change that promotes a new member snapshot, with its metrics, to the live version."""
    return Change(retire_snapshot, with_metrics(member_snapshot(members, company_id)))


def performance_resumption(stored: DataFrame) -> Change:
    """Build the change that adds metrics to an interrupted rebuild's staged version and promotes it to live.

    The change is a no-op if nothing is staged.
    """
    staged = select_version(stored, STAGED)
    return (
        Change(lambda table: table)
        if staged.isEmpty()
        else Change(retire_snapshot, with_metrics(staged))
    )


def live_family(performance: DataFrame, include_unplaced: bool = True) -> DataFrame:
    """Return the family pairs of the live performance version."""
    return family_pairs(Tree(live_members(performance, include_unplaced)))


def leader_descendants(
    performance: DataFrame,
    tree: Tree,
    live_rank_only: bool = False,
    leader_rank: int = LEADER_RANK,
) -> DataFrame:
    """Pair each leader in the live version's ``tree`` with all descendants at generation 0, without breakaways.

    A paid rank in any retained version can qualify a leader, so a demoted leader keeps their downline for one more
    rebuild. ``live_rank_only`` disables this grace period.
    """
    if live_rank_only:
        leaders = tree.owners.filter(is_leader("owner_rank", leader_rank))
    else:
        any_version_leaders = performance.filter(
            is_leader("nivel_ant", leader_rank)
        ).selectExpr("clave AS owner")
        leaders = tree.owners.join(any_version_leaders, "owner", "left_semi")
    return tree.pairs(leaders).selectExpr(*PAIR_KEYS, "0 AS generation")


def label_descendants(descendants: DataFrame, paid_pairs: DataFrame) -> DataFrame:
    """Label :func:`leader_descendants` from the ledger's ``paid_pairs``. Join keys are unique, so there is no skew."""
    labelled = descendants.join(generation_labels(paid_pairs), PAIR_KEYS, "left")
    return labelled.selectExpr(*PAIR_KEYS, "coalesce(label, generation) AS generation")


def build_descendants_change(
    labelled: DataFrame,
    paid_pairs: DataFrame,
    stored: DataFrame,
    are_copied: bool = False,
) -> Change:
    """Build the change that promotes the ``labelled`` pairs to live.

    Stored rows with a null or negative status also go live and are relabelled. If no label changes within a status,
    its rows only switch status and are not rewritten. That check is skipped when ``are_copied`` indicates that all rows
    are copied anyway.
    """
    needs_rewrite = expr("coalesce(status, -1) < 0")
    if not are_copied:
        changed_rows = lookup_join(
            stored.filter(needs_rewrite), generation_labels(paid_pairs), PAIR_KEYS
        ).filter("NOT label <=> generation")
        needs_rewrite = null_safe_isin(
            "status",
            [
                status
                for (status,) in changed_rows.select("status").distinct().collect()
            ],
        )
    relabelled = label_live_descendants(
        stored.filter(needs_rewrite).withColumn("status", lit(LIVE)), paid_pairs
    ).drop("status")
    return Change(
        lambda table: retire_live(table.filter(~needs_rewrite)),
        labelled.unionByName(relabelled),
    )
