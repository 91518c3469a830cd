"""Safeguards against bad rebuilds: holding suspect versions for approval, and testing rollback."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from branchwork.operators.bridges import stack_bridges
from branchwork.operators.frames import union_all
from branchwork.operators.versions import (
    Change,
    compare_with_live,
    roll_back,
    select_version,
)
from branchwork.plans.rebuild import VersionBuilder, publish_bridge, publish_version
from branchwork.plans.run import Output, Run
from branchwork.session import run_in_parallel
from branchwork.sources.calendar import CLOSED_PERIOD
from branchwork.sources.catalog import Source
from branchwork.sources.folders import discard, materialize
from branchwork.sources.products import HELD_VERSIONS
from branchwork.sources.releases import ConflictError
from branchwork.sources.tables import BRIDGES, FAMILY, Bridge, Table

_COUNT_COLUMNS = ("live_pairs", "new_pairs", "lost_pairs", "gained_pairs")


def hold_suspect_versions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
    closed_period: int = CLOSED_PERIOD,
    loss_percent: int = 20,
    include_unplaced: bool = True,
) -> DataFrame:
    """Rebuild the four bridges, quarantining any version that loses too many live pairs, e.g. after a partial load.

    Each version is validated before anything is purged or published. If it is missing more than ``loss_percent`` of the
    distinct live pairs, or is empty while live pairs exist, the bridge is left unchanged and the entire version is
    written to ``<bridge>_held`` with the run id and reason. The other bridges are still published. Returns each
    bridge's comparison counts, ``outcome`` and resulting ``live_rows``. The counts are stored in the corresponding
    release, so a restart reports the same counts even if the inputs have changed.
    """
    if not 0 <= loss_percent <= 100:
        raise ValueError("The limit must be from 0 to 100 percent.")
    options = {"closed_period": closed_period, "include_unplaced": include_unplaced}
    run = Run.start(
        spark,
        "hold_suspect_versions",
        source,
        output,
        run_id,
        loss_percent=loss_percent,
        **options,
    )
    builder = VersionBuilder(run.read, **options)

    def publish_or_hold(bridge: Bridge) -> dict:
        pairs_df = materialize(builder.of(bridge))
        counts = (
            compare_with_live(bridge.to_plain(run.previous(bridge)), pairs_df)
            .first()
            .asDict()
        )
        if reason := _get_rejection_reason(loss_percent, **counts):
            held_df = pairs_df.withColumns(
                {"run_id": lit(run.step.run_id), "reason": lit(reason)}
            )
            metadata = {
                "closed_period": closed_period,
                "compared_with": run.releases(bridge).number,
            }
            run.append(
                HELD_VERSIONS[bridge],
                held_df,
                note={**counts, **metadata, "outcome": "held"},
            )
        else:
            publish_version(
                run,
                bridge,
                lambda: pairs_df,
                closed_period,
                note={**counts, "outcome": "published"},
            )
        discard(pairs_df)
        return get_validation_result(bridge)

    def get_validation_result(bridge: Bridge) -> dict | None:
        return run.note(bridge) or run.note(HELD_VERSIONS[bridge])

    def process_bridge(bridge: Bridge) -> DataFrame:
        run.adopt(bridge)
        result = get_validation_result(bridge) or publish_or_hold(bridge)
        return select_version(bridge.to_plain(run.result(bridge))).selectExpr(
            f"'{bridge.label}' AS bridge",
            *(f"{result[name]}L AS {name}" for name in _COUNT_COLUMNS),
            f"'{result['outcome']}' AS outcome",
            "count(*) AS live_rows",
        )

    return union_all(
        run_in_parallel(spark, *(partial(process_bridge, bridge) for bridge in BRIDGES))
    )


def approve_held_versions(
    spark: SparkSession,
    source: Source,
    held_by: str,
    output: Output,
    run_id: str | None = None,
    table: str | None = None,
    despite_changes: bool = False,
) -> DataFrame:
    """Publish the versions quarantined by run ``held_by``, optionally for one ``table``, accepting the lost pairs.

    The exact rows that were held go live, regardless of later input changes, as if they had passed validation. If a
    bridge has had another release since, the held version may be stale, so the job fails before publishing anything
    unless ``despite_changes`` is set. It also fails for an unknown run. The held rows are retained as an audit trail.
    Returns the rows of the selected bridges, whether or not they were held.
    """
    run = Run.start(
        spark,
        "approve_held_versions",
        source,
        output,
        run_id,
        held_by=held_by,
        table=table,
    )
    bridges = [bridge for bridge in BRIDGES if table in (None, bridge.name)]

    def get_validation_result(table_def: Table) -> dict | None:
        return run.releases(table_def).note_by("hold_suspect_versions", held_by)

    def approve(bridge: Bridge) -> DataFrame:
        if bridge not in held_results:
            return run.read(bridge)
        held_df = (
            run.releases(HELD_VERSIONS[bridge]).read().filter(col("run_id") == held_by)
        )
        return publish_version(
            run,
            bridge,
            lambda: held_df.drop("run_id", "reason"),
            held_results[bridge]["closed_period"],
        )

    held_results = {
        bridge: result
        for bridge in bridges
        if (result := get_validation_result(HELD_VERSIONS[bridge]))
    }
    if not held_results and not any(map(get_validation_result, bridges)):
        raise LookupError(
            f"No run {held_by} has checked a version of {table or 'a bridge'} in {run.output}."
        )
    for bridge, result in held_results.items():
        has_changed = run.releases(bridge).number != result["compared_with"]
        if has_changed and not despite_changes and not run.has_published(bridge):
            raise ConflictError(
                f"{bridge.name} has changed since run {held_by} held a version back."
            )
    return stack_bridges(
        dict(
            zip(
                bridges,
                run_in_parallel(
                    spark, *(partial(approve, bridge) for bridge in bridges)
                ),
            )
        )
    )


def switch_without_copy(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
    include_unplaced: bool = True,
) -> DataFrame:
    """Test rollback: rebuild the family table, roll it back, and report each step's result and rows written.

    Returns the full table after each ``step``, with the ``rows_written`` to files by that step. Statuses are updated in
    the manifest, so the rebuild writes only the new pairs and the rollback writes none. Both steps are visible to
    readers of the output, and the rebuild purges old versions as usual, so use a separate output for this test.
    """
    rebuild_run = Run.start(
        spark,
        "switch_without_copy",
        source,
        output,
        run_id,
        include_unplaced=include_unplaced,
    )
    rebuild_run.adopt(FAMILY)
    publish_bridge(
        rebuild_run,
        FAMILY,
        VersionBuilder(rebuild_run.read, include_unplaced=include_unplaced),
    )
    rollback_run = rebuild_run.phase("rollback")
    rollback_run.change(FAMILY, lambda _: Change(roll_back))
    return union_all(
        run.result(FAMILY).selectExpr(
            f"'{step}' AS step", "*", f"{run.written(FAMILY).count()}L AS rows_written"
        )
        for step, run in (("rebuild", rebuild_run), ("rollback", rollback_run))
    )


def _get_rejection_reason(
    loss_percent: int,
    live_pairs: int,
    new_pairs: int,
    lost_pairs: int,
    gained_pairs: int,
) -> str | None:
    if live_pairs and not new_pairs:
        return f"empty, while {live_pairs} pairs are live"
    if 100 * lost_pairs > loss_percent * live_pairs:
        return f"loses {lost_pairs} of {live_pairs} live pairs, over {loss_percent}%, and gains {gained_pairs}"
    return None
