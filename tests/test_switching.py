"""Test that status changes copy no stored rows and that suspect versions are held before publication."""

import json
from pathlib import Path

import pytest

from branchwork.cli import main
from branchwork.definitions import load_sql_definition
from branchwork.jobs import JOBS
from branchwork.operators.versions import Change, age_versions, roll_back
from branchwork.plans import maintenance, rebuild
from branchwork.plans.run import Run
from branchwork.plans.safeguards import (
    approve_held_versions,
    hold_suspect_versions,
    switch_without_copy,
)
from branchwork.sources.catalog import read_table
from branchwork.sources.products import HELD_VERSIONS
from branchwork.sources.releases import ConflictError
from branchwork.sources.tables import (
    BRIDGES,
    DESCENDANTS,
    FAMILY,
    GROUPS,
    HISTORY,
    LEDGER,
    PERFORMANCE,
    RECRUITS,
)
from tests.networks import make_rows
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_scanned_files,
    count_stored_rows,
    run_sql,
    inject_publish_failure,
    write_tables,
)


def adopt(spark, source, output, *tables):
    for table in tables:
        Run.start(spark, "test", source, output).adopt(table)
    return [count_stored_rows(output, table) for table in tables]


def count(folder, sql):
    return run_sql(folder, f"SELECT count(*) FROM ({sql})")[1][0][0]


@pytest.mark.parametrize(
    "job, table, new_rows",
    [
        ("rebuild_performance", PERFORMANCE, load_sql_definition("member_snapshot")),
        (
            "resume_performance",
            PERFORMANCE,
            "FROM app_performance WHERE registro_activo = 0",
        ),
        ("rebuild_family", FAMILY, load_sql_definition("family_pairs")),
        ("rebuild_groups", GROUPS, load_sql_definition("latest_period_groups")),
        ("rebuild_recruits", RECRUITS, load_sql_definition("sponsor_edges")),
    ],
    ids=["performance", "resumed performance", "family", "groups", "recruits"],
)
def test_rebuild_of_published_table_writes_only_new_version(
    spark, unruly, output, job, table, new_rows
):
    (initial_count,) = adopt(spark, unruly, output, table)
    JOBS[job](spark, unruly, output)
    assert count_stored_rows(output, table) == initial_count + count(unruly, new_rows)
    assert_matches_sql(
        read_table(spark, output, table), unruly, load_sql_definition(job)
    )


def test_rollback_and_purge_of_published_tables_write_no_rows(spark, unruly, output):
    initial_counts = adopt(spark, unruly, output, *BRIDGES)
    assert_matches_sql(
        maintenance.rollback_bridges(spark, unruly, output),
        unruly,
        load_sql_definition("rollback_bridges"),
    )
    maintenance.purge_versions(spark, unruly, output)
    assert [count_stored_rows(output, bridge) for bridge in BRIDGES] == initial_counts


def test_descendants_with_invalid_status_are_rewritten_only_if_label_changes(
    spark, tmp_path, output
):
    stored_rows = make_rows(
        DESCENDANTS,
        (1, 2, 0, 1),
        (1, 3, 0, None),
        (1, 4, 2, -1),
        (1, 5, None, -1),
        (1, 6, 0, 2),
    )
    ledger_rows = make_rows(
        LEDGER,
        (1, 2, 202206, "POUT1"),
        (1, 3, 202206, "POUT3"),
        (1, 4, 202206, "POUT2"),
    )
    source = write_tables(
        tmp_path / "source", {DESCENDANTS: stored_rows, LEDGER: ledger_rows}
    )
    adopt(spark, source, output, DESCENDANTS)
    rebuilt_df = rebuild.rebuild_descendants(spark, source, output)
    assert_same_rows(
        rebuilt_df, [(1, 2, 0, 2), (1, 3, 3, 1), (1, 4, 2, 1), (1, 5, None, 1)]
    )
    assert count_stored_rows(output, DESCENDANTS) == len(stored_rows) + 1


def test_status_filter_prunes_files_of_other_versions(spark, tmp_path, output):
    stored_rows = make_rows(GROUPS, (1, 2, 1), (1, 3, None), (1, 4, 2), (1, 5, 0))
    source = write_tables(
        tmp_path / "source",
        {GROUPS: stored_rows, HISTORY: make_rows(HISTORY, (1, 6, 202206))},
    )
    adopt(spark, source, output, GROUPS)
    rebuild.rebuild_groups(spark, source, output)
    live_df, previous_df = (
        read_table(spark, output, GROUPS).filter(f"acg_registro_activo = {status}")
        for status in (1, 2)
    )
    assert_same_rows(live_df, [(1, 3, 1), (1, 6, 1)])
    assert_same_rows(previous_df, [(1, 2, 2)])
    assert (get_scanned_files(live_df), get_scanned_files(previous_df)) == (2, 1)


def test_switch_without_copy_reports_actual_rows_written(spark, unruly, output):
    with inject_publish_failure(FAMILY.name, "rollback.monday"), pytest.raises(Stopped):
        switch_without_copy(spark, unruly, output, "monday")
    for _ in range(2):
        steps_df = switch_without_copy(spark, unruly, output, "monday")
        assert_matches_sql(steps_df, unruly, load_sql_definition("switch_without_copy"))
    rows_written = sum(
        row.rows_written for row in steps_df.select("rows_written").distinct().collect()
    )
    assert (
        count_stored_rows(output, FAMILY)
        == read_table(spark, unruly, FAMILY).count() + rows_written
    )


def test_rebuild_cleans_up_scratch_files_after_publishing(
    shuffling_spark, unruly, output
):
    checkpoint_dir = Path(shuffling_spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    rebuild.rebuild_family(shuffling_spark, unruly, output)
    assert set(checkpoint_dir.iterdir()) <= initial_paths


def run_version_aging(spark, source, output, run_id):
    return Run.start(spark, "age", source, output, run_id).change(
        GROUPS, lambda _: Change(age_versions)
    )


def test_rerun_is_idempotent_after_many_later_runs(spark, tmp_path, output):
    source = write_tables(tmp_path / "source", {GROUPS: make_rows(GROUPS, (1, 2, 1))})
    for day in range(61):
        run_version_aging(spark, source, output, f"day-{day}")
    assert_same_rows(run_version_aging(spark, source, output, "day-0"), [(1, 2, 2)])
    assert_same_rows(read_table(spark, output, GROUPS), [(1, 2, 62)])
    assert (
        len(
            {
                file.stat().st_size // 100
                for file in Path(output).glob("*/_releases/000000[1-6]?.json")
            }
        )
        == 1
    )


def test_legacy_manifest_format_is_supported(spark, tmp_path, output):
    source = write_tables(tmp_path / "source", {GROUPS: make_rows(GROUPS, (1, 2, 1))})
    run_version_aging(spark, source, output, "monday")
    (manifest_path,) = Path(output).glob("*/_releases/*.json")
    manifest = json.loads(manifest_path.read_text())
    record = {
        name: manifest["steps"]["age"]["monday"][name]
        for name in ("number", "folder", "parameters")
    }
    steps = {"age": {"monday": record, "tuesday": {**record, "number": 2}}}
    legacy_manifest = {"number": 2, "folders": manifest["folders"], "steps": steps}
    manifest_path.with_name("00000002.json").write_text(json.dumps(legacy_manifest))
    for day in ("wednesday", "monday", "tuesday"):
        run_version_aging(spark, source, output, day)
    assert_same_rows(read_table(spark, output, GROUPS), [(1, 2, 3)])


def write_groups_source(folder, live_ids, seller_ids):
    stored_rows = make_rows(
        GROUPS, *((None, child, 1) for child in live_ids), (7, 7, 2), (8, 8, 0)
    )
    return write_tables(
        folder,
        {
            GROUPS: stored_rows,
            HISTORY: make_rows(
                HISTORY, *((None, child, 202206) for child in seller_ids)
            ),
        },
    )


@pytest.mark.parametrize(
    "sold, limit, verdict",
    [
        ([2, 3, 4, 5, 5, 6], 20, (5, 5, 1, 1, "published", 6)),
        ([2, 3, 4, 5, 5, 6], 19, (5, 5, 1, 1, "held", 6)),
        ([], 100, (5, 0, 5, 0, "held", 6)),
    ],
    ids=["at the limit", "over the limit", "empty"],
)
def test_version_is_held_only_if_empty_or_above_loss_threshold(
    spark, tmp_path, output, sold, limit, verdict
):
    source = write_groups_source(tmp_path / "source", [1, 1, 2, 3, 4, 5], sold)
    results_df = hold_suspect_versions(spark, source, output, "007", loss_percent=limit)
    unchanged_results = [
        (bridge.label, 0, 0, 0, 0, "published", 0)
        for bridge in BRIDGES
        if bridge is not GROUPS
    ]
    assert_same_rows(results_df, [("groups", *verdict), *unchanged_results])
    if "published" in verdict:
        assert_matches_sql(
            read_table(spark, output, GROUPS),
            source,
            load_sql_definition("rebuild_groups"),
        )
        return
    assert_same_rows(
        read_table(spark, output, GROUPS), read_table(spark, source, GROUPS)
    )
    held_df = read_table(spark, output, HELD_VERSIONS[GROUPS]).filter(
        "reason LIKE 'loses 1 of 5 %'"
    )
    assert_same_rows(held_df.drop("reason"), [(None, child, "007") for child in sold])


def test_restart_preserves_validation_outcome_when_input_changes(
    spark, tmp_path, output
):
    source = write_groups_source(tmp_path / "source", [1, 2], [1])
    with inject_publish_failure(DESCENDANTS.name, "versions.monday"), pytest.raises(
        Stopped
    ):
        hold_suspect_versions(spark, source, output, "monday")
    write_groups_source(tmp_path / "source", [1, 2], [1, 2])
    for run_id, expected_outcome in [("monday", "held"), ("tuesday", "published")]:
        results_df = hold_suspect_versions(spark, source, output, run_id)
        assert (
            results_df.filter("bridge = 'groups'").first().outcome == expected_outcome
        )
    assert read_table(spark, output, HELD_VERSIONS[GROUPS]).count() == 1


def test_versions_passing_validation_match_rebuild_output(spark, unruly, output):
    hold_suspect_versions(spark, unruly, output, loss_percent=100)
    for bridge in BRIDGES:
        assert_matches_sql(
            read_table(spark, output, bridge),
            unruly,
            load_sql_definition(f"rebuild_{bridge.label}"),
        )


def test_approval_publishes_held_rows_exactly_once(spark, tmp_path, output):
    source = write_groups_source(tmp_path / "source", [1, 2], [1])
    hold_suspect_versions(spark, source, output, "007")
    write_groups_source(tmp_path / "source", [1, 2], [3])
    hold_suspect_versions(spark, source, output, "008")
    for _ in range(2):
        main(
            [
                "approve_held_versions",
                "--source",
                source,
                "--output",
                output,
                "--held-by=007",
                "--run-id=1",
            ],
            spark,
        )
        assert_same_rows(
            read_table(spark, output, GROUPS),
            [(None, 1, 1), (None, 1, 2), (None, 2, 2)],
        )
    for held_by in ("007", "008"):
        with pytest.raises(ConflictError, match="has changed since"):
            approve_held_versions(spark, source, held_by, output)
    with pytest.raises(LookupError, match="No run 009"):
        approve_held_versions(spark, source, "009", output)
    force_approved_df = approve_held_versions(
        spark, source, "008", output, table=GROUPS.name, despite_changes=True
    )
    assert_same_rows(
        force_approved_df.select("bridge", "child", "status"),
        [("groups", 3, 1), ("groups", 1, 2)],
    )
