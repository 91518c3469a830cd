"""Tables are published atomically, and restarting a run is idempotent."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from branchwork.jobs import JOBS
from branchwork.plans import intake, maintenance, rebuild
from branchwork.plans.run import Run
from branchwork.sources.catalog import as_stored, read_table
from branchwork.sources.products import QUARANTINE, get_table
from branchwork.sources.releases import (
    ConflictError,
    ReleaseExpiredError,
    PublishedTable,
)
from branchwork.sources.tables import (
    DESCENDANTS,
    FAMILY,
    GROUPS,
    HISTORY,
    LEDGER,
    MEMBERS,
    PERFORMANCE,
    Table,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    physical_plan,
    count_stored_rows,
    run_sql,
    get_sample_dir,
    inject_publish_failure,
)

NUMBERS = Table("numbers", {"id": "bigint", "slice": "int"}, split_by="slice")


def create_numbers_df(spark, *ids):
    """Create a DataFrame of the given ids with ``id div 10`` as the partition value (null for ids below 10)."""
    df = spark.range(100).filter(f"id IN ({', '.join(map(str, ids)) or 'NULL'})")
    return df.selectExpr("id", "nullif(id div 10, 0) AS slice")


def read_published_ids(spark, output):
    return sorted(row.id for row in read_table(spark, output, NUMBERS).collect())


def list_success_markers(output):
    return sorted(Path(output).glob("*/*/_SUCCESS"))


def test_releases_support_overwrite_append_and_partition_overwrite(
    spark, empty, output
):
    def start_run():
        return Run.start(spark, "test", empty, output)

    start_run().publish(NUMBERS, create_numbers_df(spark, 1, 10, 11, 20))
    start_run().append(NUMBERS, create_numbers_df(spark, 2, 12, 30))
    assert read_published_ids(spark, output) == [1, 2, 10, 11, 12, 20, 30]
    start_run().publish_slices(NUMBERS, create_numbers_df(spark, 15, 40))
    start_run().publish_slices(NUMBERS, create_numbers_df(spark))
    start_run().append(NUMBERS, create_numbers_df(spark, 16))
    assert read_published_ids(spark, output) == [1, 2, 15, 16, 20, 30, 40]
    start_run().publish(NUMBERS, create_numbers_df(spark))
    assert read_published_ids(spark, output) == []


def test_failed_write_is_not_visible_and_can_be_retried(spark, empty, output):
    Run.start(spark, "test", empty, output).publish(
        NUMBERS, create_numbers_df(spark, 1)
    )
    run = Run.start(spark, "test", empty, output, "second")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        run.publish(
            NUMBERS, create_numbers_df(spark, 2, 99).filter("1 / (99 - id) > 0")
        )
    assert read_published_ids(spark, output) == [1]
    run.publish(NUMBERS, create_numbers_df(spark, 2, 99))
    assert read_published_ids(spark, output) == [2, 99]


def test_files_without_success_marker_are_ignored(spark, empty, output):
    Run.start(spark, "test", empty, output).publish(
        NUMBERS, create_numbers_df(spark, 1)
    )
    writer = create_numbers_df(spark, 2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(
        f"{output}/numbers/release=00000002.replace.test.killed", partitionBy="slice"
    )
    assert read_published_ids(spark, output) == [1]


def test_run_id_rejects_path_traversal(spark, small, output):
    with pytest.raises(ValueError, match="run id"):
        rebuild.rebuild_groups(spark, small, output, run_id="../elsewhere")


def test_rebuild_retains_previous_version_and_can_be_rolled_back(spark, unruly, output):
    first = rebuild.rebuild_groups(spark, unruly, output, "monday")
    second = rebuild.rebuild_groups(spark, unruly, output, "tuesday")
    previous_live = [row for row in first.collect() if row.acg_registro_activo == 1]
    assert_same_rows(
        second.filter("acg_registro_activo <> 1"),
        [(owner, child, 2) for owner, child, _ in previous_live],
    )
    maintenance.rollback_bridges(spark, unruly, output)
    assert_same_rows(read_table(spark, output, GROUPS), previous_live)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.resume_performance,
        maintenance.label_generations,
    ],
)
def test_job_is_idempotent_across_runs(spark, unruly, output, job):
    assert_same_rows(
        job(spark, unruly, output, "monday").collect(),
        job(spark, unruly, output, "tuesday"),
    )


def test_family_merge_is_idempotent_and_preserves_other_versions(spark, unruly, output):
    assert maintenance.family_delta(spark, unruly, output).count() > 0
    assert maintenance.family_delta(spark, unruly, output).count() == 0
    not_live = "acf_registro_activo IS DISTINCT FROM 1"
    assert_same_rows(
        read_table(spark, output, FAMILY).filter(not_live),
        read_table(spark, unruly, FAMILY).filter(not_live),
    )


def test_landing_is_idempotent_and_supports_partition_pruning(spark, unruly, output):
    intake.land_source_tables(spark, unruly, output)
    intake.land_source_tables(spark, unruly, output)
    for table in (MEMBERS, PERFORMANCE, HISTORY, LEDGER):
        assert_matches_sql(
            read_table(spark, output, table), unruly, f"SELECT * FROM {table.name}"
        )
    assert "PartitionFilters: [isnotnull(periodo" in physical_plan(
        JOBS["generation_pairs"](spark, output)
    )


def test_deduplicated_ledger_is_complete_and_has_no_duplicates(spark, unruly, output):
    intake.repeated_payments(spark, unruly, output)
    assert_matches_sql(
        read_table(spark, output, LEDGER),
        unruly,
        f"SELECT DISTINCT * FROM {LEDGER.name}",
    )
    assert intake.repeated_payments(spark, output).count() == 0


def test_every_member_is_either_valid_or_quarantined(spark, unruly, output):
    intake.validate_members(spark, unruly, output)
    valid = to_multiset(read_table(spark, output, MEMBERS))
    quarantined = read_table(spark, output, QUARANTINE)
    assert valid and valid + to_multiset(quarantined.drop("problems")) == to_multiset(
        run_sql(unruly, "SELECT * FROM clientes")[1]
    )


def test_renumbered_master_passes_interval_audit_and_preserves_other_columns(
    spark, unruly, output
):
    intake.renumber_tree(spark, unruly, output)
    assert JOBS["audit_intervals"](spark, output).count() == 0
    nested_set_cols = ("armadoini", "armadofin", "armadonum", "armadodeep")
    renumbered, original = (
        read_table(spark, source, MEMBERS).drop(*nested_set_cols)
        for source in (output, unruly)
    )
    assert_same_rows(renumbered, original)


def test_jobs_sharing_a_run_id_are_not_skipped(spark, unruly, output, tmp_path):
    def run_rebuilds(output_dir, first_run_id, second_run_id):
        rebuild.rebuild_family(spark, unruly, output_dir, first_run_id)
        return rebuild.rebuild_network(spark, unruly, output_dir, second_run_id).filter(
            "bridge = 'family'"
        )

    assert_same_rows(
        run_rebuilds(output, "monday", "monday"),
        run_rebuilds(tmp_path / "other", "monday", "tuesday"),
    )


def test_concurrent_write_raises_conflict_and_can_be_retried(spark, empty, output):
    first, second = (
        Run.start(spark, job, empty, output, "monday") for job in ("first", "second")
    )
    assert first.previous(NUMBERS) is second.previous(NUMBERS) is None
    first.append(NUMBERS, create_numbers_df(spark, 1))
    with pytest.raises(ConflictError):
        second.append(NUMBERS, create_numbers_df(spark, 2))
    assert (
        read_published_ids(spark, output) == [1]
        and count_stored_rows(output, NUMBERS) == 1
    )
    for job in ("second", "first"):
        Run.start(spark, job, empty, output, "monday").append(
            NUMBERS, create_numbers_df(spark, 2)
        )
    assert read_published_ids(spark, output) == [1, 2]


def test_labelling_writes_only_live_rows_and_purge_writes_no_rows(
    spark, unruly, output
):
    live_count = (
        maintenance.label_generations(spark, unruly, output)
        .filter("acd_registro_activo = 1")
        .count()
    )
    stored_count = count_stored_rows(output, DESCENDANTS)
    labelled = maintenance.label_generations(spark, unruly, output)
    maintenance.purge(Run.start(spark, "test", unruly, output), DESCENDANTS)
    assert count_stored_rows(output, DESCENDANTS) == stored_count + live_count
    assert_same_rows(
        read_table(spark, output, DESCENDANTS),
        labelled.filter("(acd_registro_activo > 1) IS NOT TRUE"),
    )


def test_live_version_can_become_empty(spark, unruly, empty, output):
    maintenance.family_delta(spark, unruly, output)
    stored_count = count_stored_rows(output, FAMILY)
    maintenance.family_delta(spark, empty, output)
    other_versions = read_table(spark, unruly, FAMILY).filter(
        "acf_registro_activo IS DISTINCT FROM 1"
    )
    assert_same_rows(read_table(spark, output, FAMILY), other_versions)
    assert count_stored_rows(output, FAMILY) == stored_count


def test_expire_deletes_only_current_run_directories_and_reports_others(
    spark, empty, output
):
    Run.start(spark, "earlier", empty, output).publish(
        NUMBERS, create_numbers_df(spark, 1, 10)
    )
    run = Run.start(spark, "later", empty, output)
    for phase, ids in enumerate([(11, 20), (21,), (30,)]):
        run.phase(str(phase)).publish_slices(NUMBERS, create_numbers_df(spark, *ids))
    (orphan_dir,) = run.expire(NUMBERS, keep=2)
    assert (
        ".earlier." in orphan_dir
        and orphan_dir.endswith("slice=1")
        and Path(orphan_dir).exists()
    )
    assert run.expire(NUMBERS, keep=2) == [orphan_dir]
    assert read_published_ids(spark, output) == [1, 11, 21, 30]
    assert count_stored_rows(output, NUMBERS) == 5

    table = PublishedTable(spark, output, NUMBERS)
    assert table.read_release(3).count() == 3
    with pytest.raises(ReleaseExpiredError):
        table.read_release(2)


def test_every_directory_is_referenced_or_reported_as_orphan_after_restart(
    spark, empty, output
):
    def publish_three_releases(run):
        for phase in "123":
            run.phase(phase).publish(
                NUMBERS, create_numbers_df(spark, int(phase), 10 * int(phase))
            )

    with mock.patch.object(
        PublishedTable, "_commit", side_effect=Stopped
    ), pytest.raises(Stopped):
        publish_three_releases(Run.start(spark, "test", empty, output, "monday"))
    with inject_publish_failure(NUMBERS.name, "2.monday"), pytest.raises(Stopped):
        publish_three_releases(Run.start(spark, "test", empty, output, "monday"))
    publish_three_releases(
        restarted := Run.start(spark, "test", empty, output, "monday")
    )
    orphan_dirs = restarted.expire(NUMBERS, keep=1)
    referenced_files = {
        file.removeprefix("file://")
        for file in read_table(spark, output, NUMBERS).inputFiles()
    }
    orphan_files = {
        str(file)
        for directory in orphan_dirs
        for file in Path(directory).rglob("*.parquet")
    }
    assert len(orphan_dirs) == 2 and not referenced_files & orphan_files
    assert referenced_files | orphan_files == set(
        map(str, Path(output).rglob("*.parquet"))
    )


@pytest.mark.parametrize(
    "job",
    [
        "repeated_payments",
        "renumber_tree",
        "validate_members",
        "net_ledger",
        "family_delta",
        "stream_earner_weeks",
    ],
)
def test_compaction_preserves_all_stored_columns(spark, unruly, output, job):
    JOBS[job](spark, unruly, output)
    for table_dir in Path(output).glob("[!_]*"):
        table = as_stored(spark, output, get_table(table_dir.name))
        stored_columns = {
            name
            for file in table_dir.rglob("*.parquet")
            for name in pq.read_schema(file).names
        }
        assert stored_columns <= set(table.columns)
        before = read_table(spark, output, table).collect()
        assert_same_rows(
            maintenance.compact_table(spark, unruly, table.name, output), before
        )
        assert_same_rows(
            read_table(
                spark, output, as_stored(spark, output, get_table(table_dir.name))
            ),
            before,
        )


def test_retire_members_removes_only_reported_pairs_and_is_idempotent(
    spark, unruly, output
):
    retired = (
        maintenance.retire_members(spark, unruly, output)
        .filter("bridge = 'descendants'")
        .collect()
    )
    removed = {(row.owner, row.child, 1) for row in retired}
    expected = [
        row
        for row in read_table(spark, unruly, DESCENDANTS).collect()
        if (*row[:2], row[3]) not in removed
    ]
    assert removed
    assert_same_rows(read_table(spark, output, DESCENDANTS), expected)
    assert maintenance.retire_members(spark, unruly, output).count() == 0


def test_netting_drops_matched_pairs_and_preserves_totals(spark, output):
    source = get_sample_dir("sf0.001")
    pair_count = intake.net_ledger(spark, source, output).filter("matched").count()
    netted = read_table(spark, output, LEDGER)
    distinct = read_table(spark, source, LEDGER).distinct()
    assert 0 < 2 * pair_count == distinct.count() - netted.count()
    totals = (
        df.groupBy("destino", "periodo").sum("importe") for df in (netted, distinct)
    )
    assert_same_rows(*(df.filter("`sum(importe)` <> 0") for df in totals))
