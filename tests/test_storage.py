"""Table writes are atomic, and scratch directories are created under the shared root."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.comparing import collect_sorted_rows
from tests.making import Stopped, stopping_at
from vaultmart.operators.validation import ContractError
from vaultmart.schemas import TableSpec
from vaultmart.storage.folders import Folder
from vaultmart.storage.scratch import (
    materialize,
    create_scratch_folder,
    releasing_scratch,
    remove_if_scratch,
    scratch_scope,
    get_shared_root,
)
from vaultmart.storage.table import MicroBatch, Table

DDL = "id int NOT NULL, note string, shelf string"
UNPARTITIONED_SPEC = TableSpec("raw", "notes", DDL, key=("id",))
PARTITIONED_SPEC = TableSpec("raw", "notes", DDL, key=("id",), partition_by="shelf")
BUCKETED_SPEC = TableSpec("raw", "notes", DDL, key=("id",), bucket_by="id")


@pytest.fixture
def notes(spark):
    def make_df(*rows: tuple):
        return spark.sql(f"VALUES {', '.join(map(str, rows))} AS t(id, note, shelf)")

    return make_df


@pytest.fixture(
    params=[UNPARTITIONED_SPEC, PARTITIONED_SPEC, BUCKETED_SPEC],
    ids=["plain", "partitioned", "bucketed"],
)
def table(spark, tmp_path, notes, request) -> Table:
    notes_table = Table(spark, str(tmp_path / "it's a table"), request.param)
    if request.param.bucket_by:
        notes_table.use_buckets(2)
    notes_table.replace(notes((1, "old", "a"), (2, "old", "b")))
    return notes_table


def test_reads_have_snapshot_isolation(table, notes):
    snapshot_df = table.read()
    table.replace(notes((3, "new", "a")))
    assert collect_sorted_rows(snapshot_df, "id") == [(1,), (2,)]
    assert collect_sorted_rows(table.read(), "id") == [(3,)]


def test_interrupted_write_is_not_visible(table, notes):
    with stopping_at("notes"), pytest.raises(Stopped):
        table.append(notes((3, "new", "a")))
    assert table.read().count() == 2
    assert len(table.unused_folders()) == 1


def test_append_missing_does_not_update_existing_rows(table, notes):
    table.append_missing(notes((1, "new", "a"), (3, "new", "a")))
    assert collect_sorted_rows(table.read(), "id", "note") == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
    ]


def test_upsert_updates_existing_rows(table, notes):
    table.upsert(notes((1, "new", "a"), (3, "new", "a")))
    assert collect_sorted_rows(table.read(), "id", "note") == [
        (1, "new"),
        (2, "old"),
        (3, "new"),
    ]


def test_compaction_preserves_rows_and_reduces_file_count(table, notes):
    for row_id in range(3, 6):
        table.append(notes((row_id, "new", "a")))
    rows_before = collect_sorted_rows(table.read())
    table.compact()
    assert collect_sorted_rows(table.read()) == rows_before
    assert table.read().selectExpr("input_file_name()").distinct().count() <= 2


def test_replayed_batch_is_ignored_and_older_batch_is_rejected(spark, table, notes):
    def append_batch(batch_id: int) -> None:
        batch_table = Table(
            spark, table.folder.path, table.spec, MicroBatch("feed", batch_id)
        )
        batch_table.append(notes((3, "new", "a")))

    for i in (0, 0, 1, 1):
        append_batch(i)
    assert table.read().count() == 4
    with pytest.raises(RuntimeError, match="checkpoint does not belong"):
        append_batch(0)


def test_concurrent_commit_from_stale_version_fails(table, notes):
    stale_version = table.version()
    table.append(notes((3, "new", "a")))
    with pytest.raises(FileExistsError):
        table.publish(stale_version.successor(folders=[]))
    assert table.read().count() == 3


def test_write_rejects_type_mismatches_and_not_null_violations(table, notes):
    df = notes((3, "new", "a"))
    with pytest.raises(ContractError, match="id is string, not int"):
        table.replace(df.selectExpr("note AS id", "note", "shelf"))
    with pytest.raises(PySparkException, match="id must not be null"):
        table.replace(df.selectExpr("nullif(id, 3) AS id", "note", "shelf"))
    assert table.read().count() == 2


def test_replace_partition_leaves_other_partition_files_unchanged(
    spark, tmp_path, notes
):
    table = Table(spark, str(tmp_path), PARTITIONED_SPEC)
    table.replace(notes((1, "old", "a"), (2, "old", "b")))
    other_files = [file for file in table.read().inputFiles() if "shelf=b" in file]
    table.replace_partition("a", notes((1, "new", "a")).limit(0))
    assert table.partitions() == ["b"]
    assert table.read().inputFiles() == other_files


def test_read_rejects_schema_mismatch(spark, tmp_path):
    Table(spark, str(tmp_path), UNPARTITIONED_SPEC).create()
    with pytest.raises(ContractError, match="expected"):
        Table(spark, str(tmp_path), TableSpec("raw", "notes", "id bigint")).read()


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_file.exists()
        assert inner_file.is_relative_to(urlparse(get_shared_root(spark)).path)
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_scratch_cleanup_drops_its_bucketed_tables_from_catalog(spark, tmp_path):
    def count_catalog_tables():
        return spark.sql("SHOW TABLES").count()

    df = spark.createDataFrame([(1, "a", "x")], DDL)
    initial_count = count_catalog_tables()
    persistent_table = Table(spark, str(tmp_path), BUCKETED_SPEC)
    with scratch_scope():
        for table in (
            persistent_table,
            Table(spark, f"{create_scratch_folder(spark)}/notes", BUCKETED_SPEC),
        ):
            table.use_buckets(2)
            table.append(df)
        assert count_catalog_tables() == initial_count + 2
    assert count_catalog_tables() == initial_count + 1
    assert collect_sorted_rows(persistent_table.read()) == [(1, "a", "x")]


def test_job_retains_only_scratch_files_referenced_by_result(spark):
    files = []

    @releasing_scratch
    def run_job():
        df = spark.range(3)
        for _ in range(2):
            df = materialize(df)
            files.append(Path(urlparse(df.inputFiles()[0]).path))
        return df

    with scratch_scope():
        assert run_job().count() == 3
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_remove_if_scratch_ignores_non_scratch_paths(spark, tmp_path):
    assert not remove_if_scratch(spark, str(tmp_path))
    assert tmp_path.exists()


def test_listing_tolerates_concurrently_archived_subfolder(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "old").mkdir(parents=True)
    (inbox / "new").write_text("abc")

    def archive(name: str) -> bool:
        (inbox / name).rename(tmp_path / name)
        return True

    assert [size for _, size in Folder(spark, str(inbox)).entries(archive)] == [3]
