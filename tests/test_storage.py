"""Test versioned folders, scratch space, the warehouse and its copy-on-write clones."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df, record, values, write_rows
from tiffin.schema import ORDERS, RESTAURANTS
from tiffin.sources.scratch import (
    Scratch,
    materialize,
    get_checkpoint_dir,
    temporary_results,
)
from tiffin.sources.tables import TableFolder
from tiffin.sources.trial import TrialWarehouse
from tiffin.sources.versions import PATCH, VersionedFolder
from tiffin.sources.warehouse import create_warehouse, open_warehouse


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def create_orders_df(spark, order_weeks: dict):
    return create_df(
        spark, ORDERS, [record(n, week_number=week) for n, week in order_weeks.items()]
    )


def get_order_weeks(tables) -> dict:
    rows = tables.orders.select("order_id", "week_number").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_uncommitted_version_is_ignored(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.new_version() as path:
        spark.range(1).write.parquet(f"{path}/ids")
    with pytest.raises(InterruptedError), folder.new_version() as uncommitted_path:
        spark.range(5).write.parquet(f"{uncommitted_path}/ids")
        raise InterruptedError
    assert folder.read("ids").count() == 1

    with folder.new_version(PATCH) as path:
        spark.range(2).write.parquet(f"{path}/ids")
    assert folder.read_appended("ids", "id bigint").count() == 3
    assert folder.obsolete() == [uncommitted_path]


def test_only_versions_from_current_run_are_discarded(spark, tmp_path):
    previous_run, current_run = (
        VersionedFolder(spark, str(tmp_path)) for _ in range(2)
    )
    paths = []
    for run in (previous_run, current_run, current_run):
        with run.new_version() as path:
            paths.append(local(path))
    current_run.discard_own_versions(keep=current_run.versions())
    assert [path.exists() for path in paths] == [True, False, True]


def test_scratch_folder_is_created_in_checkpoint_dir_and_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert local(scratch.path).parent == local(get_checkpoint_dir(spark))
    assert not local(scratch.path).exists()


def test_cluster_requires_explicit_checkpoint_dir():
    def create_cluster_session_stub(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            create_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_cluster_session_stub({}))


def test_append_matches_columns_by_name(spark, warehouse):
    df = create_df(spark, RESTAURANTS, [record(1)])
    warehouse.append(RESTAURANTS, df.selectExpr(*reversed(df.columns), "1 AS further"))
    assert_rows_equal(warehouse.restaurants, values(RESTAURANTS, [record(1)]))


def test_append_ignores_temporary_files_from_interrupted_write(
    spark, warehouse, tmp_path
):
    (version_dir,) = (tmp_path / "warehouse" / ORDERS.name).glob("version=*")
    orphan_file = (
        version_dir / "_temporary/0/task_0_0001_m_000000/week_number=1/part-0.parquet"
    )
    write_rows(orphan_file, ORDERS, [record(1)])
    warehouse.append(ORDERS, create_orders_df(spark, {1: 1}))
    assert get_order_weeks(warehouse) == {1: 1}

    write_rows(orphan_file, ORDERS, [record(2)])
    warehouse.append(ORDERS, create_orders_df(spark, {2: 1}))
    assert get_order_weeks(warehouse) == {1: 1, 2: 1}


def test_partition_overwrites_and_later_appends_survive_catalog_loss(spark, warehouse):
    warehouse.append(ORDERS, create_orders_df(spark, {1: -1, 2: 2, 3: None, 4: 4}))
    warehouse.replace(
        ORDERS, create_orders_df(spark, {5: None, 6: 6, 7: -1}), [-1, 2, 6, None]
    )
    warehouse.append(ORDERS, create_orders_df(spark, {8: 2, 9: None, 10: 4}))
    expected = {4: 4, 5: None, 6: 6, 7: -1, 8: 2, 9: None, 10: 4}
    assert get_order_weeks(warehouse) == expected

    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    assert (
        get_order_weeks(open_warehouse(spark, warehouse.database, warehouse.location))
        == expected
    )


def test_reset_empties_tables_without_deleting_files(spark, warehouse, tmp_path):
    warehouse.append(ORDERS, create_orders_df(spark, {1: 1}))
    files = list_data_files(tmp_path)
    assert get_order_weeks(
        create_warehouse(spark, warehouse.database, warehouse.location)
    ) == {1: 1}
    assert warehouse.obsolete_folders() == []

    reset_warehouse = create_warehouse(
        spark, warehouse.database, warehouse.location, reset=True
    )
    assert get_order_weeks(reset_warehouse) == {}
    assert list_data_files(tmp_path) == files
    assert {
        file
        for path in reset_warehouse.obsolete_folders()
        for file in list_data_files(local(path))
    } == files


def test_reset_does_not_drop_table_outside_warehouse_location(
    spark, database, tmp_path
):
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/theirs'")
    spark.range(3).write.saveAsTable(f"{database}.order_history")
    with pytest.raises(ValueError, match="is not stored in"):
        create_warehouse(spark, database, str(tmp_path / "ours"), reset=True)
    assert spark.table(f"{database}.order_history").count() == 3


def test_bucket_count_cannot_change_after_creation(spark, warehouse):
    with pytest.raises(ValueError, match="0 buckets"):
        create_warehouse(spark, warehouse.database, warehouse.location, buckets=4)


def test_open_raises_when_location_has_no_warehouse(spark, database, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, database, str(tmp_path))


def test_table_import_preserves_weeks_and_rejects_second_import(
    spark, warehouse, sample_dir
):
    source = TableFolder(spark, sample_dir)
    warehouse.move_in(source)
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    reopened_warehouse = open_warehouse(spark, warehouse.database, warehouse.location)
    assert get_order_weeks(reopened_warehouse) == get_order_weeks(source)
    with pytest.raises(ValueError, match="in use"):
        warehouse.move_in(source)


def test_publish_overwrites_and_set_aside_appends(spark, warehouse):
    for row_count in (1, 2):
        assert warehouse.publish("latest", spark.range(row_count)).count() == row_count
        assert warehouse.set_aside("kept", spark.range(row_count)).count() == row_count
    for name, row_count in (("latest", 2), ("kept", 3)):
        assert spark.table(warehouse.sql_name(name)).count() == row_count
        assert warehouse.side_table(name).count() == row_count
    with pytest.raises(ValueError, match="stored tables"):
        warehouse.publish(ORDERS.name, spark.range(1))


def test_copy_on_write_clone_reads_own_writes_without_modifying_source(
    spark, warehouse, tmp_path
):
    warehouse.append(ORDERS, create_orders_df(spark, {1: 1, 2: 2, 3: None}))
    files = list_data_files(tmp_path)
    with TrialWarehouse(warehouse, keep_files=True) as clone:
        clone.append(ORDERS, create_orders_df(spark, {4: 1, 5: 2}))
        clone.replace(ORDERS, create_orders_df(spark, {6: 2}), [2])
        assert get_order_weeks(clone) == {1: 1, 3: None, 4: 1, 6: 2}
        clone.replace(ORDERS, clone.orders.filter("order_id < 4"))
        assert get_order_weeks(clone) == {1: 1, 3: None}

    assert not spark.catalog.databaseExists(clone.database)
    assert clone.written_rows(ORDERS).count() == 2
    assert get_order_weeks(warehouse) == {1: 1, 2: 2, 3: None}
    assert list_data_files(tmp_path) == files


def test_merged_version_supersedes_source_versions_after_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for _ in range(4):
        with folder.new_version(PATCH):
            pass
    first_patch, *later_patches = patches = folder.versions()
    with folder.merged_version(later_patches) as merged_path:
        assert folder.versions() == patches
    assert [version.path for version in folder.versions()] == [
        first_patch.path,
        merged_path,
    ]
    assert folder.obsolete() == [version.path for version in later_patches]


def test_temporary_results_deletes_only_data_materialized_in_scope(spark):
    retained_df = materialize(spark.range(3))
    with temporary_results():
        temp_file, *_ = materialize(spark.range(3)).inputFiles()
        assert local(temp_file).exists()
    assert not local(temp_file).exists() and retained_df.count() == 3
