import random
from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import at, collect_multiset, make_df, collect_tuples, values
from tillhouse.errors import InputError, WarehouseError
from tillhouse.schemas import WRITE_MODE_PROPERTIES
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.history import TableHistory
from tillhouse.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from tillhouse.storage.warehouse import Snapshot, Warehouse


def make_range_df(spark, start, end):
    return spark.range(start, end, 1, 1)


def ids(df):
    return sorted(values(df, "id"))


def reopen_warehouse(warehouse):
    """Open the same storage under a new namespace to simulate a later run without a metastore."""
    return Warehouse(
        warehouse.spark, warehouse.root, f"{warehouse.namespace.name}_later"
    )


def test_replace_preserves_table_properties_and_active_readers(spark, warehouse):
    warehouse.replace("t", make_range_df(spark, 0, 2))
    table = warehouse.namespace.qualified("t")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('team' = 'finance')")
    original_df = spark.table(table)

    warehouse.replace("t", warehouse.read("t").selectExpr("id + 10 AS id"))
    assert (ids(original_df), ids(spark.table(table))) == ([0, 1], [10, 11])
    warehouse.replace("t", warehouse.read("t").selectExpr("id", "'wider' AS note"))
    assert spark.table(table).columns == ["id", "note"]
    properties = dict(warehouse.namespace.properties("t").collect())
    assert properties.items() >= (WRITE_MODE_PROPERTIES | {"team": "finance"}).items()
    assert ids(original_df) == [0, 1]


def test_replaced_versions_are_deleted_after_retention_period(spark, warehouse):
    warehouse.keep_replaced = timedelta(0)
    for _ in range(4):
        warehouse.replace("t", make_range_df(spark, 0, 1))
    assert len(warehouse.folder("t").versions()) == 2


def test_append_does_not_list_files_of_previous_loads(spark, warehouse, monkeypatch):
    def get_files_discovered():
        return (
            spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
        )

    warehouse.append("t", make_range_df(spark, 0, 1))
    assert ids(spark.table(warehouse.namespace.qualified("t"))) == [0]
    reopen_warehouse(warehouse).append("t", make_range_df(spark, 1, 2))
    listed_dirs = []
    original_names = HadoopFileSystem.names
    discovered_before = get_files_discovered()
    monkeypatch.setattr(
        HadoopFileSystem,
        "names",
        lambda fs, folder: listed_dirs.append(folder) or original_names(fs, folder),
    )
    warehouse.append("t", make_range_df(spark, 2, 3))
    assert (
        set(listed_dirs) == {warehouse.folder("t").path}
        and get_files_discovered() == discovered_before
    )
    assert ids(spark.table(warehouse.namespace.qualified("t"))) == [0, 1, 2]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", make_range_df(spark, 0, 2))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('lost'), id) AS id"
    )
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(PySparkException):
            write("t", failing_df)
    assert (
        ids(warehouse.read("t")) == ids(reopen_warehouse(warehouse).read("t")) == [0, 1]
    )


def test_append_is_idempotent_per_load_id_after_replace(spark, warehouse):
    assert warehouse.append("t", make_range_df(spark, 0, 1), 1)
    assert warehouse.append("t", make_range_df(spark, 1, 2), 2)
    warehouse.replace("t", warehouse.read("t"))
    assert not warehouse.append("t", make_range_df(spark, 1, 2), 2)
    assert warehouse.append("t", make_range_df(spark, 2, 3))
    assert (ids(warehouse.read("t")), ids(warehouse.read_loads("t", 3))) == (
        [0, 1, 2],
        [2],
    )
    with pytest.raises(InputError, match="cannot take"):
        warehouse.append("t", make_range_df(spark, 0, 1).selectExpr("string(id) AS id"))


def test_reopened_warehouse_discovers_tables_and_preserves_files_of_previous_runs(
    spark, warehouse
):
    warehouse.replace("kept", make_range_df(spark, 0, 2), bucket_by="id")
    warehouse.replace("gone", make_range_df(spark, 0, 2))
    previous_version_dirs = [
        warehouse.folder(name).current() for name in ("gone", "kept")
    ]
    checkpoint_path = warehouse.folder("gone").progress()

    reopened = reopen_warehouse(warehouse)
    assert ids(reopened.read("kept")) == [0, 1]
    reopened.drop("gone")
    reopened.replace("kept", make_range_df(spark, 5, 6))
    reopened.purge("kept")
    assert reopened.leftovers() == previous_version_dirs
    assert reopened.folder("gone").progress() != checkpoint_path
    assert reopen_warehouse(reopened).namespace.table_names() == ["kept"]


def test_opening_warehouse_syncs_catalog_with_storage(spark, warehouse):
    warehouse.replace("t", make_range_df(spark, 0, 1))
    reopen_warehouse(warehouse).replace("t", make_range_df(spark, 7, 8))
    assert ids(
        Warehouse(spark, warehouse.root, warehouse.namespace.name).read("t")
    ) == [7]


def test_tables_not_owned_by_warehouse_are_not_modified(spark, warehouse):
    table = warehouse.namespace.qualified("theirs")
    make_range_df(spark, 0, 1).write.saveAsTable(table)
    with pytest.raises(InputError, match="does not belong"):
        warehouse.drop("theirs")
    with pytest.raises(InputError, match="does not belong"):
        warehouse.replace("theirs", make_range_df(spark, 5, 6))
    assert ids(spark.table(table)) == [0]
    assert warehouse.stored_names() == []
    with pytest.raises(ValueError):
        warehouse.replace("../escape", make_range_df(spark, 0, 1))


def test_time_travel_reads_every_snapshot(spark):
    warehouse = Warehouse.temporary(spark, keep_history=True)
    large_id = 2**62 + 1
    warehouse.append(
        "t", make_range_df(spark, 0, 0), snapshot=Snapshot(large_id, at(days=0))
    )
    warehouse.append("t", make_range_df(spark, 0, 3), snapshot=Snapshot(5, at(days=1)))
    warehouse.replace("t", make_range_df(spark, 7, 9), snapshot=Snapshot(9, at(days=2)))
    warehouse.append("t", make_range_df(spark, 8, 9), snapshot=Snapshot(2, at(days=3)))
    evolved_df = make_range_df(spark, 0, 4).selectExpr("id", "1 AS added")
    warehouse.replace("t", evolved_df, bucket_by="id", snapshot=Snapshot(1, at(days=4)))

    history = TableHistory(reopen_warehouse(warehouse), "t")
    assert collect_tuples(
        history.commits(), "snapshot_id", "parent_snapshot_id", "added_rows"
    ) == [
        (large_id, None, 0),
        (5, large_id, 3),
        (9, 5, 2),
        (2, 9, 1),
        (1, 2, 4),
    ]
    assert values(history.row_counts(), "row_count") == [0, 3, 2, 3, 4]
    assert [ids(history.read(snapshot_id)) for snapshot_id in (large_id, 5, 9, 2)] == [
        [],
        [0, 1, 2],
        [7, 8],
        [7, 8, 8],
    ]
    assert [history.snapshot_at(at(days=days)) for days in (-1, 1, 2.5)] == [None, 5, 9]
    with pytest.raises(InputError, match="no snapshot"):
        history.read(404)


def test_append_backlog_creates_one_version_per_snapshot_including_empty_ones(spark):
    warehouse = Warehouse.temporary(spark, keep_history=True)
    backlog_df = make_df(spark, [(7, 3), (5, 1), (6, 1)], "id bigint, commit_no int")
    snapshots = [Snapshot(snapshot_id) for snapshot_id in range(4)]
    with pytest.raises(ValueError):
        warehouse.append_backlog("t", backlog_df, "commit_no", snapshots[:3])
    warehouse.append_backlog("t", backlog_df, "commit_no", snapshots)

    history = TableHistory(warehouse, "t")
    assert values(history.commits(), "added_rows") == [0, 2, 0, 1]
    assert [ids(history.read(snapshot_id)) for snapshot_id in range(4)] == [
        [],
        [5, 6],
        [5, 6],
        [5, 6, 7],
    ]
    assert ids(warehouse.read("t")) == [5, 6, 7]


@pytest.mark.parametrize("base_rows", [3, 100_000])
def test_merge_upserts_and_deletes_match_reference_dict(
    spark, warehouse, monkeypatch, base_rows
):
    monkeypatch.setattr("tillhouse.storage.warehouse._TIDY_EVERY", 2)
    initial_df = make_range_df(spark, 0, base_rows).selectExpr(
        "id", "id AS value", "'hidden' AS note"
    )
    warehouse.replace("t", initial_df, keys=["id"], hidden=["note"])
    expected = {key: key for key in range(base_rows)}
    rng = random.Random(5)
    for load_id in range(1, 5):
        deleted_keys, upserted_keys = (
            rng.sample([None, *range(6)], 3) for _ in range(2)
        )
        changes = [(key, -1, True) for key in deleted_keys] + [
            (key, load_id, False) for key in upserted_keys
        ]
        for is_new in (True, False):
            assert (
                warehouse.merge(
                    "t",
                    make_df(spark, changes, "id long, value long, _removed boolean"),
                    load_id,
                )
                == is_new
            )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, load_id)
    reopened = reopen_warehouse(warehouse)
    catalog_dfs = (
        spark.table(instance.namespace.qualified("t"))
        for instance in (warehouse, reopened)
    )
    assert all(
        collect_multiset(df) == Counter(expected.items())
        for df in (warehouse.read("t"), reopened.read("t"), *catalog_dfs)
    )
    assert collect_multiset(warehouse.read_changes("t", 4).drop("note")) == Counter(
        changes
    )
    assert len(warehouse.folder("t").versions()) == (2 if base_rows == 3 else 1)


def test_expire_deletes_only_files_unreferenced_by_retained_snapshots(spark):
    warehouse = Warehouse.temporary(spark, keep_history=True)
    for day, write in enumerate(
        [warehouse.append, warehouse.replace, warehouse.append, warehouse.replace]
    ):
        write(
            "t",
            make_range_df(spark, day, day + 1),
            snapshot=Snapshot(day, at(days=day)),
        )
    version_dirs = warehouse.folder("t").versions()
    for cutoff in (at(days=2), at(days=2), at(days=-1)):
        TableHistory(warehouse, "t").expire(cutoff)
    assert warehouse.folder("t").versions() == version_dirs[1:]

    warehouse.append("t", make_range_df(spark, 4, 5), snapshot=Snapshot(4, at(days=4)))
    history = TableHistory(reopen_warehouse(warehouse), "t")
    assert collect_tuples(history.commits(), "version_no", "parent_snapshot_id") == [
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    _, versions_view = history.register_views()
    assert sorted(collect_tuples(spark.table(versions_view))) == [
        (2, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (4, 4),
    ]
    assert (
        len(
            spark.sql(
                f"SELECT * FROM {versions_view} WHERE snapshot_id = 3"
            ).inputFiles()
        )
        == 1
    )
    for expired_id in (0, 1):
        with pytest.raises(InputError, match="no snapshot"):
            history.read(expired_id)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, warehouse
):
    with scratch_scope(spark):
        (file,) = materialize(make_range_df(spark, 0, 1)).inputFiles()
        assert get_checkpoint_dir(spark).removeprefix(
            "file:"
        ) in file and warehouse.files.exists(file)
    assert not warehouse.files.exists(file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_local_mode_creates_checkpoint_dir_only_when_unconfigured():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=context
    )
    default_session = SimpleNamespace(conf={}, sparkContext=context)
    assert [
        get_checkpoint_dir(configured_session),
        get_checkpoint_dir(default_session),
    ] == checkpoint_dirs
    assert checkpoint_dirs[0] == "hdfs:///scratch" and Path(checkpoint_dirs[1]).is_dir()
