from random import Random
from types import SimpleNamespace

import pytest

from reelmart.errors import MissingTableError
from reelmart.frames import create_small_df
from reelmart.session import map_concurrently
from reelmart.storage.scratch import (
    get_checkpoint_folder,
    temporary_stash,
    resolve_work_folder,
)
from reelmart.storage.warehouse import MAX_PATCHES, TOMBSTONE_COLUMN, Warehouse
from tests.support import hours, collect_sorted_rows, settings


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key int, value string")


def test_transaction_commits_tables_atomically(spark, warehouse):
    reader = Warehouse(spark, str(warehouse.root))
    with warehouse.transaction() as tx:
        tx.replace("first", pairs(spark, (1, "a")))
        assert "first" not in reader.snapshot()
        tx.replace("second", tx.read("first"))
        tx.progress["job"] = {"done": 1}
    snapshot = reader.snapshot()
    assert (
        collect_sorted_rows(snapshot.read("first"))
        == collect_sorted_rows(snapshot.read("second"))
        == [(1, "a")]
    )
    assert snapshot.progress == {"job": {"done": 1}}


def test_failed_transaction_commits_nothing(spark, warehouse):
    warehouse.store("first", pairs(spark, (1, "old")))
    with pytest.raises(Exception, match="broken"), warehouse.transaction() as tx:
        tx.replace("first", pairs(spark, (1, "new")))
        tx.replace(
            "second", spark.range(1).selectExpr("int(raise_error('broken')) AS id")
        )
    assert collect_sorted_rows(warehouse.read("first")) == [(1, "old")]
    assert "second" not in warehouse.snapshot()


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    warehouse.store("table", pairs(spark, (1, "old")))
    old_snapshot = warehouse.snapshot()
    warehouse.store("table", warehouse.read("table").union(pairs(spark, (2, "new"))))
    assert collect_sorted_rows(old_snapshot.read("table")) == [(1, "old")]
    assert warehouse.snapshot().row_count("table") == 2


def test_appends_keep_all_rows_and_compact_only_small_parts(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("reelmart.storage.warehouse.MAX_PARTS", 4)
    warehouse.store("table", pairs(spark, *[(-1, None)] * 50))
    (large_part,) = warehouse.snapshot().tables["table"].parts
    for key in range(7):
        with warehouse.transaction() as tx:
            tx.append("table", pairs(spark, (key, "a")))
    assert collect_sorted_rows(warehouse.read("table")) == [(-1, None)] * 50 + [
        (key, "a") for key in range(7)
    ]
    assert (
        large_part in tx.tables["table"].parts and len(warehouse.folders_in_use()) <= 4
    )


def test_log_keeps_latest_rows_per_label(spark, warehouse):
    schema = "at timestamp, day date, seconds map<string, double>"
    latest_row = (hours(1.5), hours(0).date(), {"load": 0.5})
    for label, rows in [
        ("a", [(None, None, None)]),
        ("b", [(hours(0), None, {})]),
        ("a", [latest_row]),
        ("b", []),
    ]:
        with warehouse.transaction() as tx:
            tx.record("log", label, rows, schema)
    assert collect_sorted_rows(Warehouse(spark, str(warehouse.root)).read("log")) == [
        (*latest_row[:2], [("load", 0.5)])
    ]


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="titles_raw has not been written"):
        warehouse.read("titles_raw")


def test_temporary_stash_removes_only_its_own_folder(spark, tmp_path):
    get_checkpoint_folder(spark)
    (tmp_path / "theirs").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), temporary_stash(
            spark.range(3), spark
        ) as df:
            assert df.count() == 3 and len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


@pytest.mark.parametrize("size", [5, 1000])
def test_patches_upsert_and_delete_by_key(spark, warehouse, size):
    rng = Random(size)
    expected = dict.fromkeys(range(size), "first")
    warehouse.store("table", pairs(spark, *expected.items()))
    initial_parts = warehouse.snapshot().tables["table"].parts
    for step in range(MAX_PATCHES + 3):
        keys = rng.sample(range(-3, 6), 4)
        changes = [
            (key, rng.choice([None, str(step)]), rng.random() < 0.3) for key in keys
        ]
        with warehouse.transaction() as tx:
            tx.patch(
                "table",
                create_small_df(
                    spark, changes, f"key int, value string, {TOMBSTONE_COLUMN} boolean"
                ),
                ["key"],
            )
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert collect_sorted_rows(warehouse.read("table")) == sorted(expected.items())

    reopened_snapshot = Warehouse(spark, str(warehouse.root)).snapshot()
    assert reopened_snapshot.row_count("table") == len(expected)
    lookup_keys = [-3, -1, 0, 0, 2, 4, 500]
    matched_df = reopened_snapshot.read(
        "table", create_small_df(spark, zip(lookup_keys), "key int")
    )
    assert collect_sorted_rows(matched_df) == [
        (key, value) for key, value in sorted(expected.items()) if key in lookup_keys
    ]
    assert len(reopened_snapshot.tables["table"].patches) <= MAX_PATCHES
    assert (reopened_snapshot.tables["table"].parts == initial_parts) == (size == 1000)


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.store("table", pairs(spark, (1, "a")))
    with pytest.raises(
        ValueError, match="has the columns"
    ), warehouse.transaction() as tx:
        tx.append("table", create_small_df(spark, [(1, 2)], "key int, value int"))


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace("mine", pairs(spark, (1, "a")))
        warehouse.store("theirs", pairs(spark, (2, "b")))
    with pytest.raises(
        RuntimeError, match="another writer changed theirs"
    ), warehouse.transaction() as tx:
        tx.replace("theirs", pairs(spark, (3, "lost")))
        warehouse.store("theirs", pairs(spark, (4, "kept")))
    assert collect_sorted_rows(
        warehouse.read("mine").union(warehouse.read("theirs"))
    ) == [(1, "a"), (4, "kept")]


def test_map_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda size: results.append(1 / spark.range(size).count()), [0, 1, 2]
        )
    assert sorted(results) == [0.5, 1]


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folder_is_under_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert resolve_work_folder(session).startswith("hdfs:///shared/reelmart-")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session({}))
