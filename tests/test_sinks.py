import csv
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from groovelake.errors import NoDataError
from groovelake.folders import Folder
from groovelake.runtime import materialize, get_checkpoint_dir
from groovelake.sinks.groups import GroupedTable, compute_group_fingerprints
from groovelake.sinks.lake import Lake
from groovelake.sinks.loads import get_pending_loads
from tests.support.compare import rows_of
from tests.support.tables import parse_utc


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "part int, name string")


def test_snapshot_replaces_and_archives_previous_version(spark, lake, frame):
    table = lake.snapshot("curated/names")
    assert table.read() is None
    table.publish(frame((1, "old")))
    assert rows_of(table.publish(frame((1, "new")))) == [(1, "new")]
    first_version, second_version = table.versions()
    assert table.folder.names("version=") == [second_version]
    assert rows_of(
        spark.read.parquet((table.archive / first_version / "data").path)
    ) == [(1, "old")]


def test_publish_if_changed_skips_unchanged_data(lake, frame):
    table = lake.snapshot("curated/names")
    table.publish_if_changed(frame((1, "a"), (2, None)))
    table.publish_if_changed(frame((2, None), (1, "a")))
    assert len(table.folder.names("version=")) == len(table.versions()) == 1
    table.publish_if_changed(frame((2, ""), (1, "a")))
    assert len(table.versions()) == 2


def test_require_rows_rejects_empty_snapshot(lake, frame):
    table = lake.snapshot("curated/names")
    table.publish(frame((1, "a")))
    with pytest.raises(NoDataError):
        table.publish(frame(), require_rows=True)
    assert rows_of(table.read()) == [(1, "a")]


def test_json_and_csv_round_trip_edge_case_values(spark, lake):
    name = ' "a",\nb\\ '
    df = spark.createDataFrame(
        [(name, parse_utc("2025-06-01 00:00:00.000001"), None)],
        "name string, at timestamp, n int",
    )
    assert rows_of(lake.snapshot("raw/names", "json").publish(df)) == rows_of(df)
    lake.snapshot("curated/names").publish(df, with_csv=True)
    exported_names = []
    for path in Path(lake.root.path).glob("curated/names/*/csv/*.csv"):
        with path.open(newline="") as csv_file:
            exported_names += [record["name"] for record in csv.DictReader(csv_file)]
    assert exported_names == [name]


@pytest.mark.parametrize("kind", ["snapshot", "appending", "sliced"])
def test_failed_write_leaves_table_unchanged(lake, frame, failing_write, kind):
    table = (
        lake.sliced("names", "part")
        if kind == "sliced"
        else getattr(lake, kind)("names")
    )
    write = getattr(
        table, {"snapshot": "publish", "appending": "append", "sliced": "replace"}[kind]
    )
    write(frame((1, "before")))
    with failing_write("names"), pytest.raises(ConnectionError):
        write(frame((1, "lost")))
    assert rows_of(table.read()) == [(1, "before")]
    write(frame((1, "after")))
    assert rows_of(table.read()) == [(1, "after")] + [(1, "before")] * (
        kind == "appending"
    )


def test_append_batch_is_idempotent(lake, frame):
    table = lake.appending("raw/names")
    for batch_id in (0, 0, 1, 1):
        table.append_batch(frame((batch_id, "a")), batch_id)
    assert rows_of(table.read()) == [(0, "a"), (1, "a")]


def test_replace_overwrites_and_clears_only_target_partitions(lake, frame):
    table = lake.sliced("curated/names", "part")
    table.replace(frame((1, "kept"), (2, "old"), (3, "gone")))
    assert table.replace(frame((2, "new")), also_clear=[3]) == ["2", "3"]
    assert table.replace(frame()) == []
    first_version, _ = table.versions()
    assert rows_of(table.read()) == [(1, "kept"), (2, "new")]
    assert (table.folder / first_version).names("part=") == ["part=1"]
    assert (table.archive / first_version).names("part=") == ["part=2", "part=3"]


def test_upsert_keeps_latest_revision_regardless_of_arrival_order(spark, lake):
    table = lake.sliced("curated/names", "part")
    schema = "part int, key string, revision int"
    table.upsert(
        spark.createDataFrame([(1, "a", 5), (1, "b", 1), (2, "c", 1)], schema),
        ["key"],
        ["revision"],
    )
    assert table.upsert(
        spark.createDataFrame([(1, "a", 2), (1, "b", 2)], schema), ["key"], ["revision"]
    ) == ["1"]
    assert rows_of(table.read()) == [(1, "a", 5), (1, "b", 2), (2, "c", 1)]


def test_multi_table_transaction_is_atomic(lake, frame):
    lake.snapshot("one").publish(frame((1, "before")))
    with pytest.raises(ConnectionError), lake.all_or_nothing() as transaction:
        assert rows_of(transaction.snapshot("one").publish(frame((1, "lost")))) == [
            (1, "lost")
        ]
        raise ConnectionError
    with lake.all_or_nothing() as transaction:
        transaction.snapshot("one").publish(frame((1, "after")))
        transaction.appending("two").append(frame((2, "after")))
        assert rows_of(lake.snapshot("one").read()) == [(1, "before")]
        assert not lake.appending("two").exists()
    assert rows_of(lake.snapshot("one").read()) + rows_of(
        lake.appending("two").read()
    ) == [(1, "after"), (2, "after")]


def test_partially_committed_transaction_is_not_visible(lake, frame, monkeypatch):
    def publish_both(name):
        with lake.all_or_nothing() as transaction:
            for table_name in ("one", "two"):
                transaction.snapshot(table_name).publish(frame((1, name)))

    def fail_second_commit(folder, name, record, write_record=Folder.write_record):
        if folder.path.endswith("two/_commits"):
            raise ConnectionError
        write_record(folder, name, record)

    publish_both("before")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "write_record", fail_second_commit)
        publish_both("lost")
    assert rows_of(lake.snapshot("one").read()) == [(1, "before")]
    publish_both("after")
    assert (
        rows_of(lake.snapshot("one").read())
        == rows_of(lake.snapshot("two").read())
        == [(1, "after")]
    )
    assert len(lake.snapshot("one").versions()) == 2


def test_reports_accumulate_across_runs(lake, frame):
    lake.report("rejects", frame((1, "a"), (4, "b")), parts=F.sum("part"))
    lake.report("rejects", frame((2, "c")))
    assert rows_of(lake.read_report("rejects"), "name") == [("a",), ("b",), ("c",)]
    assert rows_of(lake.read_report("rejects_totals"), "rows", "parts") == [(2, 5)]


def test_temporary_data_is_written_to_checkpoint_dir(spark, frame):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert Lake(spark).root.path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(frame((1, "a"))).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_compaction_preserves_rows_and_last_batch_id(lake, frame):
    table = lake.appending("raw/names")
    for batch_id in range(3):
        table.append_batch(frame((batch_id, "a")), batch_id)
    table.compact()
    table.append_batch(frame((2, "a")), 2)
    assert rows_of(table.read(), "part") == [(0,), (1,), (2,)]
    assert (
        len(table.parts())
        == len(table.folder.names("version="))
        == len((table.folder / "_commits").names())
        == 1
    )


def test_read_range_returns_only_partitions_in_batch_range(lake, frame):
    table = lake.appending("raw/names", partition_by=["part"])
    assert table.read_range(frame().select("part")) is None
    table.append(frame(*[(part, "a") for part in range(6)]))
    batch_df = frame((2, "b"), (None, "b"), (4, "b"))
    assert rows_of(table.read_range(batch_df.select("part")), "part") == [
        (2,),
        (3,),
        (4,),
    ]
    assert table.read_range(frame().select("part")).isEmpty()


def test_change_log_returns_latest_rows_after_replay_and_compaction(lake, frame):
    table = replace(lake.change_log("state/names", ["part"]), max_parts=2)
    batches = [
        (0, [(1, "old"), (2, "kept")]),
        (1, [(1, "new")]),
        (1, [(1, "new")]),
        (2, [(None, "added")]),
    ]
    for batch_id, changed_rows in batches:
        table.update(frame(*changed_rows), batch_id)
    assert rows_of(table.read()) == [(None, "added"), (1, "new"), (2, "kept")]
    assert len(table.parts()) == 2


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_grouped_table_replaces_and_deletes_incrementally_then_compacts(
    request, root, failing_write, session
):
    spark = request.getfixturevalue(session)
    table = GroupedTable(Lake(spark, root), "curated/names")

    def sync_and_verify(*rows):
        df = spark.createDataFrame(list(rows), "part int, name string")
        changed_df = table.changed(
            compute_group_fingerprints(df, ["part"]), or_empty=table.index.read()
        )
        table.replace(changed_df, df.join(changed_df, "part", "left_semi"))
        assert rows_of(table.read()) == list(rows)
        return table.rows.read().count(), len(table.index.versions())

    assert sync_and_verify((1, "kept"), (2, "old"), (2, "old"), (3, "gone")) == (4, 1)
    with failing_write("index"), pytest.raises(ConnectionError):
        sync_and_verify((1, "lost"))
    assert (
        sync_and_verify((1, "kept"), (2, "new"))
        == sync_and_verify((1, "kept"), (2, "new"))
        == (5, 2)
    )
    assert sync_and_verify((1, "kept"), (2, "new"), (3, "back")) == (3, 3)


def test_pending_loads_skip_processed_cutoffs_and_continue_numbering(spark, lake):
    days = [date(2025, month, 1) for month in (1, 2, 3)]
    table = lake.appending("staging/days")
    df = spark.createDataFrame([(day,) for day in days], "day date")

    def get_loads():
        return get_pending_loads(table, df, "day", days[1:])

    def get_load_counts():
        return [
            (load.number, load.rows.count(), load.so_far.count())
            for load in get_loads()
        ]

    assert get_load_counts() == [(1, 1, 1), (2, 1, 2), (3, 1, 3)]
    table.append(df, **get_loads()[0].figures)
    assert get_load_counts() == [(2, 2, 2), (3, 1, 3)]
    table.append(df, **get_loads()[1].figures)
    assert get_load_counts() == [(4, 3, 3)]
