"""Test shared storage, segmented tables and text file ingestion. All file contents are synthetic."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr
from reelwise.sources import exports
from reelwise.sources.folders import (
    ScratchStorage,
    TableFolder,
    materialize,
    get_shared_storage_root,
)
from reelwise.sources.segments import AppendTable, KeyedTable
from reelwise.sources.tables import create_literal_df
from reelwise.sources.versions import get_published_tables
from tests.support import Stopped, FailingTableFolder, physical_plan, to_sorted_tuples

SCHEMA = "id int, value string"


def make_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_shared_storage(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    root = get_shared_storage_root(spark).removeprefix("file:")
    assert all(root in path for path in materialized_df.inputFiles())


def test_shared_storage_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        get_shared_storage_root(make_session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    cluster_session = make_session_without_checkpoint_dir("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_storage_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints"
    assert get_shared_storage_root(cluster_session) == "hdfs:///checkpoints"


def test_truncated_metadata_is_treated_as_missing(folder):
    assert folder.read_note("note") is None
    folder.write_note("note", {"error": 0.1, "name": "\N{CLAPPER BOARD}"})
    assert folder.read_note("note") == {"error": 0.1, "name": "\N{CLAPPER BOARD}"}
    Path(folder.path_of("cut.json")).write_text('{"error": 0.')
    assert folder.read_note("cut") is None


def test_numbered_segments_are_write_once(spark, folder):
    table = AppendTable(folder, SCHEMA)
    assert (table.last_number(), to_sorted_tuples(table.read())) == (-1, [])
    table.seed(create_literal_df(spark, [(1, "a")], SCHEMA))
    table.seed(create_literal_df(spark, [(1, "ignored")], SCHEMA))
    before_append = table.read()
    table.add(create_literal_df(spark, [(1, "a")], SCHEMA))
    assert to_sorted_tuples(before_append) == [(1, "a")]
    assert to_sorted_tuples(table.read()) == [(1, "a"), (1, "a")]


def test_partially_written_segment_is_ignored_then_overwritten(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["id"])
    table.seed(create_literal_df(spark, [(1, "old"), (2, "old")], SCHEMA))
    failing_table = KeyedTable(
        FailingTableFolder(spark, folder.path, "001"), SCHEMA, ["id"]
    )
    with pytest.raises(Stopped):
        failing_table.add(create_literal_df(spark, [(1, "lost"), (3, "lost")], SCHEMA))
    assert to_sorted_tuples(table.read()) == [(1, "old"), (2, "old")]
    table.add(create_literal_df(spark, [(2, "new")], SCHEMA))
    assert to_sorted_tuples(table.read()) == [(1, "old"), (2, "new")]


def test_snapshots_preserve_rows_and_limit_directories_scanned(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["id"], max_changes=3)
    expected = {}
    for step in range(12):
        changes = {step % 5: f"step {step}", 100 + step: None}
        table.add(create_literal_df(spark, changes.items(), SCHEMA))
        expected |= changes
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
        assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3


def test_small_upserts_do_not_shuffle_or_rewrite_base_table(shuffling_spark, tmp_path):
    spark = shuffling_spark
    path = tmp_path / "it's a table"
    table = KeyedTable(TableFolder(spark, str(path)), SCHEMA, ["id"])
    table.seed(
        spark.range(5000).selectExpr("int(id) AS id", "md5(string(id)) AS value")
    )
    for step in range(40):
        table.add(create_literal_df(spark, [(step % 35, f"step {step}")], SCHEMA))
    assert not list(path.glob("*-snapshot"))

    keys_df = create_literal_df(spark, [(4,), (5,), (34,), (-1,)], "id int")
    assert to_sorted_tuples(table.read(only=keys_df)) == [
        (4, "step 39"),
        (5, "step 5"),
        (34, "step 34"),
    ]
    assert table.read().count() == 5000
    for df in (table.read(), table.read(only=keys_df)):
        join_to_scan_plan = (
            physical_plan(df).split("Bucketed: true")[0].split("Join")[-1]
        )
        assert (
            "Bucketed: true" in physical_plan(df)
            and "Exchange" not in join_to_scan_plan
        )


def test_scratch_tables_are_deleted_unless_retained(spark):
    with ScratchStorage() as scratch:
        retained_df, n_even = scratch.store_counted(spark.range(5), expr("id % 2 = 0"))
        temp_df = scratch.store(retained_df)
        files = [Path(uri.removeprefix("file://")) for uri in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
        scratch.keep(retained_df)
    assert (retained_df.count(), n_even) == (5, 3)
    assert not any(file.exists() for file in files)


def test_rating_files_are_parsed_or_quarantined(folder, tmp_path):
    (tmp_path / "ratings_1.dat").write_bytes(
        b'1::2::3.5::4\r\n\r\n"1"::2::3::4\r\n1::2::3.5::4'
    )
    (tmp_path / "ratings_2.dat.gz").write_bytes(
        gzip.compress(b"007 :: 12::3.50::11\n1::2::9::4\n")
    )
    ratings = exports.load_rating_files(str(tmp_path / "ratings_*"), folder)
    assert to_sorted_tuples(ratings) == [
        (1, 2, 3.5, 4),
        (1, 2, 3.5, 4),
        (7, 12, 3.5, 11),
    ]
    assert to_sorted_tuples(get_published_tables(folder).read("quarantine")) == [
        ("ratings_1.dat", "", "blank"),
        ("ratings_1.dat", '"1"::2::3::4', "bad_id"),
        ("ratings_2.dat.gz", "1::2::9::4", "off_scale"),
    ]


def test_load_movie_files_preserves_all_lines(spark, tmp_path):
    (tmp_path / "movies.dat").write_text('1::"A", The (1999)::B::C\n\n1::Again\n')
    assert to_sorted_tuples(exports.load_movie_files(spark, str(tmp_path))) == [
        (None, "", ""),
        (1, '"A", The (1999)', "B::C"),
        (1, "Again", ""),
    ]


def test_catalog_deduplication_keeps_last_entry_by_file_and_line(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    (tmp_path / "movies_1.dat").write_text(
        "".join(f"{n % 2}::Take {n}::A\n" for n in range(100))
    )
    (tmp_path / "movies_2.dat").write_text("0::Final::B\n")
    entries = exports.get_latest_catalog_entries(
        exports.read_movie_export(session, str(tmp_path))
    )
    assert to_sorted_tuples(entries) == [(0, "Final", "B"), (1, "Take 99", "A")]
