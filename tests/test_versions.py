"""Test that a job's tables are published atomically and corrupt versions are never read."""

import shutil
from pathlib import Path

import pytest

from reelwise import cli
from reelwise.plans import maintenance
from reelwise.sources import exports
from reelwise.sources.folders import TableFolder
from reelwise.sources.versions import (
    CorruptVersionError,
    VersionStore,
    get_published_tables,
    publishing,
)
from tests.support import get_file_mtimes, to_sorted_tuples

CORRUPTIONS = {
    "a lost file": Path.unlink,
    "a cut file": lambda part_file: part_file.write_bytes(part_file.read_bytes()[:-1]),
    "a doubled file": lambda part_file: shutil.copy(
        part_file, part_file.with_name("part-again.parquet")
    ),
    "a lost table": lambda part_file: shutil.rmtree(part_file.parent),
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_corrupt_version_blocks_reads_until_next_version_is_written(
    spark, folder, damage
):
    tables = {"rows": spark.range(0, 10, 1, 2), "other": spark.range(1)}
    for _ in range(2):
        VersionStore(folder).write(tables)
    CORRUPTIONS[damage](
        next(Path(get_published_tables(folder).path).glob("rows/*.parquet"))
    )
    with pytest.raises(
        CorruptVersionError, match="version-000002 has changed in: rows$"
    ):
        get_published_tables(folder)
    VersionStore(folder).write(tables)
    assert get_published_tables(folder).read("rows").count() == 10


def test_copy_without_checksum_files_is_valid_on_another_filesystem(
    spark, folder, tmp_path
):
    with publishing(spark, folder.path, "job") as version:
        version.write("rows", spark.range(3))
    copy_path = shutil.copytree(
        folder.path, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.copies.link./out", copy_path.as_uri()
    )
    assert (
        get_published_tables(TableFolder(spark, "viewfs://copies/out/job"))
        .read("rows")
        .count()
        == 3
    )


def test_rollback_restores_previous_version_without_modifying_existing_files(
    spark, folder, capsys
):
    version_store = VersionStore(folder)
    version_store.write({"rows": spark.range(1)})
    version_store.begin()
    version_store.write({"rows": spark.range(3)})
    mtimes_before = get_file_mtimes(Path(folder.path))
    cli.main(["versions", folder.path, "--roll-back", "wrong export"])
    assert "wrong export" in capsys.readouterr().out
    assert get_published_tables(folder).read("rows").count() == 1
    assert mtimes_before.items() <= get_file_mtimes(Path(folder.path)).items()
    with pytest.raises(FileNotFoundError):
        version_store.roll_back("nothing is left")
    assert to_sorted_tuples(version_store.history()) == [
        ("version-000001", "finished", None, True),
        ("version-000002", "unfinished", None, False),
        ("version-000003", "withdrawn", "wrong export", False),
    ]
    version_store.write({"rows": spark.range(4)})
    assert get_published_tables(folder).path.endswith("version-000004")


def test_rollback_to_corrupt_version_is_rejected(spark, folder):
    version_store = VersionStore(folder)
    for n_rows in (1, 2):
        version_store.write({"rows": spark.range(n_rows)})
    next(Path(folder.path).glob("version-000001/rows/*.parquet")).unlink()
    with pytest.raises(CorruptVersionError):
        version_store.roll_back("")
    assert [row[1:] for row in to_sorted_tuples(version_store.history())] == [
        ("damaged", "rows", False),
        ("finished", None, True),
    ]


def test_movie_effects_remain_readable_after_next_refresh(spark, uniform_dir, folder):
    first_df = maintenance.refresh_movie_effects(spark, uniform_dir, folder.path)
    second_df = maintenance.refresh_movie_effects(spark, uniform_dir, folder.path)
    assert to_sorted_tuples(first_df) == to_sorted_tuples(second_df) != []


def test_load_preserves_previous_quarantine_table(folder, tmp_path):
    for name in ("first", "second"):
        (tmp_path / name).write_text(f"{name}\n")
        exports.load_rating_files(str(tmp_path / name), folder)
    quarantined_lines = [
        folder.read(f"version-00000{version}/quarantine").first().line
        for version in (1, 2)
    ]
    assert quarantined_lines == ["first", "second"]
