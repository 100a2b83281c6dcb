"""Test when stored runs are reused, resumed, rejected or rebuilt. All export lines are synthetic."""

import os
import shutil
from pathlib import Path

import pytest
from reelwise.sources.versions import VersionStore


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/movies.dat").write_text("1::Only (2000)::Noir\n")
    (tmp_path / "in/ratings_1.dat").write_text("1::1::3::1420070400\n" * 20)
    return tmp_path / "in"


def test_versions_with_truncated_metadata_are_skipped(spark, folder):
    versions = VersionStore(folder)
    versions.write({"rows": spark.range(1)})
    Path(versions.begin().folder.path_of("_finished.json")).write_text("{")
    Path(folder.path_of("version-000003")).mkdir()
    Path(folder.path_of("version-000003/_begun.json")).touch()
    assert versions.current().folder.read("rows").count() == 1
    versions.write({"rows": spark.range(4)})
    assert versions.current().folder.path.endswith("version-000004")
