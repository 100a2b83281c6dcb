"""Test that incremental loads give the same result when rerun, batched or interrupted."""

import pytest

from reelwise.models.incremental import MovieEffectState
from reelwise.operators.merges import CurrentRatings
from reelwise.plans import maintenance, maintenance_sql
from reelwise.sources.tables import SCHEMAS, create_literal_df, read_history, read_table
from tests.support import (
    Stopped,
    FailingTableFolder,
    assert_same_rows,
    run_sql,
    to_sorted_tuples,
)

EVENTS_SCHEMA = f"{SCHEMAS['ratings']}, event_id bigint"


def test_merge_keeps_latest_event_and_does_not_restore_deleted_ratings(spark, folder):
    history = [(1, 1, 2.0, 10), (1, 1, 3.0, 10), (1, 1, 5.0, None)]
    history += [(2, 1, 4.0, 10), (3, 1, 4.0, 10)]
    current = CurrentRatings(folder)
    current.seed(create_literal_df(spark, history, SCHEMAS["ratings"]))
    events = [
        (1, 1, 1.0, 9, 7),
        (2, 1, 0.5, 10, 8),
        (3, 1, None, 20, 9),
        (4, 1, 1.5, 5, 10),
    ]
    assert current.apply(create_literal_df(spark, events, EVENTS_SCHEMA)).count() == 3
    assert (
        current.apply(
            create_literal_df(spark, [*events, (3, 1, 5.0, 15, 11)], EVENTS_SCHEMA)
        ).count()
        == 0
    )
    assert to_sorted_tuples(current.read()) == [
        (1, 1, 3.0, 10, None),
        (2, 1, 0.5, 10, 8),
        (4, 1, 1.5, 5, 10),
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, awkward_dir, folder
):
    table_folder = folder / "current_ratings"
    CurrentRatings(table_folder).seed(read_history(spark, awkward_dir))
    before = CurrentRatings(table_folder).read().toArrow()
    with pytest.raises(Stopped):
        failing_table = CurrentRatings(
            FailingTableFolder(spark, table_folder.path, "001")
        )
        failing_table.apply(read_table(spark, awkward_dir, "rating_feed"))
    assert_same_rows(CurrentRatings(table_folder).read(), before)

    merged = maintenance.merge_rating_feed(spark, awkward_dir, folder.path)
    assert_same_rows(merged, run_sql(maintenance_sql.MERGE_RATING_FEED, awkward_dir))


def test_catalog_merge_is_idempotent(spark, awkward_dir, folder):
    first = maintenance.merge_catalog_lines(spark, awkward_dir, folder.path)
    second = maintenance.merge_catalog_lines(spark, awkward_dir, folder.path)
    assert_same_rows(second.drop("outcome"), first.drop("outcome"))
    assert first.select("outcome").distinct().count() == 4
    assert to_sorted_tuples(second.select("outcome").distinct()) == [
        ("unchanged",),
        ("untouched",),
    ]
    assert to_sorted_tuples(folder.read("quarantine").groupBy("load").count()) == [
        (1, 3),
        (2, 3),
    ]


def test_append_new_ratings_is_idempotent(spark, awkward_dir, folder):
    appended = maintenance.append_new_ratings(spark, awkward_dir, folder.path)
    assert maintenance.append_new_ratings(spark, awkward_dir, folder.path).count() == 0
    stored = spark.read.parquet(folder.path_of("history/*"))
    assert_same_rows(stored, read_table(spark, awkward_dir, "ratings").union(appended))


def test_overlapping_and_failed_refreshes_count_events_exactly_once(
    spark, awkward_dir, folder
):
    feed = read_table(spark, awkward_dir, "rating_feed")
    state = MovieEffectState(folder)
    with pytest.raises(RuntimeError, match="Seed"):
        state.refresh(feed)
    state.seed(read_history(spark, awkward_dir))
    state.refresh(feed.where("event_id < 100"))
    with pytest.raises(Stopped):
        failing_folder = FailingTableFolder(
            spark, folder.path, "totals/segment-000000000002"
        )
        MovieEffectState(failing_folder).refresh(
            feed.where("event_id BETWEEN 50 AND 200")
        )
    state.refresh(feed.where("event_id > 150"))

    expected = run_sql(maintenance_sql.REFRESH_MOVIE_EFFECTS, awkward_dir)
    assert_same_rows(state.effects(), expected)
    state.refresh(feed)
    assert_same_rows(state.effects(), expected)
