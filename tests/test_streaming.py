"""Test streaming jobs with duplicate, late and out-of-order events across a crash and restart."""

import math
import os
import re
from dataclasses import replace
from pathlib import Path

import pytest

from reelwise.models.bias import BiasModel
from reelwise.sources.folders import ScratchStorage, TableFolder
from reelwise.sources.segments import AppendTable
from reelwise.sources.tables import SCHEMAS, create_literal_df
from reelwise.streaming import feed, scoring
from reelwise.streaming.runner import STATE_SETTINGS, read_stream
from tests.made_up import START, to_utc_datetime
from tests.support import (
    Stopped,
    FailingTableFolder,
    assert_same_rows,
    physical_plan,
    to_sorted_tuples,
    write_rows,
)

DAY_SECONDS = 86_400
FIRST_DAY, SECOND_DAY, LONG_AGO = (
    to_utc_datetime(START + days * DAY_SECONDS).date() for days in (0, 1, -400)
)


def make_event(event_id, user_id, movie_id, rating, offset_seconds, delay=0):
    return (
        event_id,
        user_id,
        movie_id,
        rating,
        START + offset_seconds,
        to_utc_datetime(START + offset_seconds + delay),
    )


EVENTS = [
    [
        make_event(1, 1, 10, 4.0, 0),
        make_event(1, 1, 10, 4.0, 0),
        make_event(2, 2, 10, None, 50),
    ],
    [
        make_event(3, 1, 10, 2.0, DAY_SECONDS, delay=2 * DAY_SECONDS),
        make_event(4, 3, 20, math.nan, 0),
    ],
    [
        make_event(1, 1, 10, 4.0, 0),
        make_event(5, 2, 10, 3.0, -400 * DAY_SECONDS, delay=402 * DAY_SECONDS),
    ],
    [
        make_event(6, 1, 30, 5.0, 0, delay=2 * DAY_SECONDS + 0.5),
        make_event(5, 2, 10, 3.0, -400 * DAY_SECONDS, 402 * DAY_SECONDS),
    ],
]


class CrashAfterWriteTable(TableFolder):
    """Simulate a crash after the second micro-batch is written but before Spark commits it."""

    def write(self, name, df, bucket_keys=()):
        written_df = super().write(name, df, bucket_keys)
        if name.endswith("002"):
            raise Stopped(name)
        return written_df


@pytest.fixture
def run_with_crash(spark, folder, tmp_path):
    def run(
        table_name,
        batches,
        build_job,
        *job_args,
        failing_folder=CrashAfterWriteTable(spark, folder.path),
    ):
        for batch_id, rows in enumerate(batches):
            write_rows(tmp_path / f"inbox/{batch_id}.parquet", table_name, rows)
            os.utime(
                tmp_path / f"inbox/{batch_id}.parquet",
                (START + batch_id, START + batch_id),
            )
        stream_df = read_stream(
            spark, str(tmp_path / "inbox"), table_name, files_per_batch=1
        )
        with pytest.raises(Exception, match="Stopped"):
            build_job(stream_df, *job_args, failing_folder).catch_up()
        return build_job(stream_df, *job_args, folder).catch_up()

    return run


@pytest.fixture
def movies(spark):
    return create_literal_df(
        spark, [(10, "A (2000)", "X|Y|X"), (30, "B", "Y")], SCHEMAS["movies"]
    )


@pytest.fixture
def model(spark):
    effects = {
        "movie": create_literal_df(
            spark, [(10, 9, 0.5)], "movie_id bigint, n bigint, effect double"
        ),
        "user": create_literal_df(
            spark,
            [(1, 3, 0.25), (7, 1, -0.5)],
            "user_id bigint, n bigint, effect double",
        ),
    }
    return BiasModel(3.0, 5.0, 9, effects)


def assert_rows(actual_df, expected_rows):
    schema = ", ".join(f"{name} {data_type}" for name, data_type in actual_df.dtypes)
    assert_same_rows(
        actual_df, create_literal_df(actual_df.sparkSession, expected_rows, schema)
    )


def test_movie_stats(spark, run_with_crash, folder):
    result = run_with_crash("rating_feed", EVENTS, feed.movie_stats)
    assert_rows(result, [(10, 3, 3.0, START + DAY_SECONDS), (30, 1, 5.0, START)])
    assert (
        "RocksDB"
        in Path(folder.path_of("checkpoints/movie_stats/offsets/0")).read_text()
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_partially_written_batch_is_rewritten_on_restart(spark, run_with_crash, folder):
    failing_folder = FailingTableFolder(spark, folder.path, "002")
    result = run_with_crash(
        "rating_feed", EVENTS, feed.movie_stats, failing_folder=failing_folder
    )
    assert_rows(result, [(10, 3, 3.0, START + DAY_SECONDS), (30, 1, 5.0, START)])


def test_genre_stats(run_with_crash, movies):
    result = run_with_crash("rating_feed", EVENTS, feed.genre_stats, movies)
    stddev = math.sqrt(5 / 3)
    assert_rows(
        result,
        [("X", 3, 3.0, 1.0, 1 / math.sqrt(3)), ("Y", 4, 3.5, stddev, stddev / 2)],
    )


def test_daily_ratings_routes_late_events_to_separate_table(run_with_crash, folder):
    result = run_with_crash("rating_feed", EVENTS, feed.daily_ratings)
    assert_rows(
        result,
        [(LONG_AGO, 0, None, 1), (FIRST_DAY, 1, 4.0, 1), (SECOND_DAY, 1, 2.0, 0)],
    )
    late_events_df = AppendTable(folder / "late_events", SCHEMAS["rating_feed"]).read()
    assert to_sorted_tuples(late_events_df.select("event_id")) == [(5,), (6,)]


def test_out_of_order_event_does_not_restore_deleted_rating(run_with_crash):
    result = run_with_crash("rating_feed", EVENTS, feed.latest_ratings)
    assert_rows(result, [(1, 10, 2.0, START + DAY_SECONDS, 3), (1, 30, 5.0, START, 6)])


def test_lines_are_ingested_exactly_once(spark, run_with_crash, folder):
    # Synthetic lines; the third is intentionally malformed.
    lines = [
        [(1, "a", "1::2::3::4")],
        [(2, "a", "1::2::3::4"), (3, "b", "?")],
        [(4, "b", "")],
    ]
    result = run_with_crash("rating_lines", lines, feed.ingest_lines)
    assert_rows(result, [(1, "a", 1, 2, 3.0, 4), (2, "a", 1, 2, 3.0, 4)])
    quarantine_df = spark.read.parquet(folder.path_of("quarantine/*"))
    assert to_sorted_tuples(quarantine_df) == [
        (3, "b", "?", "field_count"),
        (4, "b", "", "blank"),
    ]


def test_score_requests_are_processed_exactly_once(run_with_crash, model, movies):
    requests = [
        [(1, 1, 10, START)],
        [(2, None, 10, START), (3, 7, 10, None)],
        [(4, 1, 99, START)],
    ]
    result = run_with_crash(
        "score_requests", requests, scoring.score_requests, model, movies
    )
    assert_rows(
        result,
        [(1, 1, 10, 3.75), (2, None, 10, None), (3, 7, 10, 3.0), (4, 1, 99, None)],
    )


def test_restart_reuses_original_model(spark, model, movies, folder, tmp_path):
    for batch_id, input_model in enumerate([model, replace(model, mu=0.0)]):
        write_rows(
            tmp_path / f"in/{batch_id}.parquet",
            "score_requests",
            [(batch_id, 1, 10, 0)],
        )
        requests_df = read_stream(spark, str(tmp_path / "in"), "score_requests")
        result = scoring.score_requests(
            requests_df, input_model, movies, folder
        ).catch_up()
    assert_rows(result, [(0, 1, 10, 3.75), (1, 1, 10, 3.75)])


def test_model_error(run_with_crash, model):
    result = run_with_crash("rating_feed", EVENTS, scoring.model_error, model)
    expected_rows = [
        (LONG_AGO, 1, 0, None, None),
        (FIRST_DAY, 2, 1, 0.25, False),
        (SECOND_DAY, 1, 1, 1.75, True),
    ]
    assert_rows(result, expected_rows)


def test_user_effects_update_incrementally_from_fitted_model(run_with_crash, model):
    result = run_with_crash("rating_feed", EVENTS, scoring.user_effects, model)
    existing_user_effect = (0.25 * 8 + 0.5 - 1.5 + 2.0) / 11
    assert_rows(
        result, [(1, 3, 3, existing_user_effect), (2, 0, 1, -0.5 / 6), (7, 1, 0, -0.5)]
    )


@pytest.mark.parametrize(
    "job, keys",
    [
        (scoring.model_error, ["movie_id", "user_id"]),
        (scoring.user_effects, ["movie_id"]),
    ],
)
def test_large_model_join_strategy_adapts_per_batch(
    spark, tmp_path, monkeypatch, job, keys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    effects = {
        name: session.range(50_000).selectExpr(
            f"id AS {name}_id", "1L AS n", "sin(id) AS effect"
        )
        for name in ("movie", "user")
    }
    plans, original_store = [], ScratchStorage.store
    monkeypatch.setattr(
        ScratchStorage,
        "store",
        lambda self, df: plans.append(physical_plan(df)) or original_store(self, df),
    )
    small_batch_ids = range(5)
    skewed_batch_ids = range(5, 20_000)
    for batch_id, ids in enumerate([small_batch_ids, skewed_batch_ids]):
        path = tmp_path / f"inbox/{batch_id}.parquet"
        write_rows(
            path, "rating_feed", (make_event(id_, id_, 7, 4.0, 0) for id_ in ids)
        )
        os.utime(path, (START + batch_id, START + batch_id))
    events_df = read_stream(
        session, str(tmp_path / "inbox"), "rating_feed", files_per_batch=1
    )
    job(
        events_df,
        BiasModel(3.0, 5.0, 9, effects),
        TableFolder(session, f"{tmp_path}/out"),
    ).catch_up()

    small_batch_plan, skewed_batch_plan = (
        plan for plan in plans if "movie_effect" in plan
    )
    for join_key in keys:
        plan_above_scan, _ = re.split(
            rf"FileScan parquet \[{join_key}#\d+L,effect", small_batch_plan
        )
        first_join = plan_above_scan.split("BroadcastHashJoin")[-1]
        assert "LeftSemi" in first_join and "Exchange" not in first_join
    assert "_salt" in skewed_batch_plan
