"""Test that the final fit and holdout split shuffle little data and match plain join results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from reelwise.functions.dates import nearest_week
from reelwise.models.fitting import PREPARED, build_split_blocks, fit_model
from reelwise.operators import blocks
from reelwise.operators.splits import split_holdout
from reelwise.sources.folders import ScratchStorage
from reelwise.sources.tables import read_history
from tests.support import assert_same_rows, measure_shuffle_bytes

N_RATINGS = 100_000
N_MOVIES = 5_000


def generate_ratings(spark, n_partitions):
    return spark.range(N_RATINGS, numPartitions=n_partitions).selectExpr(
        "pmod(xxhash64(id), 5000) AS user_id",
        f"pmod(xxhash64(id, 1), {N_MOVIES}) AS movie_id",
        "pmod(hash(id), 11) / 2 AS rating",
        "1500000000 + 100 * id AS ts",
    )


@pytest.fixture(autouse=True)
def at_most_two_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "MIN_BLOCK_RATINGS", 0.6 * N_RATINGS)


def test_refit_shuffle_size_does_not_grow_with_input_partitions(spark):
    single_partition_df = generate_ratings(spark, 1)
    multi_partition_df = generate_ratings(spark, 16)
    with ScratchStorage() as scratch:
        split_blocks = build_split_blocks(
            single_partition_df.where("ts % 7 > 0"),
            single_partition_df.where("ts % 7 = 0"),
            None,
            scratch,
        )

        def measure_refit_shuffle(ratings):
            return measure_shuffle_bytes(
                spark, lambda: fit_model(ratings, blocks=split_blocks)
            )

        assert measure_refit_shuffle(multi_partition_df) < 1.1 * measure_refit_shuffle(
            single_partition_df
        )


def test_block_totals_match_group_by(spark, awkward_dir, monkeypatch):
    """Fold 1 is small enough that filtering to it leaves some of the three blocks empty."""
    history = read_history(spark, awkward_dir)
    df = history.union(history.selectExpr("NULL", "NULL", "rating", "ts"))
    df = df.withColumn("fold", expr(f"int(user_id <=> {history.first().user_id})"))
    monkeypatch.setattr(blocks, "BLOCK_RATINGS", df.count() // 3 + 1)
    monkeypatch.setattr(blocks, "KEY_RATINGS", 0)
    monkeypatch.setattr(blocks, "_frequent_keys", lambda _: [None])
    with ScratchStorage() as scratch:
        rating_blocks = blocks.RatingBlocks.of(
            df, "user_id", "movie_id", df.count(), scratch
        )
        for folds in ([0, 1], [1]):
            grouped = df.where(col("fold").isin(folds)).groupBy("movie_id")
            expected = grouped.agg(
                count("*").alias("n"), F.sum("rating").alias("total")
            )
            assert_same_rows(
                rating_blocks.only("fold", folds).totals_per_other("rating"), expected
            )


def test_split_shuffles_few_bytes_per_rating_with_high_cardinality_ids(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    df = generate_ratings(session, 2).withColumn(
        "movie_id", expr("pmod(xxhash64(ts), 50000)")
    )
    df = df.withColumn("rating", lit(3.0))
    assert measure_shuffle_bytes(session, lambda: split_holdout(df)) / N_RATINGS < 4


def test_holdout_scan_does_not_reshuffle(spark, shuffling_spark, awkward_dir):
    """The input also includes null IDs, and users and movies with a single rating."""

    def build_split(session):
        history = read_history(session, awkward_dir)
        singletons = session.range(1, 201, numPartitions=1).selectExpr(
            "if(id % 3 = 0, NULL, -id)", "if(id % 5 = 0, NULL, -id)", "3D", "id"
        )
        return split_holdout(history.union(singletons))

    split = build_split(shuffling_spark)
    expected = build_split(spark)
    scan_holdout = split.holdout.write.format("noop").mode("overwrite").save
    assert measure_shuffle_bytes(shuffling_spark, scan_holdout) == 0
    assert expected.sent_back.select("lone_user", "lone_movie").distinct().count() == 3
    for subset in ("dev", "holdout", "sent_back"):
        assert_same_rows(getattr(split, subset), getattr(expected, subset))
