"""Jobs that sample and split the ratings, and diagnostics for the resulting splits."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelwise.functions.statistics import sum_or_zero
from reelwise.models.bias import EFFECT_KEYS, effect_dimension
from reelwise.operators import summaries
from reelwise.operators.features import (
    build_feature_table,
    extract_movie_features,
    with_features,
)
from reelwise.operators.lookups import FactTable
from reelwise.operators.sampling import mark_sampled, prepare_for_sampling
from reelwise.operators.splits import HOLDOUT_SAMPLE, split_for_tuning, split_holdout
from reelwise.operators.unions import union_with_labels, union_all
from reelwise.sources.folders import materialize, materialize_all
from reelwise.sources.tables import (
    RATING_COLUMNS,
    create_literal_df,
    read_history,
    read_movies,
)
from reelwise.sources.versions import publishing


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 10%, rounded up, from each rating quartile."""
    ratings = prepare_for_sampling(read_history(spark, data_dir), HOLDOUT_SAMPLE)
    flagged, _ = mark_sampled(ratings, HOLDOUT_SAMPLE)
    return flagged.where("drawn").select(*RATING_COLUMNS, "stratum")


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 10% holdout set and the development set.

    ``sent_back`` flags sampled rows that were reassigned to the development set because their
    user or movie would otherwise be missing from it.
    """
    split = split_holdout(read_history(spark, data_dir))
    tables = {
        "dev": split.dev.select(*RATING_COLUMNS, col("drawn").alias("sent_back")),
        "holdout": split.holdout.select(*RATING_COLUMNS, lit(False).alias("sent_back")),
    }
    with publishing(spark, output_dir, "holdout") as folder:
        written_tables = folder.write_all(tables)
    return union_with_labels(written_tables).select(
        *RATING_COLUMNS, "split", "sent_back"
    )


def sent_back_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled rows that were reassigned from the holdout to the development set.

    ``lone_user`` and ``lone_movie`` flag whether the user or movie had no unsampled rows.
    """
    split = split_holdout(read_history(spark, data_dir))
    return split.sent_back.select(*RATING_COLUMNS, "lone_user", "lone_movie")


def tuning_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the holdout set and an 80:20 train/test split of the development set."""
    split = split_for_tuning(read_history(spark, data_dir))
    with publishing(spark, output_dir, "tuning-split") as folder:
        return union_with_labels(folder.write_all(split.parts()))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout size and the development and holdout mean ratings per stratum."""
    split = split_holdout(read_history(spark, data_dir))
    schema = "stratum int, low double, high double, n_rows bigint"
    is_holdout = col("split") == "holdout"
    stratum_stats = (
        union_with_labels({"dev": split.dev, "holdout": split.holdout})
        .groupBy("stratum")
        .agg(
            count_if("drawn").alias("n_drawn"),
            count_if(is_holdout).alias("n_holdout"),
            avg(when(~is_holdout, col("rating"))).alias("dev_mean"),
            avg(when(is_holdout, col("rating"))).alias("holdout_mean"),
        )
    )
    return create_literal_df(spark, map(astuple, split.strata), schema).join(
        stratum_stats, "stratum"
    )


def unseen_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows excluded from the RMSE because a key is missing from the training set."""
    split = split_for_tuning(read_history(spark, data_dir))
    catalog = extract_movie_features(read_movies(spark, data_dir))
    movie_years = materialize(summaries.movie_year_totals(split.train, catalog))
    train_keys = materialize_all(
        *(
            (split.train if name == "user" else movie_years)
            .select(key, lit(True).alias(f"knows_{name}"))
            .distinct()
            for name, key in EFFECT_KEYS.items()
        )
    )
    # Wrap each key in a struct so that an unseen null key also counts as a distinct value.
    unseen_keys = {
        name: when(isnull(f"knows_{name}"), struct(key)).alias(f"unseen_{name}")
        for name, key in EFFECT_KEYS.items()
    }
    key_counts = materialize(
        FactTable(with_features(split.test, catalog))
        .lookup(*map(effect_dimension, EFFECT_KEYS, train_keys))
        .groupBy(*unseen_keys.values())
        .count()
    )
    unseen_flags = {name: isnotnull(f"unseen_{name}") for name in EFFECT_KEYS}
    distinct_counts = {name: count_distinct(f"unseen_{name}") for name in EFFECT_KEYS}
    return union_all(
        key_counts.agg(
            lit(name).alias("effect_name"),
            sum_or_zero("count").alias("n_test"),
            sum_or_zero(when(is_unseen, col("count"))).alias("n_unseen_rows"),
            distinct_counts.get(name, lit(None).cast("bigint")).alias(
                "n_unseen_values"
            ),
        )
        for name, is_unseen in {
            **unseen_flags,
            "any": greatest(*unseen_flags.values()),
        }.items()
    )


def exploration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct users, movies, titles and genres in the dev and holdout sets."""
    split = split_holdout(read_history(spark, data_dir))
    labeled_ratings = union_with_labels({"dev": split.dev, "holdout": split.holdout})
    return summaries.split_sizes(labeled_ratings, read_movies(spark, data_dir))


def exploration_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the development set's rating counts and mean ratings, one table per dimension.

    The holdout set is excluded. Returns the union of all tables, with keys cast to strings.
    """
    dev = split_holdout(read_history(spark, data_dir)).dev.select(*RATING_COLUMNS)
    with publishing(spark, output_dir, "exploration") as folder:
        features = folder.write(
            "dev", build_feature_table(dev, read_movies(spark, data_dir))
        )
        tables = (folder / "dimensions").write_all(
            summaries.dimension_summaries(features)
        )
    return union_all(
        table.select(
            lit(name).alias("dimension"),
            col(table.columns[0]).cast("string").alias("key_value"),
            "n",
            "mean_rating",
        )
        for name, table in tables.items()
    )
