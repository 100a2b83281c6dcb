"""Build the report datasets: eleven figures, three tables and summary statistics.

All data is read from the persisted stages of a completed analysis run. No model is refitted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from reelwise.functions.statistics import (
    RMSE_GOAL,
    count_distinct_with_null,
    sum_or_zero,
)
from reelwise.operators import summaries
from reelwise.operators.histograms import (
    fixed_width_histogram,
    histogram,
    log_histogram,
)
from reelwise.operators.smoothing import smooth
from reelwise.operators.unions import union_all
from reelwise.plans.runs import Analysis, Run, Source
from reelwise.session import map_concurrently
from reelwise.sources.folders import TableFolder, output_folder
from reelwise.sources.versions import VersionStore

# All report items share this schema so that a single renderer can handle them.
MARK_COLUMNS = {
    "mark": "string",
    "label": "string",
    "x": "double",
    "y": "double",
    "low": "double",
    "high": "double",
    "n": "bigint",
}


def full_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report data for the completed run in ``output_dir`` without modifying the run.

    If no completed run exists, the history in ``data_dir`` is analyzed first.
    Returns one row per mark, labeled with ``kind`` (figure, table or number) and ``item``.
    """
    folder = output_folder(spark, output_dir, "analysis")
    run = Analysis(Source.of_tables(data_dir), folder).open_or_make()
    report_version = VersionStore(folder / "report").begin(run=run.folder.path)
    marks = write_report(run, report_version.folder)
    report_version.finish()
    return marks


def write_report(run: Run, folder: TableFolder) -> DataFrame:
    """Write each report item as a table of marks and return their union.

    For a ``bar``, ``low`` and ``high`` are the bin edges on x. For a ``point`` or ``trend`` they
    are the bounds on y, and ``n`` is the rating count. For a table ``row``, x is its position.
    """
    items = [
        *(
            ("figure", name, builder)
            for name, builder in _get_figure_builders(run).items()
        ),
        *(
            ("table", name, builder)
            for name, builder in _get_table_builders(run).items()
        ),
        ("number", "quoted_numbers", lambda: _build_summary_stats(run)),
    ]

    def write_item(item: tuple[str, str, Callable[[], DataFrame]]) -> DataFrame:
        kind, name, builder = item
        written_df = folder.write(f"{kind}s/{name}", builder())
        return written_df.select(lit(kind).alias("kind"), lit(name).alias("item"), "*")

    return union_all(map_concurrently(folder.spark, write_item, items))


def _get_figure_builders(run: Run) -> dict[str, Callable[[], DataFrame]]:
    get_summary = run.summary
    mean = col("mean_rating")
    n = col("n")

    def build_bars(bins: DataFrame) -> DataFrame:
        return _select_marks(bins, "bar", y="n", low="low", high="high")

    def build_rating_histogram() -> DataFrame:
        bins = fixed_width_histogram(get_summary("rating"), col("stars"), weight=n)
        return _select_marks(
            bins, "bar", x="centre", y="n", low="centre - 0.25", high="centre + 0.25"
        )

    def build_genre_error_bars() -> DataFrame:
        ranked = summaries.rank_genres_by_mean(get_summary("genre"))
        return _select_marks(
            ranked,
            "point",
            label="genre",
            x="place",
            y="mean_rating",
            low="low",
            high="high",
        )

    def build_points(dimension: str, y: str, x: str | None = None) -> DataFrame:
        non_null_df = get_summary(dimension).dropna(subset=dimension)
        return _select_marks(
            non_null_df, "point", label=dimension, x=x or dimension, y=y, n="n"
        )

    def build_trend(dimension: str, x: str) -> DataFrame:
        curve = smooth(get_summary(dimension), expr(x), mean, band=True)
        trend_line = _select_marks(
            curve, "trend", x="x", y="fit", low="low", high="high"
        )
        return build_points(dimension, "mean_rating", x).unionByName(trend_line)

    return {
        "mean_by_review_date": lambda: build_trend(
            "review_date", "unix_date(review_date)"
        ),
        "mean_by_release_year": lambda: build_trend("release_year", "release_year"),
        "ratings_by_stars": build_rating_histogram,
        "movies_by_mean": lambda: build_bars(histogram(get_summary("movie"), mean)),
        "users_by_mean": lambda: build_bars(histogram(get_summary("user"), mean)),
        "users_by_activity": lambda: build_bars(log_histogram(get_summary("user"), n)),
        "mean_by_genre": build_genre_error_bars,
        "ratings_by_release_year": lambda: build_points("release_year", "log10(n)"),
        "ratings_by_review_delay": lambda: build_points("review_delay", "log10(n)"),
        "mean_by_review_delay": lambda: build_points("review_delay", "mean_rating"),
        "error_by_shrinkage": lambda: _select_marks(
            run.sweep(), "point", label="if(is_best, 'best', NULL)", x="lam", y="rmse"
        ),
    }


def _get_table_builders(run: Run) -> dict[str, Callable[[], DataFrame]]:
    def build_genre_table() -> DataFrame:
        ranked = summaries.rank_genres_by_count(run.summary("genre"))
        return _select_marks(
            ranked, "row", label="genre", x="place", y="mean_rating", n="n"
        )

    return {
        "genres_by_count": build_genre_table,
        "models": lambda: _select_marks(
            run.leaderboard(), "row", label="model", x="step"
        ),
        "model_errors": lambda: _select_marks(
            run.leaderboard(), "row", label="model", x="step", y="rmse", n="n_scored"
        ),
    }


def _build_summary_stats(run: Run) -> DataFrame:
    """Return the statistics cited in the report text, plus one row per duplicate title."""
    movies = run.movies()
    rated_movies = run.summary("movie").join(movies, "movie_id", "left")
    n_columns = len({*run.split().holdout.columns, *movies.columns})

    def build_value_marks(table: DataFrame, **metrics: Column) -> DataFrame:
        metrics_df = table.select(
            *(value.cast("double").alias(name) for name, value in metrics.items())
        )
        return _select_marks(
            metrics_df.unpivot([], None, "name", "value"),
            "value",
            label="name",
            y="value",
        )

    score = run.score().withColumn("rmse_goal", lit(RMSE_GOAL))
    duplicate_titles = summaries.find_duplicate_titles(
        rated_movies.dropna(subset="title")
    )
    return union_all(
        [
            build_value_marks(
                rated_movies,
                n_dev=sum_or_zero("n"),
                n_columns=lit(n_columns),
                n_movies=count("*"),
                n_titles=count_distinct_with_null(col("title")),
            ),
            build_value_marks(run.summary("user"), n_users=count("*")),
            build_value_marks(score, **{name: score[name] for name in score.columns}),
            _select_marks(
                duplicate_titles, "shared_title", label="title", y="n_movies"
            ),
        ]
    )


def _select_marks(table: DataFrame, mark: str, **expressions: str) -> DataFrame:
    expressions["mark"] = f"'{mark}'"
    return table.selectExpr(
        *(
            f"CAST({expressions.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in MARK_COLUMNS.items()
        )
    )
