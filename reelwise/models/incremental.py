"""Incremental updates of movie effects from new ratings, without rescanning the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from reelwise.functions.statistics import shrunk_mean
from reelwise.models.fitting import DEFAULT_LAMBDA
from reelwise.operators.lookups import lookup
from reelwise.operators.summaries import rating_totals
from reelwise.sources.folders import ScratchStorage, TableFolder
from reelwise.sources.segments import AppendTable, KeyedTable
from reelwise.sources.tables import filter_finite_ratings

TOTALS_SCHEMA = (
    "movie_id bigint, n_history bigint, total_history double, n bigint, total double"
)
EVENTS_SCHEMA = "event_id bigint, movie_id bigint, rating double"


class MovieEffectState:
    """Per-movie rating counts and sums, sufficient to compute the exact mean and movie effects.

    Events go to a write-ahead log before they are counted, under the segment number that the
    matching totals update will use. As a result, no event is counted twice, and a refresh
    interrupted between the two writes is completed by the next one.
    """

    def __init__(self, folder: TableFolder):
        self.totals = KeyedTable(folder / "totals", TOTALS_SCHEMA, ["movie_id"])
        self.events = AppendTable(folder / "events", EVENTS_SCHEMA)

    def seed(self, history: DataFrame) -> None:
        """Initialise the state from finite historical ratings, unless it already exists."""
        self.totals.seed(
            rating_totals(history, "movie_id").selectExpr(
                "movie_id", "n AS n_history", "total AS total_history", "n", "total"
            )
        )

    def refresh(self, feed: DataFrame) -> None:
        """Add feed events to the totals, skipping non-finite ratings and already counted events."""
        if self.totals.last_number() < 0:
            raise RuntimeError("Seed the state with a history before refreshing it")
        self._count_logged_events()
        incoming = (
            filter_finite_ratings(feed)
            .select("event_id", "movie_id", "rating")
            .distinct()
        )
        with ScratchStorage() as scratch:
            # Materialize the feed so its size is known; a small feed avoids shuffling the log.
            logged_ids = self.events.read().select("event_id")
            new_events = lookup(
                scratch.store(incoming), logged_ids, "event_id", how="left_anti"
            )
            self.events.add(new_events, self.totals.last_number() + 1)
        self._count_logged_events()

    def effects(self, lam: float = DEFAULT_LAMBDA) -> DataFrame:
        """Return each movie's count and effect ``before`` (history only) and ``after`` events."""
        totals = self.totals.read()

        def compute_effect(n: Column, total: Column) -> Column:
            mu = totals.agg(try_divide(F.sum(total), F.sum(n))).scalar()
            return when(n > 0, shrunk_mean(total - n * mu, n, lam))

        return totals.select(
            "movie_id",
            col("n_history").alias("n_before"),
            compute_effect(col("n_history"), col("total_history")).alias(
                "effect_before"
            ),
            col("n").alias("n_after"),
            compute_effect(col("n"), col("total")).alias("effect_after"),
        )

    def _count_logged_events(self) -> None:
        segment_number = self.events.last_number()
        if segment_number <= self.totals.last_number():
            return
        deltas = rating_totals(self.events.segment(segment_number), "movie_id")
        affected_totals = self.totals.read().join(deltas, "movie_id", "left_semi")
        sums = [F.sum(name).alias(name) for name in affected_totals.columns[1:]]
        combined = affected_totals.unionByName(deltas, allowMissingColumns=True)
        self.totals.add(
            combined.groupBy("movie_id").agg(*sums).fillna(0), segment_number
        )
