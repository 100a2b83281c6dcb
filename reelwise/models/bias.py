"""Additive bias model: predicts a rating as the global mean plus one effect per key column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from reelwise.operators.lookups import Dimension, FactTable
from reelwise.operators.unions import union_all
from reelwise.sources.folders import TableFolder
from reelwise.sources.tables import create_literal_df
from reelwise.sources.versions import VersionStore

# Maps each effect name to its key column, in fitting order.
EFFECT_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "release_year",
    "delay": "review_delay",
}
KEY_TYPES = {
    "movie": "bigint",
    "user": "bigint",
    "genres": "string",
    "year": "int",
    "delay": "int",
}
# These effects treat a null key as its own category, such as "release year unknown".
CONTEXT_EFFECTS = ("genres", "year", "delay")

PARAMETERS_SCHEMA = "mu double, lam double, n_rows bigint, effects array<string>"


def effect_dimension(
    name: str, table: DataFrame, counts: str | None = None
) -> Dimension:
    """Wrap an effect table as a ``Dimension``, using a null-safe join for context effects."""
    return Dimension(
        table, [EFFECT_KEYS[name]], nulls_match=name in CONTEXT_EFFECTS, counts=counts
    )


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model. ``effects`` maps each effect name to its ``(key, n, effect)`` table.

    Input rows must contain the key column of every effect; ``with_features`` adds them.
    """

    mu: float | None
    lam: float
    n_rows: int
    effects: Mapping[str, DataFrame]

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join each ``<name>_effect`` and its count ``<name>_n``; both are null for unseen keys."""

        def build_dimension(name: str) -> Dimension:
            table = self.effects[name].toDF(
                EFFECT_KEYS[name], f"{name}_n", f"{name}_effect"
            )
            return effect_dimension(name, table)

        return FactTable(rows).lookup(*map(build_dimension, self.effects))

    def prediction(self, unseen_as_zero: bool = False) -> Column:
        """Return the unclipped prediction column for the output of ``attach``.

        The prediction is null if any key is unseen, unless ``unseen_as_zero`` is set.
        """
        effects = [col(f"{name}_effect") for name in self.effects]
        if unseen_as_zero:
            effects = [coalesce(effect, lit(0.0)) for effect in effects]
        return sum(effects, lit(self.mu).cast("double"))

    def unseen_effects(self) -> Column:
        """Return comma-separated names of effects with unseen keys in the output of ``attach``."""
        names = [when(col(f"{name}_effect").isNull(), name) for name in self.effects]
        return concat_ws(",", *names)

    def predict(self, rows: DataFrame, unseen_as_zero: bool = False) -> DataFrame:
        """Add a ``prediction`` column to the input rows."""
        prediction = self.prediction(unseen_as_zero).alias("prediction")
        return self.attach(rows).select(*rows.columns, prediction)

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Add a ``residual`` column, dropping ratings that have no prediction."""
        residual = (col("rating") - self.prediction()).alias("residual")
        return (
            self.attach(ratings)
            .select(*ratings.columns, residual)
            .dropna(subset="residual")
        )

    def as_table(self) -> DataFrame:
        """Return the model as ``(effect_name, key_value, n, effect)`` rows, including ``mu``."""
        effects = [
            table.select(
                lit(name).alias("effect_name"),
                col(EFFECT_KEYS[name]).cast("string").alias("key_value"),
                "n",
                "effect",
            )
            for name, table in self.effects.items()
        ]
        global_mean = create_literal_df(
            effects[0].sparkSession,
            [("mu", None, self.n_rows, self.mu)],
            "effect_name string, key_value string, n bigint, effect double",
        )
        return union_all([global_mean, *effects])

    def save(self, folder: TableFolder) -> None:
        """Write one table per effect, plus a parameters table, as a new version in ``folder``."""
        values = (self.mu, self.lam, self.n_rows, list(self.effects))
        tables = {f"{name}_effects": table for name, table in self.effects.items()}
        tables["parameters"] = create_literal_df(
            folder.spark, [values], PARAMETERS_SCHEMA
        )
        VersionStore(folder).write(tables)

    @classmethod
    def load(cls, folder: TableFolder) -> BiasModel:
        """Load the latest model version that ``save`` finished writing."""
        folder = VersionStore(folder).require_current().folder
        mu, lam, n_rows, names = folder.read("parameters", PARAMETERS_SCHEMA).first()
        effects = {
            name: folder.read(f"{name}_effects", _effect_schema(name)) for name in names
        }
        return cls(mu, lam, n_rows, effects)


def _effect_schema(name: str) -> str:
    return f"{EFFECT_KEYS[name]} {KEY_TYPES[name]}, n bigint, effect double"
