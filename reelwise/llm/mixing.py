"""Mix sources to target weights by resampling whole documents, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from reelwise.llm.columns import (
    count_words,
    document_key,
    pack_columns,
    make_struct,
    unpack_columns,
)
from reelwise.llm.rounding import FAN_IN, pivotal_round
from reelwise.operators.lookups import Dimension, FactTable
from reelwise.operators.ordering import with_row_number
from reelwise.sources.folders import ScratchStorage, materialize


@dataclass(frozen=True)
class Mixture:
    """Configuration for how many words each source should contribute.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence that is cycled over the sources in code point order, nulls last. The total budget is
    ``volume`` times the corpus word count, split across sources by weight. No document is sampled
    more than ``max_copies`` times; any resulting shortfall is redistributed to the other sources
    by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = FAN_IN

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "A mixture needs weights and a volume from 0, and at least one copy"
            )


def plan_mixture(
    documents: DataFrame,
    mixture: Mixture,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many times each document is sampled.

    Adds the document's ``size`` in words, its source's ``source_size`` and ``target``, the words
    ``taken`` and the number of ``copies``. Each document's copy count is its source's sampling
    rate, rounded up or down so that the source is within half a document of its target. The result
    depends only on the rows and the seed, not on row order or partitioning.

    Text that is null or has no words gets size 0 and no copies. Null is a valid source or id.
    Duplicate rows (same id, text and source) are all counted and are rounded as one document. An
    empty input returns no rows.
    """
    plan = _allocate_copies(documents, mixture, id_column, text_column, source_column)
    plan = plan.withColumn("taken", col("size") * col("copies"))
    return unpack_columns(
        plan, documents, "size", "source_size", "target", "taken", "copies"
    )


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each input row unchanged, repeated by its copy count from ``plan_mixture``."""
    plan = _allocate_copies(documents, mixture, id_column, text_column, source_column)
    return unpack_columns(
        plan.select("*", explode(array_repeat(lit(0), col("copies")))), documents
    )


def _allocate_copies(
    documents: DataFrame,
    mixture: Mixture,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    key = make_struct(
        source=col(source_column), doc=document_key(id_column, text_column)
    )
    packed = pack_columns(documents, key=key, size=count_words(col(text_column)))
    with ScratchStorage() as scratch:
        items = scratch.store(
            packed.groupBy("key", "size")
            .agg(F.sum("size").alias("mass"))
            .withColumns(
                {"group": col("key.source"), "item": monotonically_increasing_id()}
            )
        )
        sources = items.groupBy("group").agg(
            F.sum("mass").alias("source_size"), count("*").alias("n_items")
        )
        sources = _with_targets(
            scratch.store(_with_weights(sources, mixture.weights)), mixture
        )
        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        items = (
            FactTable(items)
            .lookup(Dimension(sources, ["group"], nulls_match=True, counts="n_items"))
            .withColumns(
                {"chance": rate % 1, "draw": xxhash64(lit(mixture.seed), "key")}
            )
        )
        rounded_up = pivotal_round(
            items.where(col("chance") > 0), scratch, mixture.fan_in
        )
        copies = (floor(rate) + coalesce("extra", lit(0))).cast("int").alias("copies")
        allocations = items.join(rounded_up.withColumn("extra", lit(1)), "item", "left")
        allocations = materialize(
            allocations.select("key", "size", "source_size", "target", copies)
        )
    return packed.drop("size").join(allocations, "key", "left")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col("group")
    if isinstance(weights, Mapping):
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_array = lit([float(weight) for weight in weights])
    numbered = with_row_number(sources, [source.asc_nulls_last()], "position")
    return numbered.withColumn(
        "weight", weight_array[(col("position") - 1) % len(weights)]
    )


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's ``target`` word count, computed by water-filling.

    The words per unit of weight are increased until the uncapped sources absorb all the excess.
    Each iteration is one aggregation over the sources, and the set of capped sources only grows.
    """
    weight = col("weight")
    cap = col("source_size") * mixture.max_copies

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        n_words, n_capped, capped_words, uncapped_weight = sources.agg(
            sum_or_zero(col("source_size")),
            count_if(is_capped),
            sum_or_zero(when(is_capped, cap)),
            sum_or_zero(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = max(
            words_per_weight,
            (mixture.volume * n_words - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped
