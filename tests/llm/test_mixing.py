import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, floor, lit, xxhash64

from reelwise.llm.jobs import source_mixture
from reelwise.llm.mixing import Mixture, mix_sources, plan_mixture
from reelwise.llm.rounding import pivotal_round
from reelwise.sources.folders import ScratchStorage
from tests.llm.support import (
    sort_rows,
    collect_sorted_rows,
    read_sample_table,
    table,
    split_words,
)
from tests.support import sample_data_dir

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
RESULT_COLUMNS = (
    "doc_id",
    "text",
    "source",
    "size",
    "source_size",
    "target",
    "taken",
    "copies",
)


def water_fill(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while weights:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def make_edge_case_documents():
    rng = random.Random(4)
    sources = ["hot"] * 6 + ["", "B", "a", "\uff5e", "😀", None]
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(sources)) for i in range(900)]
    edge_cases = [
        (900, None, "a"),
        (901, " ", "blank"),
        (None, "x y", "B"),
        (902, "w\n" * 900, "hot"),
    ]
    return [*rows, *edge_cases, rows[0], rows[1]]


def test_source_totals_approximate_targets_regardless_of_partitioning_and_order(
    spark, shuffling_spark, without_python
):
    documents = make_edge_case_documents()
    mixture = Mixture((5, 2, 1), volume=1.5, fan_in=8)
    rows = collect_sorted_rows(
        plan_mixture(table(shuffling_spark, documents, DOCUMENTS_SCHEMA), mixture),
        *RESULT_COLUMNS,
    )
    assert [row[:3] for row in rows] == sort_rows(documents)

    sizes = Counter()
    sampled_words = Counter()
    max_sizes = Counter()
    row_counts = Counter(documents)
    for _, text, source in documents:
        sizes[source] += len(split_words(text))
    targets = water_fill(sizes)
    for doc_id, text, source, size, source_size, target, n_words, copies in rows:
        assert (size, source_size, n_words) == (
            len(split_words(text)),
            sizes[source],
            size * copies,
        )
        assert target == pytest.approx(float(targets[source]), rel=1e-12)
        assert abs(copies - target / source_size) < 1 if size else copies == 0
        sampled_words[source] += n_words
        max_sizes[source] = max(
            max_sizes[source], size * row_counts[doc_id, text, source]
        )
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_sizes[source] / 2
        for source in sizes
    )

    mixed_df = mix_sources(table(spark, documents[::-1], DOCUMENTS_SCHEMA), mixture)
    assert collect_sorted_rows(mixed_df, *RESULT_COLUMNS[:3]) == [
        row[:3] for row in rows for _ in range(row[-1])
    ]


def test_round_up_rate_matches_inclusion_probability(spark):
    category = col("id") % 4
    items_df = spark.range(40_000).select(
        col("id").alias("item"),
        floor(col("id") / 4000).alias("group"),
        lit(4000).alias("n_items"),
        lit([1, 30, 1, 30])[category].alias("mass"),
        lit([0.1, 0.1, 0.7, 0.7])[category].alias("chance"),
        xxhash64("id").alias("draw"),
    )
    with ScratchStorage() as scratch:
        counts = dict(
            pivotal_round(items_df, scratch).groupBy(col("item") % 4).count().collect()
        )
    assert [counts[n] / 10_000 for n in range(4)] == pytest.approx(
        [0.1, 0.1, 0.7, 0.7], abs=0.02
    )


def test_named_weights_with_excess_volume_are_capped_at_max_copies(spark):
    rows = [(1, "a b", "x"), (2, "c " * 200_000, None), (3, "d", "unlisted")]
    plan_df = plan_mixture(
        table(spark, rows, DOCUMENTS_SCHEMA),
        Mixture({"x": 1, None: 3}, 9.0, max_copies=3),
    )
    assert collect_sorted_rows(plan_df, "doc_id", "target", "copies") == [
        (1, 6, 3),
        (2, 600_000, 3),
        (3, 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    plan_df = plan_mixture(table(spark, rows, DOCUMENTS_SCHEMA), Mixture((5, 2, 1)))
    assert collect_sorted_rows(plan_df, *RESULT_COLUMNS) == [
        (*row, 0, 0, 0.0, 0, 0) for row in rows
    ]


def test_job_meets_source_targets_on_sample_data(spark):
    documents = {
        row["doc_id"]: row
        for row in read_sample_table("documents", "sf0.01").to_pylist()
    }
    sizes = Counter()
    sampled_words = Counter()
    max_sizes = Counter()
    for document in documents.values():
        sizes[document["source"]] += len(split_words(document["text"]))
    targets = water_fill(sizes)
    rows = source_mixture(spark, sample_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        source, size = documents[row.doc_id]["source"], len(
            split_words(documents[row.doc_id]["text"])
        )
        assert (row.size, row.source_size) == (size, sizes[source])
        assert row.target == pytest.approx(float(targets[source]), rel=1e-12)
        assert row.taken in (0, size, 2 * size)
        sampled_words[source] += row.taken
        max_sizes[source] = max(max_sizes[source], size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_sizes[source] / 2
        for source in sizes
    )
