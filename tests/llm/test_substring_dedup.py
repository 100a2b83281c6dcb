import random

import pytest

from reelwise.llm import jobs, jobs_sql
from reelwise.llm.substring_dedup import find_repeated_spans, remove_repeated_spans
from tests.llm.support import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    run_sql_on_sample,
    table,
    split_words,
)
from tests.support import assert_same_rows, sample_data_dir, to_sorted_tuples


def brute_force_dedup(documents, k):
    seen = set()
    for doc_id, text in documents:
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - k + 1):
            if (window := tuple(words[start : start + k])) in seen:
                removed_indices.update(range(start, start + k))
            seen.add(window)
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize("k, n_different", [(2, 40), (7, 3)])
def test_overlapping_and_cyclic_repeats_match_brute_force(spark, k, n_different):
    rng = random.Random(k)
    texts = [generate_text(seed, rng.randrange(60), n_different) for seed in range(40)]
    texts += [
        rng.choice(texts)[rng.randrange(40) :] + " " + rng.choice(texts)
        for _ in range(30)
    ]
    texts += ["x " * 30, "p q r " * 12, "q r p " * 5, "x " * k, "x " * (k - 1)]
    documents = list(enumerate(rng.sample(texts, len(texts))))
    deduped_df = remove_repeated_spans(table(spark, documents), window_words=k)
    rows = collect_sorted_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert [(*row[:3], split_words(row[3])) for row in rows] == list(
        brute_force_dedup(documents, k)
    )


def test_handles_edge_case_rows_and_heavily_duplicated_passage(shuffling_spark):
    shared = generate_text(1, 60)
    long_text = generate_text(2, 50_000)
    reflowed = shared.replace(" ", "\t\n")
    documents = [
        (-1, None, None, 0),
        (0, " ", " ", 0),
        (1, shared, shared, 0),
        (1, shared, shared, 0),
        (None, shared, "", 60),
        (2, f" Before\n\n{reflowed}  after\n", " Before\n\nafter\n", 60),
        (3, shared.upper(), shared.upper(), 0),
        (4, f"{long_text} {long_text}", f"{long_text} ", 50_000),
        *((n, f"own{n} {shared}", f"own{n} ", 60) for n in range(10, 400)),
    ]
    deduped_df = remove_repeated_spans(
        table(shuffling_spark, [row[:2] for row in documents])
    )
    expected = sort_rows(
        (doc_id, text, n_removed) for doc_id, _, text, n_removed in documents
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_removed") == expected


def test_long_repeat_yields_single_span_with_source_location(spark):
    passage = generate_text(1, 500)
    documents_df = table(
        spark, [(1, f"{generate_text(2, 30)} {passage}"), (2, f"a b {passage} c")]
    )
    assert to_sorted_tuples(find_repeated_spans(documents_df)) == [(2, 2, 502, 1, 30)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(table(spark, [])).count() == 0


def test_job_matches_reference_sql(spark):
    actual_df = jobs.deduplicated_passages(spark, sample_data_dir("sf0.001"))
    assert_same_rows(
        actual_df, run_sql_on_sample(jobs_sql.DEDUPLICATED_PASSAGES, "documents")
    )
