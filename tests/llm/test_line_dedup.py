import functools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelwise.llm import jobs, line_dedup
from reelwise.llm.line_dedup import _cluster_similar_lines, remove_repeated_lines
from reelwise.llm.minhash import MinHash
from reelwise.sources.folders import ScratchStorage
from reelwise.sources.tables import create_literal_df
from tests.llm.support import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    brute_force_components,
    table,
    split_words,
)
from tests.support import sample_data_dir, to_sorted_tuples


@functools.cache
def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def is_alike(one, other):
    smaller, larger = sorted((shingles(one), shingles(other)), key=len)
    if 5 * len(smaller) < 4 * len(larger):
        return False
    n_shared = len(smaller & larger)
    return 5 * n_shared >= 4 * (len(smaller) + len(larger) - n_shared)


def test_job_matches_brute_force_deduplication(spark):
    documents = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_table("documents").to_pylist()
    )
    lines = {
        line for _, text in documents for line in text.split("\n") if split_words(line)
    }
    components = brute_force_components(lines, is_alike)
    seen = set()
    expected = []
    assert len(set(components.values())) < len(lines)
    for doc_id, text in documents:
        deduped_lines = []
        for line in text.split("\n"):
            if line not in components or components[line] not in seen:
                deduped_lines.append(line)
                seen.add(components.get(line))
        expected.append(
            (
                doc_id,
                "\n".join(deduped_lines),
                text.count("\n") + 1 - len(deduped_lines),
            )
        )
    assert (
        to_sorted_tuples(jobs.deduplicated_lines(spark, sample_data_dir("sf0.001")))
        == expected
    )


def test_edge_case_rows_transitive_matches_and_similarity_threshold(
    shuffling_spark, without_python
):
    long_line = generate_text(1, 30_000)
    alphabet = "".join(map(chr, range(0x1F600, 0x1F640)))
    # Lines offset by 4 have Jaccard similarity 32/40 (the threshold); an offset of 5 gives 31/41.
    shifted = {shift: alphabet[shift : shift + 43] for shift in (0, 4, 8, 13)}
    expected = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "ok\n\n \nok\nOK\n", "ok\n\n \nOK\n", 1),
        (3, "ok\n\n \nok\nOK\n", "ok\n\n \nOK\n", 1),
        (None, "OK\nnameless", "nameless", 1),
        (4, shifted[0], shifted[0], 0),
        (5, f"{shifted[8]}\n{shifted[13]}", shifted[13], 1),
        (6, shifted[4], "", 1),
        (7, long_line, long_line, 0),
        (8, f"own\n{long_line} changed", "own", 1),
        *((100 + n, "ok", "", 1) for n in range(60)),
    ]
    rows = [(doc_id, text, text) for doc_id, text, *_ in expected]
    documents = table(shuffling_spark, rows, "id bigint, old string, body string")
    deduped = remove_repeated_lines(documents, id_column="id", text_column="body")
    assert collect_sorted_rows(
        deduped, "id", "old", "body", "n_removed_lines"
    ) == sort_rows(expected)


@pytest.mark.parametrize("block", [7, 100], ids=["dealt anew", "compared as they are"])
def test_clusters_bucket_members_that_are_dissimilar_to_leader(spark, block):
    rng, base_words, lines = random.Random(3), generate_text(2, 24).split(), set()
    while len(lines) < 60:
        words = base_words.copy()
        for i in rng.sample(range(0, 24, 3), rng.randint(2, 5)):
            words[i] = f"changed{i}"
        lines.add(" ".join(words))
    lines = ["an unrelated leader", *sorted(lines)]
    expected = brute_force_components(
        range(len(lines)), lambda a, b: is_alike(lines[a], lines[b])
    )
    assert 2 < len(set(expected.values())) < 50

    candidates = create_literal_df(
        spark, [(n, 0) for n in range(1, 61)], "node bigint, leader bigint"
    )
    texts = create_literal_df(spark, enumerate(lines), "node bigint, line string")
    with ScratchStorage() as scratch:
        actual = dict(
            _cluster_similar_lines(
                candidates, texts, MinHash(), block, scratch
            ).collect()
        )
    assert {node: actual.get(node, node) for node in expected} == expected


def test_lsh_bands_have_high_recall_at_threshold_and_no_false_positives(spark):
    texts = [generate_text(seed, 40) for seed in range(500)]
    rows = [
        (pair, shift, text[shift : shift + 97])
        for pair, text in enumerate(texts)
        for shift in (0, 10)
    ]
    rows += [(-1, 0, "ab" * 9), (-1, 10, "ba" * 50), (-2, 0, "x"), (-2, 10, "y")]
    hashed = MinHash().with_buckets(
        create_literal_df(spark, rows, "pair int, shift int, line string")
    )
    buckets = {(row.pair, row.shift): set(row.buckets) for row in hashed.collect()}
    assert sum(bool(buckets[pair, 0] & buckets[pair, 10]) for pair in range(500)) >= 485
    assert buckets[-1, 0] == buckets[-1, 10] and not buckets[-2, 0] & buckets[-2, 10]
    assert not any(buckets[pair, 0] & buckets[pair + 1, 0] for pair in range(499))


def test_recall_at_threshold_holds_for_short_and_long_lines(spark):
    rng = random.Random(5)
    rows = []
    sizes = (5, 10, 35, 500)
    for size in sizes:
        for pair in range(400):
            line = "".join(rng.choices("abcdefgh é雪", k=size + 7))
            rows += [(size, pair, 0, line), (size, pair, 1, line[size // 5 :])]
    lines = create_literal_df(spark, rows, "size int, pair int, side int, line string")
    buckets = {
        row[:3]: set(row.buckets) for row in MinHash().with_buckets(lines).collect()
    }
    for size in sizes:
        shared_buckets = [
            buckets[size, pair, 0] & buckets[size, pair, 1] for pair in range(400)
        ]
        assert sum(map(bool, shared_buckets)) >= 388


def test_rare_character_affects_only_shingles_containing_it(spark):
    lines = [generate_text(seed, 10)[:39] for seed in range(400)]
    rows = [
        (pair, n, line + "😀" * n) for pair, line in enumerate(lines) for n in (0, 8)
    ]
    hashed = MinHash().with_buckets(
        create_literal_df(spark, rows, "pair int, n int, line string")
    )
    buckets = {(row.pair, row.n): set(row.buckets) for row in hashed.collect()}
    assert sum(bool(buckets[pair, 0] & buckets[pair, 8]) for pair in range(400)) >= 388


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).count() == 0


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch, without_python):
    n_lines = 20_000
    pair_counts = []
    original_compare = line_dedup._close_to_outsiders

    def spy_compare(members, minhash):
        n_pairs = expr("count_if(component != main) * count(*) AS n")
        pair_counts.append(
            members.groupBy("leader").agg(n_pairs).agg(F.sum("n")).first()[0]
        )
        return original_compare(members, minhash)

    monkeypatch.setattr(line_dedup, "_close_to_outsiders", spy_compare)
    # Every hundredth line is a near-duplicate of the previous one, with one character appended.
    source_id = "if(id % 100 = 1, id - 1, id)"
    suffix = "if(id % 100 = 1, '!', '')"
    text = f"'Your request was received and filed as ' || left(md5(string({source_id})), 16)"
    documents = spark.range(n_lines).selectExpr(
        "id AS doc_id", f"{text} || {suffix} AS text"
    )
    duplicates = remove_repeated_lines(documents, block_size=32).where(
        "n_removed_lines > 0"
    )

    # Five matching leading hash digits give only 37/59 similarity, so near-duplicates share more.
    lines_by_prefix = defaultdict(dict)
    for doc_id, line in documents.collect():
        lines_by_prefix[line[:44]][doc_id] = line
    expected = {
        doc_id
        for group in lines_by_prefix.values()
        for doc_id, min_id in brute_force_components(
            group, lambda a, b: is_alike(group[a], group[b])
        ).items()
        if doc_id != min_id
    }
    assert {row.doc_id for row in duplicates.collect()} == expected and len(
        expected
    ) >= 200
    assert sum(pair_counts) < 100 * n_lines
