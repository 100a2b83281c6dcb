import itertools
import random
from collections import defaultdict

import pytest

from reelwise.llm.prefix_filter import build_prefix_buckets
from reelwise.sources.tables import create_literal_df

SETS_SCHEMA = "node bigint, component bigint, codes array<bigint>"


def collect_buckets(spark, rows, threshold):
    buckets = defaultdict(set)
    for node, _, bucket in build_prefix_buckets(
        create_literal_df(spark, rows, SETS_SCHEMA), threshold
    ).collect():
        buckets[node].add(bucket)
    return buckets


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_pairs_across_components_share_a_bucket(spark, threshold):
    rng = random.Random(1)
    sets = [
        {*rng.sample(range(12), rng.randint(1, 11)), rng.randrange(99)}
        for _ in range(400)
    ]
    rows = [(node, node % 150, sorted(codes)) for node, codes in enumerate(sets)]
    buckets = collect_buckets(spark, rows, threshold)
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(range(len(sets)), 2)
        if (b - a) % 150
    }
    assert threshold in similarities.values()
    assert all(
        buckets[a] & buckets[b] for (a, b), s in similarities.items() if s >= threshold
    )


def test_buckets_on_shared_rare_codes_and_ignores_template_codes(spark):
    template = list(range(20))
    rows = [
        (node, node, [*template, *range(10 * node, 10 * node + 4)])
        for node in range(2, 50)
    ]
    rows.append((1, 1, [*template, 20, 21, 22, 1000]))
    assert set(collect_buckets(spark, rows, 0.8)) == {1, 2}
    assert not collect_buckets(spark, [], 0.8)
