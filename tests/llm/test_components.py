import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from reelwise.llm.components import connected_components
from reelwise.llm.groups import with_group_aggregates
from reelwise.sources.tables import create_literal_df
from tests.llm.support import brute_force_components
from tests.support import physical_plan


def test_chains_stars_and_random_edges_match_brute_force(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 150), 50)
    edges = [
        *((node, node + 1) for node in range(60)),
        *zip(shuffled, shuffled[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)),
    ]
    edge_set = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    expected = brute_force_components(
        set().union(*edge_set), lambda *pair: frozenset(pair) in edge_set
    )
    degenerate_edges = [(1, 0), (1, 0), (999, 999), (998, None), (None, None)]
    actual = connected_components(
        create_literal_df(spark, edges + degenerate_edges, "a bigint, b bigint")
    )
    assert dict(actual.collect()) == expected


def test_group_aggregates_bypass_window_for_hot_key(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 3))
    df = spark.range(30_000).withColumn("key", key)
    result = with_group_aggregates(df, "key", n=count("*"), low=F.min("id"))
    assert "LeftAnti" in physical_plan(result)
    summary = result.groupBy("n", col("low") - 3 * col("key")).count()
    assert sorted(map(tuple, summary.collect())) == [
        (2, 1, 20_000),
        (10_000, 3, 10_000),
    ]
