"""Exact prefix and length filtering for Jaccard similarity (Xiao, Wang, Lin and Yu, 2008).

Tokens (``codes``) are ordered globally by ascending frequency. If two sets share k tokens, both
have at least k tokens remaining at the first shared one. Each set therefore only needs to be
indexed by a short prefix of its rarest tokens, and boilerplate common to all sets from one template
generates no candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, row_number

from reelwise.llm.groups import with_group_aggregates

# Prevents floating-point error from pushing a bound past its exact integer value.
TOLERANCE = 1e-6


def build_prefix_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(node, component, bucket)`` rows for a materialized ``(node, component, codes)`` table.

    Any two sets in different components with similarity of at least ``threshold`` share a bucket.
    A token found in only one component can't produce such a pair and is ranked as rarest, so a
    set with many such tokens gets no bucket. ``codes`` must not contain duplicates.
    """
    postings = with_group_aggregates(
        sets.selectExpr(
            "node", "component", "size(codes) AS size", "explode(codes) AS bucket"
        ),
        "bucket",
        n_sets=count("*"),
        smallest=F.min("size"),
        low=F.min("component"),
        high=F.max("component"),
    )
    size = col("size")
    min_overlap = threshold * greatest(size, (size + col("smallest")) / (1 + threshold))
    frequency_window = Window.partitionBy("node").orderBy(
        desc("n_sets"), desc("bucket")
    )
    return (
        postings.where(col("low") < col("high"))
        .withColumn("n_left", row_number().over(frequency_window))
        .where(col("n_left") >= min_overlap - TOLERANCE)
        .select("node", "component", "bucket")
    )
