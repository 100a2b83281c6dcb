"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are collapsed first, so a line that appears on every page is hashed only once.
MinHash LSH banding then assigns the distinct lines to buckets, exact Jaccard similarity verifies
the candidate pairs, and union-find clusters them. Only DataFrame operations are used.

A bucket is never expanded into all pairs. Each member is compared with the bucket's leader (its
most frequent line), which connects most variants of a line. Only the outliers, the members outside
the bucket's largest component, are then compared with the other members, using a tiled join and a
cheap similarity bound with no false negatives. Dissimilar lines that share a template are nearly
all outliers, so a bucket with more than one block of outliers is first rebucketed by prefix
filtering on each line's rarest shingles. That step is also exact: no edge that would merge two
components is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    inline,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwise.llm.columns import (
    document_key,
    explode_buckets,
    has_word,
    let,
    hash_bucket,
    pack_columns,
    make_struct,
    unpack_columns,
    with_struct_fields,
)
from reelwise.llm.components import connected_components
from reelwise.llm.groups import with_group_aggregates
from reelwise.llm.minhash import MinHash
from reelwise.llm.prefix_filter import build_prefix_buckets
from reelwise.operators.lookups import Dimension, FactTable, lookup
from reelwise.operators.sizing import get_shuffle_partitions
from reelwise.operators.unions import union_with_labels
from reelwise.sources.folders import ScratchStorage, materialize, write_with_metrics

LINES_PER_BLOCK = 1024
# monotonically_increasing_id() leaves this bit and higher unused, for up to 16 million partitions.
RANK_BIT = 57


def remove_repeated_lines(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Keep the first line of each near-duplicate cluster, rewrite the text, add ``n_removed_lines``.

    Lines are split on ``\\n`` and compared without truncation or normalization. Clusters are the
    transitive closure of similar pairs. The first line is chosen by smallest document id (nulls
    last), then by position in the text. Lines with no words are always kept.

    No rows are dropped: a document that loses every line gets an empty text, and a null text stays
    null. Rows with the same id and text are treated as one document and get the same result. Empty
    input returns no rows.
    """
    text = col(text_column).cast("string")
    packed = pack_columns(
        documents, doc=document_key(id_column, text_column), text=text
    )
    with ScratchStorage() as scratch:
        signed = scratch.store(_hash_distinct_lines(packed, minhash))
        candidates = scratch.store(_build_candidate_pairs(signed))
        lines = scratch.store(_fetch_lines(packed, signed, candidates))
        components = _cluster_similar_lines(
            candidates, lines, minhash, block_size, scratch
        )
        kept_lines = materialize(
            _find_kept_lines(signed, lines.drop("line").join(components, "node"))
        )

    packed = with_struct_fields(
        packed.join(kept_lines, "doc", "left"), _rewrite_text(col("text"), col("kept"))
    )
    return unpack_columns(
        packed, documents, "n_removed_lines", **{text_column: col("remainder")}
    )


def _hash_distinct_lines(packed: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each distinct line's ``node`` id, first occurrence (``place``) and LSH ``buckets``.

    More frequent lines get lower node ids.
    """
    line = col("line")
    digest = xxhash64(line).alias("digest_high"), xxhash64(lit(1), line).alias(
        "digest_low"
    )
    distinct_lines = (
        packed.select("doc", posexplode(split("text", "\n")).alias("line_no", "line"))
        .where(has_word(line))
        .groupBy(*digest)
        .agg(
            first(line).alias("line"),
            F.min(struct("doc", "line_no")).alias("place"),
            count("*").alias("copies"),
        )
    )
    node_id = monotonically_increasing_id() - shiftleft(floor(log2("copies")), RANK_BIT)
    location_fields = "place.doc.id", "place.doc.digest", "place.line_no"
    flattened = distinct_lines.select(
        "digest_high", "digest_low", node_id.alias("node"), *location_fields, "line"
    )
    location_expr = (
        "struct(struct(id IS NULL AS unnamed, id, digest) AS doc, line_no) AS place"
    )
    return minhash.with_buckets(flattened).selectExpr("node", location_expr, "buckets")


def _build_candidate_pairs(signed: DataFrame) -> DataFrame:
    members = signed.select("node", explode("buckets").alias("bucket"))
    pairs = with_group_aggregates(members, "bucket", leader=F.min("node")).select(
        "node", "leader"
    )
    return pairs.where(col("node") != col("leader")).distinct()


def _fetch_lines(
    packed: DataFrame, signed: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the ``node``, ``place`` and ``line`` of every line in a candidate pair."""
    candidate_nodes = candidates.select(
        explode(array("node", "leader")).alias("node")
    ).distinct()
    nodes_by_doc = (
        signed.join(candidate_nodes, "node", "left_semi")
        .groupBy("place.doc")
        .agg(collect_list(struct("node", "place")).alias("wanted"))
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("line", lines[entry.place.line_no])
        )

    return packed.join(nodes_by_doc, "doc").select(
        inline(let(split("text", "\n"), attach_line_text))
    )


def _cluster_similar_lines(
    candidates: DataFrame,
    lines: DataFrame,
    minhash: MinHash,
    block_size: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return the ``node`` and ``component`` of each line that has a near-duplicate."""
    lines = lines.select("node", "line")
    components = connected_components(_verify_pairs(candidates, lines, minhash))

    members = candidates.join(components, "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    members, max_outlier_blocks = _materialize_split_buckets(
        members, block_size, scratch
    )
    if max_outlier_blocks > 1:
        members = _rebucket_oversized(members, lines, minhash, scratch)
        members, max_outlier_blocks = _materialize_split_buckets(
            members, block_size, scratch
        )
    if not max_outlier_blocks:
        return components
    parities = minhash.parities(lines.join(members, "node", "left_semi"))
    outlier_pairs = _close_to_outsiders(
        scratch.store(members.join(parities, "node")), minhash
    )
    new_edges, n_new_edges = scratch.store_counted(
        _verify_pairs(scratch.store(outlier_pairs), lines, minhash)
    )
    return (
        connected_components(components.union(new_edges)) if n_new_edges else components
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the node pairs whose full shingle sets meet the Jaccard similarity threshold."""
    sides = "one", "other"
    line_lookups = (
        Dimension(lines.toDF(side, f"{side}_line"), [side]) for side in sides
    )
    shingle_sets = {
        f"{side}_set": minhash.shingles(col(f"{side}_line")) for side in sides
    }
    shingled = (
        FactTable(pairs.toDF(*sides)).lookup(*line_lookups).withColumns(shingle_sets)
    )
    overlaps = with_struct_fields(
        shingled, make_struct(n_shared=size(array_intersect(*shingle_sets)))
    )
    compared = with_struct_fields(
        overlaps,
        make_struct(are_alike=minhash.are_alike(*shingle_sets, col("n_shared"))),
    )
    return compared.where("are_alike").select(*sides)


def _materialize_split_buckets(
    members: DataFrame, block_size: int, scratch: ScratchStorage
) -> tuple[DataFrame, int]:
    """Return the members of ``_find_split_buckets`` and the maximum outlier blocks per bucket."""
    members = scratch.store(members)
    split_buckets = _find_split_buckets(members, block_size)
    split_buckets, metrics = write_with_metrics(
        scratch.store, split_buckets, n_rows=F.max("n_rows")
    )
    return lookup(members, split_buckets, "leader", how="inner"), metrics["n_rows"] or 0


def _rebucket_oversized(
    members: DataFrame, lines: DataFrame, minhash: MinHash, scratch: ScratchStorage
) -> DataFrame:
    """Replace buckets that have multiple outlier blocks with buckets keyed on rare shingles."""
    columns = ["node", "leader", "component"]
    is_oversized = col("n_rows") > 1
    lines_to_rebucket = lines.join(
        members.where(is_oversized).select("node", "component").distinct(), "node"
    )
    shingles = array_distinct(minhash.shingles(col("line"))).alias("codes")
    shingle_sets = scratch.store(
        lines_to_rebucket.select("node", "component", shingles)
    )
    prefix_buckets = scratch.store(
        build_prefix_buckets(shingle_sets, minhash.threshold)
    )
    scratch.release(shingle_sets)
    rebucketed = with_group_aggregates(
        prefix_buckets, "bucket", leader=F.min("node")
    ).select(columns)
    return rebucketed.union(members.where(~is_oversized).select(columns)).distinct()


def _find_split_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Return the leaders whose members span multiple components, with the largest as ``main``."""
    n_members, n_main = F.sum("count"), F.max("count")
    return (
        members.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            max_by("component", "count").alias("main"),
            ceil((n_members - n_main) / block_size).alias("n_rows"),
            ceil(n_members / block_size).alias("n_columns"),
        )
        .where(col("n_rows") > 0)
    )


def _close_to_outsiders(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return cross-component candidate pairs from a tiled join of outlier and member blocks."""
    tile_keys = ["leader", "tile_row", "tile_column"]
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    members = members.withColumn("is_main", col("component") == col("main"))

    def assign_tiles(
        df: DataFrame, alias: str, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        tiled = df.withColumn("tile_row", tile_row).withColumn(
            "tile_column", tile_column
        )
        tiled = tiled.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        return tiled.select(
            *tile_keys, struct("node", "component", "is_main", "parity.*").alias(alias)
        )

    outlier_tiles = assign_tiles(
        members.where("NOT is_main"),
        "one",
        hash_bucket("node", n_rows),
        explode_buckets(n_columns),
    )
    member_tiles = assign_tiles(
        members, "other", explode_buckets(n_rows), hash_bucket("node", n_columns)
    )
    return (
        outlier_tiles.join(member_tiles.hint("merge"), tile_keys)
        .where("other.is_main OR one.component < other.component")
        .where(minhash.may_be_alike("one", "other"))
        .selectExpr("one.node AS one", "other.node AS other")
        .distinct()
    )


def _find_kept_lines(signed: DataFrame, linked: DataFrame) -> DataFrame:
    """Return, per ``doc``, the line numbers that occur first among their exact and near duplicates."""
    first_occurrences = linked.groupBy("component").agg(F.min("place").alias("place"))
    parts = {"distinct": signed, "linked": linked, "first": first_occurrences}
    locations = union_with_labels(
        {name: df.select("place.*") for name, df in parts.items()}, "part"
    )
    distinct_line_nos, clustered_line_nos, first_line_nos = (
        collect_list(when(col("part") == name, col("line_no"))) for name in parts
    )
    kept_line_nos = concat(
        array_except(distinct_line_nos, clustered_line_nos), first_line_nos
    )
    # A document's lines are spread across all partitions, so map-side aggregation would not help.
    return locations.repartition("doc").groupBy("doc").agg(kept_line_nos.alias("kept"))


def _rewrite_text(text: Column, kept: Column) -> Column:
    def get_kept_indices(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(~has_word(line), i))
        )
        return sort_array(concat(blank_indices, coalesce(kept, array())))

    def build_result(lines: Column, indices: Column) -> Column:
        return make_struct(
            remainder=array_join(transform(indices, lambda i: lines[i]), "\n"),
            n_removed_lines=coalesce(array_size(lines) - array_size(indices), lit(0)),
        )

    return let(
        split(text, "\n"),
        lambda lines: let(
            get_kept_indices(lines), lambda indices: build_result(lines, indices)
        ),
    )
