"""Near-duplicate document detection using SimHash (Charikar, 2002) over word shingles."""

from __future__ import annotations

import functools
import itertools

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from reelwise.llm.columns import (
    document_key,
    pack_columns,
    apply_row_udf,
    unpack_columns,
    to_utf8_bytes,
)
from reelwise.llm.components import connected_components
from reelwise.llm.pivot_tables import link_similar_fingerprints
from reelwise.operators.lookups import Dimension, FactTable, lookup
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage, materialize

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLES_PER_CHUNK = 65_535


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle is counted. Text shorter
    than a shingle is treated as a single shingle. Null or blank text has a fingerprint of zero.
    """
    return apply_row_udf(
        functools.partial(_compute_fingerprint, width=shingle_words),
        "bigint",
        to_utf8_bytes(text),
    )


def group_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``; all such pairs are found. ``component_id`` is the smallest id in the connected
    component. Null texts, empty texts and duplicate rows are linked like any others. Rows with a
    null id are included, but ``component_id`` is null only if the component has no non-null id.
    Empty input returns no rows.
    """
    df = pack_columns(
        documents, doc=document_key(id_column, text_column), text=col(text_column)
    )
    labelled = df.join(
        _label_components(df, shingle_words, max_distance), "doc", "left"
    )
    return unpack_columns(
        labelled, documents, "fingerprint", component_id=col("first.id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per ``group_near_duplicates`` component.

    Rows are shuffled at most once. Only rows with the same id and text then need a further
    deduplication step, which keeps an arbitrary one.
    """
    df = pack_columns(
        documents, doc=document_key(id_column, text_column), text=col(text_column)
    )
    canonical_docs = _label_components(df, shingle_words, max_distance).where(
        col("doc") == col("first")
    )
    deduplicated = df.join(canonical_docs.where("copies = 1"), "doc", "left_semi")
    duplicate_keys, n_duplicate_keys = ScratchStorage().store_counted(
        canonical_docs.where("copies > 1").select("doc")
    )
    if n_duplicate_keys:
        duplicate_rows = lookup(df, duplicate_keys, "doc", how="left_semi")
        deduplicated = deduplicated.unionByName(duplicate_rows.dropDuplicates(["doc"]))
    return unpack_columns(deduplicated, documents)


def _label_components(
    df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each ``doc`` with its ``fingerprint`` and its component's smallest key (``first``).

    ``copies`` is the number of rows with that key. The similarity search runs on distinct
    fingerprints, so exact duplicates do not add to its cost.
    """
    with ScratchStorage() as scratch:
        fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
        doc_fingerprints = df.select("doc", fingerprint).groupBy("doc", "fingerprint")
        doc_fingerprints = scratch.store(
            doc_fingerprints.agg(count("*").alias("copies"))
        )
        distinct_fingerprints = scratch.store(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("doc").alias("own"), count("*").alias("n")
            )
        )
        edges = link_similar_fingerprints(
            distinct_fingerprints.select("fingerprint"), max_distance, scratch
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        canonical_docs = distinct_fingerprints.join(components, "fingerprint").groupBy(
            "component"
        )
        canonical_docs = scratch.store(canonical_docs.agg(F.min("own").alias("first")))
        labels = distinct_fingerprints.join(
            lookup(components, canonical_docs, "component"), "fingerprint", "left"
        )
        canonical_key = coalesce("first", "own").alias("first")
        labels = scratch.store(labels.select("fingerprint", "n", canonical_key))
        labelled = FactTable(doc_fingerprints).lookup(
            Dimension(labels, ["fingerprint"], counts="n")
        )
        return materialize(labelled.drop("n"))


def _compute_fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
