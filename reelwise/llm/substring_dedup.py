"""Exact substring deduplication of a corpus using a compacted de Bruijn graph.

Each window of k words is an edge from the node for its first k - 1 words to the node for its last
k - 1, and each text is a walk. A node is a *junction* if its visits don't all share the same
incoming and outgoing edges. The graph doesn't branch between junctions, so any walk that enters
such a path traverses all of it: a path is either duplicated in full or not at all. The steps are:

1. Filter out text that cannot be a duplicate. Identical windows share a minimizer, the short word
   n-gram with the lowest hash. Only *segments* around repeated minimizers are added to the graph.
2. Group the visits by node to find the junctions.
3. Join the junctions back to the segments and split each segment into compacted paths. This takes
   a single join regardless of path length (Minkin, Pham and Medvedev, "TwoPaCo", 2017).
4. Read each path's words at its source offsets and compare SHA-256 digests to confirm duplicates,
   so collisions in the shorter hashes of the earlier steps never cause a removal on their own.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelwise.llm.columns import (
    document_key,
    pack_columns,
    apply_row_udf,
    unpack_columns,
    to_utf8_bytes,
)
from reelwise.llm.groups import with_group_aggregates
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage, materialize

register_pickle_by_value(__name__)

WINDOW_WORDS = 20
# Shorter minimizers produce fewer rows but more false-positive matches.
MINIMIZER_SHARE = 0.4
WORD_WITH_SPACE = re.compile(rb"\S+\s*")


def find_repeated_spans(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return each duplicate span's id, ``start``, ``end``, ``first_id`` and ``first_start``.

    Positions are zero-based word offsets, and ``end`` is exclusive. Spans may overlap; their union
    is the text that ``remove_repeated_spans`` removes.
    """
    spans = _find_repeated_paths(
        _select_texts(documents, id_column, text_column), window_words
    )
    first_occurrence = col("first.doc.id").alias("first_id"), col("first.start").alias(
        "first_start"
    )
    return spans.select(
        col("doc.id").alias(id_column), "start", "end", *first_occurrence
    )


def remove_repeated_spans(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove word windows that duplicate an earlier one, and add ``n_words`` and ``n_removed``.

    Occurrences are ordered by id (nulls last), then by start position. Windows are compared across
    the entire input, by their words only. Each word is removed with its trailing whitespace, and
    the remaining text is unchanged. Null texts and texts shorter than a window are returned as is.
    Rows with the same id and text are treated as one document and get the same result; different
    texts with the same id are ordered by digest. Empty input returns no rows.
    """
    spans = _find_repeated_paths(
        _select_texts(documents, id_column, text_column), window_words
    )
    spans = spans.groupBy("doc").agg(collect_list(array("start", "end")).alias("spans"))
    df = pack_columns(
        documents, doc=document_key(id_column, text_column), text=col(text_column)
    )
    text = col("text")
    removal_result = apply_row_udf(
        _remove_spans,
        "rest binary, n_words bigint, n_removed bigint",
        to_utf8_bytes(text),
        col("spans"),
    )
    df = (
        df.join(spans, "doc", "left")
        .withColumn("cut", removal_result)
        .select("*", "cut.*")
    )
    deduplicated_text = when(text.isNotNull(), col("rest").cast("string"))
    return unpack_columns(
        df, documents, "n_words", "n_removed", **{text_column: deduplicated_text}
    )


def _select_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_key = document_key(id_column, text_column)
    return documents.select(
        doc_key.alias("doc"), to_utf8_bytes(col(text_column)).alias("text")
    )


def _find_repeated_paths(texts: DataFrame, k: int) -> DataFrame:
    """Return each duplicate path's ``doc``, ``start``, ``end`` and ``first`` occurrence."""
    if k < 2:
        raise ValueError("A window must have at least two words")
    with ScratchStorage() as scratch:
        segments = _find_candidate_segments(texts, k, scratch)
        paths = scratch.store(
            _compact_paths(segments, _find_junctions(segments, k, scratch), k)
        )
        location = struct("doc", "start")
        occurrences = with_group_aggregates(paths, "digest", first=F.min(location))
        return materialize(
            occurrences.where(location != col("first")).drop("digest").distinct()
        )


def _find_candidate_segments(
    texts: DataFrame, k: int, scratch: ScratchStorage
) -> DataFrame:
    """Return text segments, with unique ids, that cover all occurrences of repeated windows."""
    # A hash collision on this join key is harmless: it only adds extra candidate segments.
    texts = texts.withColumn("owner", xxhash64("doc"))
    minimizers = apply_row_udf(
        functools.partial(_compute_minimizers, k=k),
        "minimizer array<bigint>, at array<int>",
        col("text"),
    )
    minimizers = scratch.store(
        texts.select("owner", minimizers.alias("found")).select("owner", "found.*")
    )
    occurrences = minimizers.select("owner", inline(arrays_zip("minimizer", "at")))
    repeated_positions = scratch.store(
        with_group_aggregates(occurrences, "minimizer", n=count("*"))
        .where(col("n") > 1)
        .groupBy("owner")
        .agg(sort_array(collect_set("at")).alias("ats"))
    )
    scratch.release(minimizers)

    segment_array = apply_row_udf(
        functools.partial(_extract_segments, k=k),
        "array<struct<offset: int, text: binary>>",
        col("text"),
        col("ats"),
    )
    segments = texts.join(repeated_positions, "owner").select(
        "doc", segment_array.alias("around")
    )
    segments = segments.select("doc", inline("around"))
    return scratch.store(segments.withColumn("stretch", monotonically_increasing_id()))


def _find_junctions(segments: DataFrame, k: int, scratch: ScratchStorage) -> DataFrame:
    """Return, per segment, the node positions where the graph branches or another walk ends."""
    walks = apply_row_udf(
        functools.partial(_compute_node_visits, k=k),
        "node array<bigint>, way array<bigint>",
        col("text"),
    )
    walks = segments.select("stretch", walks.alias("walk"))
    walks = scratch.store(walks.select("stretch", "walk.*"))
    visits = walks.select(
        "stretch", posexplode(arrays_zip("node", "way")).alias("at", "visit")
    )
    visits = visits.select("stretch", "at", "visit.*")
    junctions = scratch.store(
        with_group_aggregates(visits, "node", one=F.min("way"), other=F.max("way"))
        .where(col("one") != col("other"))
        .groupBy("stretch")
        .agg(collect_list("at").alias("junctions"))
    )
    scratch.release(walks)
    return junctions


def _compact_paths(segments: DataFrame, junctions: DataFrame, k: int) -> DataFrame:
    path_array = apply_row_udf(
        functools.partial(_split_into_paths, k=k),
        "array<struct<start: int, end: int, digest: binary>>",
        *map(col, ("text", "offset", "junctions")),
    )
    segment_paths = segments.join(junctions, "stretch", "left").select(
        "doc", path_array.alias("paths")
    )
    return segment_paths.select("doc", inline("paths"))


def _minimizer_length(k: int) -> int:
    return max(round(k * MINIMIZER_SHARE), 1)


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram as a sum of its word hashes with a pseudorandom odd weight per position."""
    if len(word_hashes) < length:
        return np.empty(0, np.int64)
    weights = [xxhash.xxh3_64_intdigest(b"factor", pos) | 1 for pos in range(length)]
    return np.correlate(word_hashes, np.array(weights, np.uint64)).view(np.int64)


def _compute_minimizers(text: bytes, k: int) -> tuple[np.ndarray, np.ndarray] | None:
    word_hashes = _hash_words(text)
    length = _minimizer_length(k)
    if len(word_hashes) < k:
        return None
    ngram_hashes = _hash_ngrams(word_hashes, length)
    min_offsets = sliding_window_view(ngram_hashes, k - length + 1).argmin(axis=1)
    is_minimizer = np.zeros(len(ngram_hashes), bool)
    is_minimizer[min_offsets + np.arange(len(min_offsets))] = True
    return ngram_hashes[is_minimizer], np.flatnonzero(is_minimizer).astype(np.int32)


def _extract_segments(
    text: bytes, minimizers: list[int], k: int
) -> list[tuple[int, bytes]]:
    """Merge overlapping windows that contain a given minimizer into (offset, text) segments."""
    words = text.split()
    lookback = k - _minimizer_length(k)
    ranges = []
    for pos in minimizers:
        start, end = max(pos - lookback, 0), min(pos + k, len(words))
        if ranges and start < ranges[-1][1]:
            start = ranges.pop()[0]
        ranges.append((start, end))
    return [
        (start, b" ".join(words[start:end]))
        for start, end in ranges
        if end - start >= k
    ]


def _compute_node_visits(text: bytes, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a walk's node hashes and a hash of each visit's in/out edge pair (0 at both ends)."""
    word_hashes = _hash_words(text)
    node_hashes = _hash_ngrams(word_hashes, k - 1)
    edge_pair_hashes = np.zeros_like(node_hashes)
    edge_pair_hashes[1:-1] = _hash_ngrams(word_hashes, k + 1)
    return node_hashes, edge_pair_hashes


def _split_into_paths(
    text: bytes, offset: int, junctions: list[int] | None, k: int
) -> list[tuple[int, int, bytes]]:
    words = text.split()
    boundaries = sorted({0, len(words) - k + 1, *(junctions or ())})
    spans = ((first, last + k - 1) for first, last in itertools.pairwise(boundaries))
    return [
        (
            offset + start,
            offset + end,
            hashlib.sha256(b" ".join(words[start:end])).digest(),
        )
        for start, end in spans
    ]


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple[bytes, int, int]:
    if spans is None:
        return text, len(text.split()), 0
    words = WORD_WITH_SPACE.findall(text)
    retained_words = []
    cursor = 0
    for start, end in sorted(spans):
        retained_words += words[cursor:start]
        cursor = max(cursor, end)
    retained_words += words[cursor:]
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    return (
        leading_whitespace + b"".join(retained_words),
        len(words),
        len(words) - len(retained_words),
    )
