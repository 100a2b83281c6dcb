"""Jobs that take ``(spark, data_dir)`` and run a corpus operator over one full stored table.

The tables are ``documents`` (``doc_id``, ``text``, ``source``, ``lang``, ``n_chars``), ``pages``
(``page_id``, ``url``, ``html``), ``embeddings`` (``vec_id``, ``embedding``) and ``conversations``
(``conv_id``, ``turn``, ``role``, ``text``), each at ``<data_dir>/<name>.parquet``. When an
operator's output is as large as the corpus, a job may return digests instead, so that runs can be
compared cheaply.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from reelwise.llm.clustering import assign_vectors, cluster_vectors, load_centroids
from reelwise.llm.columns import SPACE, quantize_vector
from reelwise.llm.html_text import extract_main_text
from reelwise.llm.json_schema import Schema
from reelwise.llm.language_id import KernelRidge, LanguageModel, fit_language_model
from reelwise.llm.line_dedup import remove_repeated_lines
from reelwise.llm.manifest import Manifest, build_manifest
from reelwise.llm.maxscore import quantize, search_top_k
from reelwise.llm.merkle import sha256_concat, flatten_proof
from reelwise.llm.mixing import Mixture, plan_mixture
from reelwise.llm.quality import assess_quality
from reelwise.llm.sentence_pieces import Tokenizer
from reelwise.llm.simhash import group_near_duplicates
from reelwise.llm.substring_dedup import remove_repeated_spans
from reelwise.llm.tool_calls import link_tool_calls, serialise_conversations
from reelwise.llm.url_filter import UrlRule, classify_urls
from reelwise.operators.lookups import lookup
from reelwise.sources.folders import TableFolder, output_folder, read_small_file
from reelwise.sources.versions import VersionStore

VECTOR_SCALE = 256
CLUSTERING_SCALE = 1024
HOLD_OUT_EVERY = 5
# Messages per part: well beyond a model's context window, but small enough to fit in one row.
PART_SIZE = 20_000
MAX_TOOLS_BYTES = 1 << 24
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
TRAINING_MIXTURE = Mixture(weights=(5, 2, 1), volume=1.5, max_copies=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top ``k`` other vectors by inner product for every ``query_every``-th id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("terms")
    )
    queries = vectors.where(col("vec_id") % query_every == 0)
    return search_top_k(vectors, queries, k, id_column="vec_id", skip_own_id=True)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to similarity to rule-matched URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether enough remains after line cleaning."""
    assessed = assess_quality(_read_texts(spark, data_dir))
    return assessed.drop("text", "clean_text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    grouped = group_near_duplicates(_read_texts(spark, data_dir))
    return grouped.select("doc_id", fingerprint_hex, "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with exact and near duplicates of earlier lines removed."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def chat_documents(
    spark: SparkSession,
    data_dir: str,
    tools_path: str | None = None,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Serialise each conversation as canonical JSON, with tool calls linked, ordered and validated.

    ``tools_path`` is a JSON file that maps tool names to the schemas of their arguments.
    """
    tools = (
        json.loads(read_small_file(spark, tools_path, MAX_TOOLS_BYTES))
        if tools_path
        else {}
    )
    return format_chats(
        read_corpus_table(spark, data_dir, "conversations"), tools, part_size
    )


def format_chats(
    turns: DataFrame, tools: Mapping[str, Schema], part_size: int = PART_SIZE
) -> DataFrame:
    """Link tool calls and serialise conversations, splitting any over ``part_size`` messages."""
    return serialise_conversations(link_tool_calls(turns, tools), part_size)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mixture."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    plan = plan_mixture(documents, TRAINING_MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each text as duplicate passages, and hash the remaining text."""
    deduplicated = remove_repeated_spans(_read_texts(spark, data_dir))
    normalized_text = trim(regexp_replace(coalesce("text", lit("")), SPACE, " "))
    return deduplicated.withColumn("kept_sha256", sha2(normalized_text, 256)).drop(
        "text"
    )


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Round-trip each text through SentencePiece, and hash the token ids and the decoded text."""
    round_trip = Tokenizer(spark, model_path).round_trip(col("text"))
    joined_ids = array_join(col("both.ids").cast("array<string>"), ",")
    return (
        _read_texts(spark, data_dir)
        .withColumn("both", round_trip)
        .select(
            "doc_id",
            size("both.ids").cast("bigint").alias("n_tokens"),
            sha2(joined_ids, 256).alias("ids_sha256"),
            sha2("both.decoded", 256).alias("decoded_sha256"),
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def vector_clusters(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = 8,
    n_dimensions: int = 64,
    n_rounds: int = 10,
    seed: int = 3,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster the embeddings with exact k-means, and report each vector's cluster and its inertia.

    The first call with a ``model_dir`` saves the centroids there. Later calls only assign vectors
    to the saved centroids, ignoring the other settings, so that cluster ids stay stable.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vector = quantize_vector(col("embedding"), CLUSTERING_SCALE).alias("vector")
    vectors = embeddings.select("vec_id", vector)
    if model_folder := _find_saved_model(spark, model_dir):
        clustering = assign_vectors(vectors, load_centroids(model_folder))
    else:
        clustering = cluster_vectors(
            vectors, n_clusters, n_dimensions, n_rounds=n_rounds, seed=seed
        )
        if model_dir and clustering.centroids:
            clustering.save(TableFolder(spark, model_dir))
    return lookup(clustering.members, clustering.summary(), "cluster").selectExpr(
        "id AS vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    max_texts: int = KernelRidge.max_texts,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training.

    The model is trained on at most ``max_texts`` of the remaining texts per language. The first
    call with a ``model_dir`` saves it there; later calls only predict, and need no ``lang`` column.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % HOLD_OUT_EVERY == 0
    documents = read_corpus_table(spark, data_dir, "documents")
    if model_folder := _find_saved_model(spark, model_dir):
        model = LanguageModel.load(model_folder)
    else:
        model = fit_language_model(
            documents.where(~is_held_out), KernelRidge(max_texts=max_texts)
        )
        if model_dir and model.languages:
            model.save(TableFolder(spark, model_dir))
    predictions = model.predict(documents.select("doc_id", "text"))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_proofs(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Verify each document against the Merkle manifest in ``manifest_dir``.

    If no manifest exists there yet, one is first built from these documents. Later calls verify
    the same table, or a copy of it, against that manifest.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    folder = output_folder(spark, manifest_dir, "manifest")
    try:
        manifest = Manifest.open(folder)
    except FileNotFoundError:
        manifest = build_manifest(documents, folder)
    return proof_digests(manifest, documents)


def proof_digests(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Verify documents, replacing each Merkle proof with a digest of its sibling hashes."""
    proof_sha256 = sha256_concat(flatten_proof(col("proof")))
    verified = manifest.verify(documents).withColumn("proof", proof_sha256)
    return verified.withColumnRenamed("proof", "proof_sha256")


def _find_saved_model(spark: SparkSession, model_dir: str | None) -> TableFolder | None:
    """Return the model folder if ``model_dir`` is set and contains a saved model, else None."""
    folder = TableFolder(spark, model_dir) if model_dir else None
    return folder if folder and VersionStore(folder).current() else None


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
