"""Build a tokenized training mixture from raw documents in five persisted stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the output of the previous one. All but the last preserve the input columns and
keep ``n_chars`` in sync with the text. Every stage processes texts of any length without
truncation, passes extra columns through regardless of their names (the last ignores them), and
returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from reelwise.llm.columns import pack_columns, unpack_columns
from reelwise.llm.jobs import TRAINING_MIXTURE, read_corpus_table
from reelwise.llm.line_dedup import remove_repeated_lines
from reelwise.llm.mixing import mix_sources
from reelwise.llm.quality import assess_quality
from reelwise.llm.sentence_pieces import Tokenizer
from reelwise.llm.simhash import drop_near_duplicates
from reelwise.session import build_session
from reelwise.sources.versions import publishing


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop low-quality documents, including null and empty texts.

    Each text is evaluated independently and in full, so duplicate rows get the same outcome.
    Thresholds are inclusive. Nulls in other columns are preserved. Empty input returns no rows.
    """
    passed_df = assess_quality(_pack_documents(docs)).where("kept")
    return _unpack_with_text(passed_df.withColumn("text", col("clean_text")), docs)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping every document even if it becomes empty.

    Lines are compared in full. The occurrence with the smallest document id is kept (nulls last),
    with ties broken by text hash. Duplicate rows count as one document and get the same result.
    Null texts stay null, and empty input returns no rows.
    """
    return _unpack_with_text(remove_repeated_lines(_pack_documents(docs)), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group. Null and empty texts form a single group.

    Fingerprints cover the full text. The smallest id is kept (nulls last), with ties broken by text
    hash, and duplicate rows collapse to one. Empty input returns no rows.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, dropping documents with no words.

    Null sources and ids are treated as regular values. Documents are never truncated. Ties are
    broken by seeded hashes, so results are deterministic, and duplicate rows are sampled the same
    number of times. Empty input returns no rows.
    """
    return mix_sources(docs, TRAINING_MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (empty for null text) and whether they decode losslessly.

    Each text is encoded independently and in full, so duplicate rows are kept and get the same
    tokens. Merges of equal rank are applied leftmost first. Empty input returns no rows.
    """
    round_trip = Tokenizer(spark).round_trip(col("text")).alias("both")
    return docs.select("doc_id", "source", "text", round_trip).select(
        "doc_id",
        "source",
        size("both.ids").cast("bigint").alias("n_tokens"),
        "both.ids",
        (col("both.decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("quality_rules", keep_good_text),
    ("line_dedup", keep_first_lines),
    ("near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, write each output under its stage name and return the last.

    Tables are published as a new version in ``<output_dir>/corpus``, so an interrupted run cannot
    corrupt earlier results.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with publishing(spark, output_dir, "corpus") as folder:
        for name, stage in STAGES:
            docs = folder.write(name, stage(spark, docs, sf_dir))
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Expose id and text as working columns so operator output cannot overwrite input columns."""
    return pack_columns(docs, doc_id=col("doc_id"), text=col("text"))


def _unpack_with_text(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return unpack_columns(
        packed_df, docs, "text", n_chars=length("text").cast("bigint")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="the folder for the stages' tables")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir).show()
