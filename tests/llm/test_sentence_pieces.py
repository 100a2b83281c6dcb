import hashlib
import os
import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelwise.llm import jobs
from reelwise.llm.piece_model import parse_model
from reelwise.llm.sentence_pieces import DEFAULT_MODEL, Decoder, Encoder, Tokenizer
from tests.llm.support import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    table,
)
from tests.support import sample_data_dir, to_sorted_tuples

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))
MODEL = parse_model(MODEL_PATH.read_bytes())
encode, decode = Encoder(MODEL), Decoder(MODEL)


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_repeated_chars():
    rng = random.Random(0)
    pieces = [piece.text for piece in MODEL.pieces]
    texts = [
        "".join(rng.choices(pieces[: rng.choice([600, 32_000])], k=8))
        for _ in range(5000)
    ]
    texts += [
        f"{affix}{char * n}{affix}"
        for char in " ▁-=*.a\r"
        for n in range(70)
        for affix in ("", "x")
    ]
    for text in texts:
        assert encode(text.encode()).tolist() == REFERENCE_TOKENIZER.encode(text), repr(
            text
        )


@settings(max_examples=500, deadline=None, database=None)
@given(st.one_of(st.text().map(str.encode), st.binary()))
def test_encode_matches_sentencepiece_on_arbitrary_bytes(data):
    assert encode(data).tolist() == REFERENCE_TOKENIZER.encode(data)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.one_of(st.integers(0, 3), st.integers(0, 300), st.integers(0, 31_999)))
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(ids):
    assert decode(ids) == REFERENCE_TOKENIZER.decode(ids)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "<s>\x00😀\n",
        "a▁b  c ",
        "ab" * 40_000,
        generate_text(1, 30_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "x")]
    tokenizer = Tokenizer(spark, str(MODEL_PATH))
    tokenized_df = table(spark, rows).withColumn("ids", tokenizer.encode(col("text")))
    tokenized_df = tokenized_df.withColumn("back", tokenizer.decode(col("ids")))
    expected = [
        (
            doc_id,
            ids := REFERENCE_TOKENIZER.encode(text or ""),
            REFERENCE_TOKENIZER.decode(ids),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(tokenized_df, "doc_id", "ids", "back") == sort_rows(
        expected
    )

    invalid_ids_df = table(spark, [(None,), ([-1, None, 32_000],)], "ids array<int>")
    decoded_df = invalid_ids_df.withColumn("back", tokenizer.decode(col("ids")))
    assert collect_sorted_rows(decoded_df, "back") == [
        ("",),
        (REFERENCE_TOKENIZER.decode([0, 0, 0]),),
    ]
    assert table(spark, []).select(tokenizer.round_trip(col("text"))).collect() == []


def test_rejects_unsupported_model_type():
    # Append a synthetic trainer spec that overrides the model type with "unigram".
    with pytest.raises(ValueError, match="merge type"):
        parse_model(MODEL_PATH.read_bytes() + b"\x12\x02\x18\x01")


def test_job_matches_sentencepiece(spark):
    def compute_digests(row):
        ids = REFERENCE_TOKENIZER.encode(row["text"])
        texts = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = sort_rows(
        map(compute_digests, read_sample_table("documents", "sf0.01").to_pylist())
    )
    assert (
        to_sorted_tuples(jobs.token_digests(spark, sample_data_dir("sf0.01")))
        == expected
    )
