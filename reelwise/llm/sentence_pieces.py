"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Two tokens are *compatible* if running BPE on their concatenation returns the same two tokens. A
text's encoding is the unique segmentation in which all adjacent tokens are compatible (Berglund
and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder scans left to right: it takes
the longest match, falls back to shorter ones if that is incompatible, and backtracks if none is
compatible. Only one valid segmentation can end at a given position, so failed positions are never
retried and encoding runs in linear time.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable, Sequence, Sized

import ahocorasick
import numpy as np
from pyspark.sql import Column, SparkSession

from reelwise.llm.columns import apply_row_udf, to_utf8_bytes
from reelwise.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceModel,
    parse_model,
)
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import read_small_file

register_pickle_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 1024 * 1024
SPACE_MARK = "▁"
MARKED_WORD = re.compile(f"{SPACE_MARK}*+[^{SPACE_MARK}]+|{SPACE_MARK}+")
CACHE_ENTRIES, LONGEST_CACHED_KEY = 2**19, 48
# Non-ASCII bytes are represented as lone surrogates, as in Python's "surrogateescape". Another
# surrogate is a placeholder for control ids, which decode to nothing but terminate a byte sequence.
ESCAPED_BYTES = re.compile("[\udc80-\udcff]+")
CONTROL_MARK = "\ud800"


class _BoundedCache(dict):
    """Memoize a function for short keys. The cache is cleared when full to bound memory usage."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Sized) -> object:
        value = self._compute(key)
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        if len(key) <= LONGEST_CACHED_KEY:
            self[key] = value
        return value


class Encoder:
    """Encode UTF-8 text as token ids, with byte fallback for out-of-vocabulary characters."""

    def __init__(self, model: PieceModel):
        indexed_pieces = list(enumerate(model.pieces))
        self._ids = {
            piece.text: id_ for id_, piece in indexed_pieces if piece.kind == NORMAL
        }
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._byte_ids = {
            _parse_byte_piece(piece.text): id_
            for id_, piece in indexed_pieces
            if piece.kind == BYTE
        }
        self._lead = SPACE_MARK * model.adds_leading_space

        # A single character is always a token, so the automaton only needs multi-character pieces.
        self._shorter = {
            text: self._longest_prefix(text) for text in self._ids if len(text) > 1
        }
        self._automaton = ahocorasick.Automaton()
        for text in self._shorter:
            self._automaton.add_word(text, (len(text) - 1, text))
        self._automaton.make_automaton()

        # If no piece crosses a word boundary, words can be encoded and cached independently.
        self._splits_words = all(map(MARKED_WORD.fullmatch, self._ids))
        get_packed_ids = _BoundedCache(self._packed_ids).__getitem__
        self._words = _BoundedCache(
            lambda word: b"".join(map(get_packed_ids, self._divide(word)))
        )
        self._compatible = _BoundedCache(self._survives_merging)

    def __call__(self, text: bytes) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        normalized = self._lead + _decode_utf8(text).replace(" ", SPACE_MARK)
        words = MARKED_WORD.findall(normalized) if self._splits_words else [normalized]
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32)

    def _packed_ids(self, token: str) -> bytes:
        ids = (
            [self._ids[token]]
            if token in self._ids
            else map(self._byte_ids.get, token.encode())
        )
        return np.fromiter(ids, np.int32).tobytes()

    def _divide(self, word: str) -> list[str]:
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match = list(word)
        length = len(word)
        compatible = self._compatible
        for end_index, (end_offset, piece) in self._automaton.iter(word):
            longest_match[end_index - end_offset] = piece

        failed_bitmap = bytearray(length // 8 + 1)
        tokens, pos, token = [""], 0, longest_match[0]
        while True:
            end = pos + len(token)
            if compatible[tokens[-1], token] and not failed_bitmap[end >> 3] & 1 << (
                end & 7
            ):
                tokens.append(token)
                if end == length:
                    return tokens[1:]
                pos, token = end, longest_match[end]
            elif len(token) > 1:
                token = self._shorter[token]
            else:
                failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= len(token)

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._ids), piece[0])

    def _survives_merging(self, tokens: tuple[str, str]) -> bool:
        """Check whether running BPE on the concatenated pair returns the same tokens.

        Merges apply by highest score, then leftmost. The first token is empty at a word's start.
        """
        parts = list("".join(tokens))
        scores = self._scores
        while True:
            pairs = enumerate(map("".join, itertools.pairwise(parts)))
            merges = [
                (-scores[pair], pos, pair) for pos, pair in pairs if pair in scores
            ]
            if not merges:
                return parts == [token for token in tokens if token]
            _, pos, pair = min(merges)
            parts[pos : pos + 2] = [pair]


class Decoder:
    """Decode token ids to text. Null and out-of-vocabulary ids decode as the unknown token."""

    def __init__(self, model: PieceModel):
        decoders_by_kind = {
            NORMAL: lambda text: text.replace(SPACE_MARK, " "),
            BYTE: lambda text: bytes([_parse_byte_piece(text)]).decode(
                errors="surrogateescape"
            ),
            CONTROL: lambda _: CONTROL_MARK,
            UNKNOWN: lambda _: model.unknown_surface,
        }
        indexed_pieces = list(enumerate(model.pieces))
        self._unknown = model.unknown_surface
        self._surfaces = {
            id_: decoders_by_kind[piece.kind](piece.text)
            for id_, piece in indexed_pieces
        }
        self._openers = {
            id_
            for id_, piece in indexed_pieces
            if model.adds_leading_space
            and piece.kind == NORMAL
            and piece.text[0] == SPACE_MARK
        }

    def __call__(self, ids: Sequence[int | None] | None) -> str:
        ids, get_surface = ids or (), self._surfaces.get
        text = "".join(map(get_surface, ids, itertools.repeat(self._unknown)))
        text = ESCAPED_BYTES.sub(_decode_escaped, text).replace(CONTROL_MARK, "")
        first_id = next((id_ for id_ in ids if get_surface(id_) != CONTROL_MARK), None)
        return text[1:] if first_id in self._openers else text


class Tokenizer:
    """Column functions that match the output of the sentencepiece library.

    ``model_path`` is any path that Spark can read; the default is ``piece_bpe_32k.model`` in the
    local directory ``TOKENIZER_DIR``. Rows are processed independently and in full, with no
    shuffle, so duplicate rows get the same result and empty input returns no rows. A null text or
    id array is treated as empty, and empty text produces no ids. Ties between merges go to the
    leftmost. No BOS or EOS tokens are added.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        if model_path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        if model_path is None:
            model_path = (
                f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
            )
        model_bytes = read_small_file(spark, model_path, MAX_MODEL_BYTES)
        self.vocabulary_size = len(parse_model(model_bytes).pieces)
        self._shared = spark.sparkContext.broadcast({"content": model_bytes})

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids."""
        return self._apply(
            lambda encode, _, data: encode(data), "array<int>", to_utf8_bytes(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text."""
        return self._apply(lambda _, decode, values: decode(values), "string", ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, using one UDF call."""

        def encode_and_decode(encode: Encoder, decode: Decoder, data: bytes) -> tuple:
            ids = encode(data)
            return ids, decode(ids.tolist())

        return self._apply(
            encode_and_decode, "ids array<int>, decoded string", to_utf8_bytes(text)
        )

    def _apply(self, func: Callable, return_type: str, column: Column) -> Column:
        model_broadcast = self._shared

        def process_row(value: object) -> object:
            # Workers reuse broadcast values across tasks, so the lookup tables and caches persist.
            state = model_broadcast.value
            if "coders" not in state:
                model = parse_model(state["content"])
                state["coders"] = Encoder(model), Decoder(model)
            return func(*state["coders"], value)

        return apply_row_udf(process_row, return_type, column)


def _parse_byte_piece(piece: str) -> int:
    """Return the byte value of a piece like ``<0x0A>``."""
    return int(piece[1:-1], 16)


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return ESCAPED_BYTES.sub(lambda run: "�" * len(run[0]), escaped)


def _decode_escaped(run: re.Match) -> str:
    return _decode_utf8(run[0].encode(errors="surrogateescape"))
