"""The blended-spectrum presence kernel between texts and a fixed set of landmark texts.

The similarity of two texts is the number of distinct character n-grams they share, over all
lengths up to a maximum, divided by the geometric mean of their distinct n-gram counts (Ionescu,
Popescu and Cahill, "String kernels for native language identification", 2016). N-gram frequency
is ignored, so repeated boilerplate cannot dominate the score.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from reelwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The odd integer closest to 2^64 divided by the golden ratio, a common rolling hash multiplier.
CODE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# These three limits bound memory usage. Longer texts and larger matrices are processed in chunks.
CHARS_PER_STEP = 1 << 18
CELLS_PER_BATCH = 1 << 24
GRAMS_PER_PRODUCT = 1 << 11


def hash_ngrams(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit n-gram hashes of the lowercased, space-padded text."""
    padded = f" {text.lower()} "
    hashes = np.empty(0, np.uint64)
    for start in range(0, len(padded), CHARS_PER_STEP):
        chunk = padded[start : start + CHARS_PER_STEP + max_ngram_length - 1]
        chars = np.frombuffer(chunk.encode("utf-32-le"), np.uint32) + np.uint64(1)
        hashes_by_length = [chars]
        for length in range(1, max_ngram_length):
            hashes_by_length.append(
                hashes_by_length[-1][:-1] * CODE_FACTOR + chars[length:]
            )
        hashes = np.concatenate([hashes, *hashes_by_length])
        hashes.sort()
        hashes = hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
    return hashes


class LandmarkKernel:
    """String kernel backed by a bitmap index from each n-gram to the landmarks that contain it."""

    def __init__(self, landmarks: Sequence[str], max_ngram_length: int):
        landmark_hashes = [hash_ngrams(text, max_ngram_length) for text in landmarks]
        self._longest_gram = max_ngram_length
        self._sizes = np.array([len(hashes) for hashes in landmark_hashes])
        self._vocabulary = np.unique(np.concatenate(landmark_hashes))
        self._bits = np.zeros(
            (len(self._vocabulary), -(-len(landmark_hashes) // 8)), np.uint8
        )
        for i, hashes in enumerate(landmark_hashes):
            self._bits[self._vocabulary.searchsorted(hashes), i // 8] |= 128 >> i % 8

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return the texts-by-landmarks kernel matrix, in [0, 1]. Texts are not truncated."""
        kernel_matrix = np.empty((len(texts), len(self._sizes)))
        batch_size = max(CELLS_PER_BATCH // len(self._vocabulary), 1)
        for start in range(0, len(texts), batch_size):
            kernel_matrix[start : start + batch_size] = self._batch(
                texts[start : start + batch_size]
            )
        return kernel_matrix

    def _batch(self, texts: Sequence[str]) -> np.ndarray:
        text_presence = np.zeros((len(texts), len(self._vocabulary)), bool)
        ngram_counts = []
        for row, text in zip(text_presence, texts):
            hashes = hash_ngrams(text, self._longest_gram)
            vocab_indices = self._vocabulary[:-1].searchsorted(hashes)
            row[vocab_indices[self._vocabulary[vocab_indices] == hashes]] = True
            ngram_counts.append(len(hashes))

        active_indices = np.flatnonzero(text_presence.any(axis=0))
        shared_counts = np.zeros((len(texts), len(self._sizes)))
        for start in range(0, len(active_indices), GRAMS_PER_PRODUCT):
            chunk_indices = active_indices[start : start + GRAMS_PER_PRODUCT]
            landmark_presence = np.unpackbits(
                self._bits[chunk_indices], axis=1, count=len(self._sizes)
            )
            shared_counts += text_presence.take(chunk_indices, 1).astype(
                np.float32
            ) @ landmark_presence.astype(np.float32)
        return shared_counts / np.sqrt(np.outer(ngram_counts, self._sizes))
