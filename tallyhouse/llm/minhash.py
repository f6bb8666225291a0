"""Word n-gram sets, MinHash LSH banding and exact Jaccard similarity."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import Words, mix64, counts_to_offsets

# Number of n-grams processed per chunk when computing intersection sizes.
INCIDENCE_CHUNK_SIZE = 4096
EMPTY_TEXT_NGRAMS = np.zeros(1, np.uint64)


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are a candidate pair if all ``rows`` MinHashes match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at similarity ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of band hashes per set. Each band is hashed independently."""
        values = (np.concatenate(sets) >> 32).astype(np.uint32)
        starts = counts_to_offsets([len(ngrams) for ngrams in sets])[:-1]
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        permuted = np.empty_like(values)
        hashes = np.zeros((self.bands, len(sets)), np.uint64)
        for hash_idx, seed in enumerate(seeds):
            # The values are already hashed, so an odd multiplier is enough to permute them.
            np.multiply(values, np.uint32(seed >> 32 | 1), out=permuted)
            band = hash_idx // self.rows
            hashes[band] = mix64(
                hashes[band] + seed + np.minimum.reduceat(permuted, starts)
            )
        return hashes.T.view(np.int64)


def ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``ngram_size`` words, including an empty text, yields a single n-gram.
    """
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, ngram_size)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    text_idx, start = words.leading(counts)
    hashes = words.window_hashes(words.first[text_idx] + start, lengths[text_idx])
    per_text = np.split(hashes, counts_to_offsets(counts)[1:-1])
    return [
        _deduplicate_sorted(ngrams) if len(ngrams) else EMPTY_TEXT_NGRAMS
        for ngrams in per_text
    ]


def majority_ngrams(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the n-grams that occur in more than half of the sets."""
    ngrams, counts = np.unique(np.concatenate(sets), return_counts=True)
    return ngrams[2 * counts > len(sets)]


def pairwise_jaccard(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the Jaccard similarity matrix between the sets in ``left`` and ``right``."""
    intersection = overlaps(left, right)
    return intersection / (
        np.add.outer(list(map(len, left)), list(map(len, right))) - intersection
    )


def overlaps(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes of ``left`` and ``right`` by matrix multiplication."""
    unions = (_deduplicate_sorted(np.concatenate(sets)) for sets in (left, right))
    common = np.intersect1d(*unions, assume_unique=True)
    intersection_sizes = np.zeros((len(left), len(right)))
    for lhs, rhs in zip(
        _iter_incidence_matrices(left, common),
        _iter_incidence_matrices(right, common),
        strict=True,
    ):
        intersection_sizes += lhs @ rhs.T
    return intersection_sizes


def _iter_incidence_matrices(
    sets: Sequence[np.ndarray], common: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a set-by-value incidence matrix for each chunk of ``common``."""
    col_idx = (
        pc.index_in(np.concatenate(sets), value_set=pa.array(common))
        .fill_null(-1)
        .to_numpy()
    )
    row_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    chunk_ids = col_idx // INCIDENCE_CHUNK_SIZE
    for chunk_id in range(math.ceil(len(common) / INCIDENCE_CHUNK_SIZE)):
        in_chunk = np.flatnonzero(chunk_ids == chunk_id)
        matrix = np.zeros(
            (
                len(sets),
                min(
                    INCIDENCE_CHUNK_SIZE, len(common) - chunk_id * INCIDENCE_CHUNK_SIZE
                ),
            ),
            np.float32,
        )
        matrix[row_idx[in_chunk], col_idx[in_chunk] % INCIDENCE_CHUNK_SIZE] = 1
        yield matrix


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
