"""Vectorised word tokenisation and hashing, without allocating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# SplitMix64 multipliers. All are odd, and therefore invertible modulo 2**64.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB
LANE_BYTES = 8
LANES_PER_WORD = 4
LOW_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(LANE_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_string_buffers(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string array, which must have no nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        memoryview(data or b"").cast("B")[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: memoryview | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets as a binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` starts at byte ``origins[t]`` and contains
    the words from ``first[t]`` up to, but excluding, ``first[t + 1]``.
    """

    data: bytes
    origins: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts on runs of ``separators``, which must include space. Nulls yield no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        buffer, text_offsets = get_string_buffers(padded)
        data = b"".join([buffer, b" " * LANE_BYTES])
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        return cls(data, text_offsets, np.flatnonzero(np.diff(in_word, prepend=False)))

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @cached_property
    def first(self) -> np.ndarray:
        return np.searchsorted(self.edges, self.origins) // 2

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_gaps = split_at_offsets(
            memoryview(self.data), np.append(self.edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(self.edges), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lanes = np.ndarray(
            (len(self.data) - LANE_BYTES + 1,), "<u8", self.data, strides=(1,)
        )
        starts = self.starts
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN
        pending = np.arange(len(starts))
        for pos in range(0, LANES_PER_WORD * LANE_BYTES, LANE_BYTES):
            remaining = lengths[pending] - pos
            lane = (
                lanes[starts[pending] + pos]
                & LOW_BYTE_MASKS[np.minimum(remaining, LANE_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining > LANE_BYTES]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : self.ends[index]]
            )
        return hashes

    def window_hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit rolling hash of ``length`` words at each start, in O(1) per window."""
        hashes = self.hashes()
        powers, inverse_powers = (
            np.cumprod(np.full(len(hashes), pow(GOLDEN, exponent, 2**64), np.uint64))
            for exponent in (1, -1)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        return mix64(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def leading(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position of the first ``counts[t]`` words in each text."""
        text_ids = np.repeat(np.arange(len(counts)), counts)
        return text_ids, np.arange(len(text_ids)) - counts_to_offsets(counts)[text_ids]
