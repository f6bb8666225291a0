"""A Bloom filter over word windows (n-grams), used to prefilter texts to candidate passages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import Words

# Maximum number of 64-bit slots. Past this cap, more windows only raise the false positive rate.
MAX_SLOTS = 2**23
# Bit offsets into a window's hash. The six bits at each offset select a bit to set in its slot.
BIT_PLACES = (40, 46, 52)


@dataclass(frozen=True)
class Passages:
    """Word spans, each with a text index, word offset in that text, bytes and window hashes."""

    text: np.ndarray
    start: np.ndarray
    content: list[bytes]
    hashes: pa.Array


@dataclass(frozen=True)
class WindowFilter:
    """Bloom filter for windows of the given ``sizes``: no false negatives, few false positives."""

    slots: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, windows: DataFrame, max_slots: int = MAX_SLOTS) -> "WindowFilter":
        """Build a filter from rows of ``hash`` (``Words.window_hashes``) and ``size`` in words."""
        count, sizes = windows.agg(F.count("*"), F.collect_set("size")).first()
        slots = np.zeros(min(2 ** count.bit_length(), max_slots), np.int64)
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int((hash >> {pos}) & 63))" for pos in BIT_PLACES
            )
        )
        slot_masks = windows.groupBy(F.col("hash").bitwiseAND(len(slots) - 1)).agg(
            F.bit_or(mask)
        )
        indices, values = slot_masks.toArrow().columns
        slots[indices.to_numpy()] = values.to_numpy()
        return cls(slots, sizes)

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce([1 << (hashes >> pos & 63) for pos in BIT_PLACES])
        return self.slots[hashes & len(self.slots) - 1] & masks == masks

    def passages(self, words: Words, touching: bool) -> Passages:
        """Merge overlapping windows that pass the filter, and adjacent ones too if ``touching``."""
        matches = [np.empty((4, 0), np.int64)]
        for size in self.sizes:
            text_ids, positions = words.leading(np.maximum(words.counts - size + 1, 0))
            start = words.first[text_ids] + positions
            hashes = words.window_hashes(start, size).view(np.int64)
            hit = self.accepts(hashes)
            matches.append(
                np.stack([text_ids[hit], start[hit], start[hit] + size, hashes[hit]])
            )
        matches = np.hstack(matches)
        text_ids, start, stop, hashes = matches.take(np.argsort(matches[1]), axis=1)

        is_passage_start = np.ones(len(text_ids), bool)
        merge_limit = np.maximum.accumulate(stop) + touching
        is_passage_start[1:] = (start[1:] >= merge_limit[:-1]) | (np.diff(text_ids) > 0)
        offsets = np.flatnonzero(is_passage_start)
        text_ids = text_ids[offsets]
        start = start[offsets]
        stop = np.maximum.reduceat(stop, offsets)
        byte_ranges = zip(
            words.starts[start].tolist(), words.ends[stop - 1].tolist(), strict=True
        )
        return Passages(
            text_ids,
            start - words.first[text_ids],
            [words.data[begin:end] for begin, end in byte_ranges],
            pa.ListArray.from_arrays(
                np.append(offsets, len(hashes)).astype(np.int32), hashes
            ),
        )
