"""Helpers for merging half-open word spans ``[start, stop)`` and removing them from text."""

from collections.abc import Iterable

from tallyhouse.llm.words import Words

SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"

type Span = tuple[int, int]


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans, and return them in ascending order."""
    result = []
    for start, stop in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(stop, result[-1][1]))
        else:
            result.append((start, stop))
    return result


def covered(spans: Iterable[Span]) -> int:
    """Count the words covered by ``spans``, which must already be merged."""
    return sum(stop - start for start, stop in spans)


def as_spans(structs: list[dict] | None) -> list[Span]:
    """Convert a ``SPANS_SCHEMA`` value to a list of spans, treating null as empty."""
    return [(span["start"], span["stop"]) for span in structs or ()]


def remove_spans(words: Words, text_index: int, spans: Iterable[Span]) -> bytes:
    """Remove already merged ``spans``, and their trailing separators, from one text."""
    cursor = words.origins[text_index]
    end = words.origins[text_index + 1] - 1
    word_starts = words.starts[words.first[text_index] : words.first[text_index + 1]]
    parts = []
    for start, stop in spans:
        parts.append(words.data[cursor : word_starts[start]])
        cursor = word_starts[stop] if stop < len(word_starts) else end
    return b"".join([*parts, words.data[cursor:end]])
