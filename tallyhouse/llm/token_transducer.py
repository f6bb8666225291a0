"""A deterministic transducer that counts tokens for a BPE tokenizer with an end-of-word suffix.

A state holds the pre-tokenizer's mode for the current piece (a word, a digit, a run of punctuation
or a contraction) and the pending bytes whose tokens could still change with later input. A
transition consumes one character and emits the number of tokens finalised. The full transition
table is too large to enumerate, so each transition is compiled lazily on first use.
"""

import json
import re
from enum import Enum, auto
from functools import lru_cache
from itertools import pairwise
from math import inf
from os.path import commonprefix
from typing import NamedTuple

from tokenizers import Tokenizer

# The pre-tokenizer pattern that the modes below implement.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = frozenset({b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"})
UNFINISHED_CONTRACTIONS = frozenset(contraction[:-1] for contraction in CONTRACTIONS)
BETWEEN_PIECES, IN_WORD, IN_PUNCTUATION, IN_CONTRACTION = range(4)

# Normalised text is lowercase, so an uppercase letter is a safe placeholder for special tokens.
SPECIAL_TOKEN = "S"
# Below the combining marks (U+0300), NFC is a no-op and all libraries agree on case mapping.
NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")

TRANSITION_CACHE_SIZE = 2**19
WORD_CACHE_SIZE = 2**18
MAX_CACHED_WORD_LENGTH = 64


class CharClass(Enum):
    """The character classes that the pre-tokenizer distinguishes."""

    LETTER = auto()
    DIGIT = auto()
    PUNCTUATION = auto()
    SPACE = auto()
    SPECIAL = auto()


# A state is one byte for the mode, followed by the pending bytes.
type State = bytes
START: State = bytes([BETWEEN_PIECES])


class StateMap(NamedTuple):
    """The effect of a text chunk on every possible entry state of the transducer.

    All states converge at the first guaranteed piece boundary. ``head`` is the text before that
    boundary, and the only part that depends on the entry state. ``tokens`` is the number of
    tokens emitted after it, and ``exit`` is the final state. If the chunk has no such boundary,
    ``head`` is the whole chunk and ``exit`` is None.
    """

    head: str = ""
    tokens: int = 0
    exit: State | None = None


# State map for the start or end of a text, which closes any open piece.
BOUNDARY = StateMap(exit=START)


class CountingTransducer:
    """A token-counting transducer built from a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _require_supported(config)
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        model = config["model"]
        self._word_end = model["end_of_word_suffix"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        tokens = [token.removesuffix(self._word_end) for token in model["vocab"]]
        self._token_starts = {
            token[:end] for token in tokens for end in range(len(token) + 1)
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._kind = lru_cache(None)(self._probe_kind)
        self._cuts = lru_cache(WORD_CACHE_SIZE)(self._merge)
        self._step = lru_cache(TRANSITION_CACHE_SIZE)(self._compile)
        self._word_tokens = _TokenCountCache(self)

    def normalise(self, text: str) -> str:
        """Normalise ``text`` for the transducer, replacing special tokens with a placeholder."""
        return SPECIAL_TOKEN.join(
            (
                self._normalizer.normalize_str(part)
                if NON_LATIN_PATTERN.search(part)
                else part.lower()
            )
            for part in self._special.split(text)
        )

    def run(self, state: State, text: str) -> tuple[State, int]:
        """Consume ``text`` and return the final state and the number of tokens emitted."""
        step, total = self._step, 0
        for character in text:
            state, emitted = step(state, character)
            total += emitted
        return state, total

    def state_map(self, chunk: str) -> StateMap:
        """Compute the state map of a chunk of normalised text, which may be split anywhere."""
        kind_pairs = enumerate(pairwise(map(self._kind, chunk)), start=1)
        first_boundary = next(
            (pos for pos, pair in kind_pairs if _always_splits(*pair)), None
        )
        if first_boundary is None:
            return StateMap(chunk)
        *words, tail = chunk[first_boundary:].replace("\n", " ").split(" ")
        state, emitted = self.run(START, tail)
        emitted += sum(map(self._word_tokens.__getitem__, words))
        return StateMap(chunk[:first_boundary], emitted, state)

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two adjacent chunks. This operation is associative."""
        if first.exit is None:
            return second._replace(head=first.head + second.head)
        if second.exit is None:
            state, emitted = self.run(first.exit, second.head)
            return StateMap(first.head, first.tokens + emitted, state)
        _, emitted = self.run(first.exit, second.head + " ")
        return StateMap(first.head, first.tokens + emitted + second.tokens, second.exit)

    def _compile(self, state: State, character: str) -> tuple[State, int]:
        """Compute one transition, returning the next state and the number of tokens emitted."""
        mode = state[0]
        pending = state[1:]
        kind = self._kind(character)
        char_bytes = character.encode()
        if mode == IN_CONTRACTION:
            if pending + char_bytes in CONTRACTIONS:
                return START, self._close(pending + char_bytes)
            if pending + char_bytes in UNFINISHED_CONTRACTIONS:
                return state + char_bytes, 0
            if pending == b"'":
                return self._step(bytes([IN_PUNCTUATION]) + pending, character)
            # Not a contraction: treat the apostrophe as its own piece, followed by a new word.
            state, emitted = self._step(bytes([IN_WORD]) + pending[1:], character)
            return state, self._close(b"'") + emitted
        if mode == BETWEEN_PIECES and character == "'":
            return bytes([IN_CONTRACTION]) + char_bytes, 0
        next_mode = {
            CharClass.LETTER: IN_WORD,
            CharClass.PUNCTUATION: IN_PUNCTUATION,
        }.get(kind)
        if mode not in (next_mode, BETWEEN_PIECES):
            state, emitted = self._step(START, character)
            return state, self._close(pending) + emitted
        if next_mode is None:
            return START, (
                self._close(char_bytes)
                if kind is CharClass.DIGIT
                else int(kind is CharClass.SPECIAL)
            )
        token_ends = self._settled_cuts(pending + char_bytes)
        return bytes([next_mode]) + (pending + char_bytes)[
            max(token_ends, default=0) :
        ], len(token_ends)

    def _settled_cuts(self, pending: bytes) -> tuple[int, ...]:
        """Return the end offsets of leading tokens in ``pending`` that later input cannot change.

        The token containing the last byte must start where the remaining bytes form a token
        prefix. No merge crosses that position, so the bytes before it are merged independently.
        The leading boundaries common to all such candidate positions are final.
        """
        encoded = _to_byte_level_string(pending)
        candidates = [
            pos for pos in range(len(pending)) if encoded[pos:] in self._token_starts
        ]
        return commonprefix([self._cuts(pending[:pos], False) for pos in candidates])

    def _close(self, pending: bytes) -> int:
        return len(self._cuts(pending, True))

    def _merge(self, piece: bytes, is_word_end: bool) -> tuple[int, ...]:
        """Apply BPE merges in rank order and return the end offset of each token."""
        tokens = list(_to_byte_level_string(piece))
        ends = list(range(1, len(piece) + 1))
        if is_word_end:
            tokens[-1] += self._word_end
        while True:
            ranks = [self._ranks.get(pair, inf) for pair in pairwise(tokens)]
            min_rank = min(ranks, default=inf)
            if min_rank == inf:
                return tuple(ends)
            pos = ranks.index(min_rank)
            tokens[pos] += tokens.pop(pos + 1)
            del ends[pos]

    def _probe_kind(self, character: str) -> CharClass:
        """Classify using the pre-tokenizer, whose Unicode tables may differ from Python's."""

        def count_pieces(text: str) -> int:
            return len(self._splitter.pre_tokenize_str(text))

        if character == SPECIAL_TOKEN:
            return CharClass.SPECIAL
        if count_pieces(character) == 0:
            return CharClass.SPACE
        if count_pieces("a" + character) == 1:
            return CharClass.LETTER
        return (
            CharClass.PUNCTUATION
            if count_pieces("!" + character) == 1
            else CharClass.DIGIT
        )


class _TokenCountCache(dict):
    """Caches token counts of space-delimited words, which always begin in the ``START`` state."""

    def __init__(self, transducer: CountingTransducer):
        self._transducer = transducer

    def __missing__(self, word: str) -> int:
        _, token_count = self._transducer.run(START, word + " ")
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = token_count
        return token_count


def _always_splits(left: CharClass, right: CharClass) -> bool:
    """Return whether a piece ends between two characters, regardless of the preceding text."""
    if left is CharClass.PUNCTUATION:
        return right not in (CharClass.PUNCTUATION, CharClass.LETTER)
    return not (left is right is CharClass.LETTER)


# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}


def _to_byte_level_string(piece: bytes) -> str:
    return piece.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _require_supported(config: dict) -> None:
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    is_supported = (
        [step["type"] for step in normalizers] == ["NFC", "Replace", "Lowercase"]
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": SPLIT_PATTERN}
        and config["model"].get("end_of_word_suffix")
    )
    if not is_supported:
        raise ValueError(
            "Only lower-casing, byte-level BPE with word ends can be compiled"
        )
