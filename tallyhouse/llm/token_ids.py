"""Encode texts with the tokenizers library, caching the ids of each distinct word per worker."""

import json
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.words import split_at_offsets, counts_to_offsets, get_string_buffers

ID_TYPE = np.dtype("<u4")
ENCODE_BYTES = 4 * 2**20
CACHE_BYTES = 64 * 2**20
WORDS_PER_SEQUENCE = 64
SEQUENCES_PER_CALL = 256
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    In byte-level BPE, no token spans a visible character and the whitespace after it. Texts are
    therefore split at those boundaries, and the ids of the resulting words are cached. Other
    tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache_bytes = cache_bytes
        self._words = _StringBuffer()
        self._ids = _StringBuffer()
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``end_id`` after each text, and the offsets of the texts."""
        ids, offsets = (
            self._from_words(texts) if self._by_word else self._from_texts(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _from_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = [np.array(encode(text).ids, ID_TYPE) for text in texts.to_pylist()]
        return np.concatenate(ids), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = get_string_buffers(texts)
        boundaries = _find_word_boundaries(np.frombuffer(data, np.uint8), byte_offsets)
        words = split_at_offsets(data, boundaries).dictionary_encode()
        ids, word_offsets = get_string_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        text_offsets = (
            word_offsets[np.searchsorted(boundaries, byte_offsets)] // ID_TYPE.itemsize
        )
        return np.frombuffer(ids, ID_TYPE), text_offsets

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the serialised token ids of distinct words, encoding and caching any misses."""
        while self._words.view().nbytes + self._ids.view().nbytes > self._cache_bytes:
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words.keep(most_used)
            self._ids.keep(most_used)
            self._uses = self._uses[most_used] // 2
        input_indices = (
            pc.index_in(self._words.view(), value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(words), -1)
        slots[input_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._uses) + np.arange(len(misses))
        new_words = words.take(misses)
        self._ids.extend(self._ask_library(new_words))
        self._words.extend(new_words)
        self._uses = np.append(self._uses, np.zeros(len(misses), np.int32))
        self._uses[slots] += 1
        return self._ids.view().take(slots)

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the ids per word using token byte lengths."""
        sequences = batched(words.cast(pa.string()).to_numpy(False), WORDS_PER_SEQUENCE)
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for batch in batched(sequences, SEQUENCES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), get_string_buffers(words)[1]
        )
        return serialise_ids(ids, offsets)


class _StringBuffer:
    """A growable buffer of byte strings that avoids copying an Arrow array on every append."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(np.zeros(1, np.int32))

    def view(self) -> pa.Array:
        """Return a zero-copy Arrow view, which must be released before appending strings."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._offsets) // 4 - 1, buffers)

    def extend(self, strings: pa.Array) -> None:
        data, offsets = get_string_buffers(strings)
        self._offsets += (offsets[1:] + len(self._data)).astype(np.int32).data
        self._data += data

    def keep(self, indices: np.ndarray) -> None:
        retained = self.view().take(indices)
        del self._data[:], self._offsets[4:]
        self.extend(retained)


def serialise_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise the ids between consecutive offsets as little-endian unsigned 32-bit integers."""
    return split_at_offsets(ids.astype(ID_TYPE, copy=False), offsets * ID_TYPE.itemsize)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines after a visible character."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[spaces - 1]
    may_follow_space = (prev_byte <= ord(" ")) | (prev_byte >= 0x80) & np.isin(
        data[spaces - 2], UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_space]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("end_of_word_suffix") or model.get("continuing_subword_prefix")
        )
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
