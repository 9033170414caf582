"""Batch text encoding with a `tokenizers` file, caching the token IDs of each distinct word."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import islice, product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from changewright.llm.workers import unflatten_bytes, flatten_to_bytes, to_python_list

MEMO_WORDS = 500_000
LONGEST_MEMO_WORD = 48
WORDS_PER_CALL = 4096

# Every three-part sequence of these is tested before per-word encoding is enabled for a tokenizer.
_PROBE_PARTS = ("the", "A", "7", " ", "\n", ".", ",", "'s", "é")
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text `offsets` into the UTF-8 `data`, merged with the offsets where words end.

    A word ends where whitespace follows a non-whitespace character, or a comma or period follows a
    letter. Tokenizers that split by character class start a new token at these boundaries, so the
    span between two of them encodes identically in every text.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    is_whitespace = (current == 32) | (current - np.uint8(9) < 5)
    follows_letter = (previous | np.uint8(32)) - np.uint8(97) < 26
    is_boundary[1:-1] = (is_whitespace & (previous > 32)) | (
        follows_letter & ((current == 44) | (current == 46))
    )
    ambiguous_offsets = np.flatnonzero(is_boundary[1:-1] & (previous > 127)) + 1
    is_boundary[
        ambiguous_offsets[np.isin(data[ambiguous_offsets - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Produces the IDs of `Tokenizer.encode(text, add_special_tokens=False)`, using a word cache.

    Truncation and padding are disabled. Falls back to encoding whole texts if the tokenizer does
    not split at word boundaries.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "H" if self.tokenizer.get_vocab_size() <= 2**16 else "I"
        )
        self._memo: dict[bytes, bytes] = {}
        self._spelling = self._learn_spelling()
        probe_text = "".join(map("".join, product(_PROBE_PARTS, repeat=3)))
        self.splits_at_words = True
        per_word_ids, _ = self.encode(pa.array([probe_text]))
        self.splits_at_words = per_word_ids.tobytes() == self._ask([probe_text])[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of `texts` and the offsets delimiting each text."""
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = (
            find_word_boundaries(data, text_offsets)
            if self.splits_at_words
            else np.unique(text_offsets)
        )
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        encoded_dictionary = pa.array(
            self._look_up(to_python_list(words.dictionary)), pa.large_binary()
        )
        packed_ids, packed_offsets = flatten_to_bytes(
            encoded_dictionary.take(words.indices)
        )
        id_offsets = (
            packed_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.id_type.itemsize
        )
        return packed_ids.view(self.id_type), id_offsets

    def encode_each(self, texts: list[bytes]) -> list[np.ndarray]:
        ids, offsets = self.encode(pa.array(texts, pa.large_binary()))
        return [
            ids[start:end] for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._memo) > MEMO_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._memo = dict(islice(self._memo.items(), MEMO_WORDS * 3 // 4))
        encoded_words = list(map(self._memo.get, words))
        miss_indices = [index for index, ids in enumerate(encoded_words) if ids is None]
        for start in range(0, len(miss_indices), WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + WORDS_PER_CALL]
            for index, ids in zip(
                batch_indices,
                self._encode_new([words[index] for index in batch_indices]),
            ):
                encoded_words[index] = ids
                if len(words[index]) <= LONGEST_MEMO_WORD:
                    self._memo[words[index]] = ids
        return encoded_words

    def _encode_new(self, words: list[bytes]) -> list[bytes]:
        """Encode uncached words. Plain words go directly to the model, which is 4x as fast."""
        texts = [word.decode(errors="replace") for word in words]
        if not (self.splits_at_words and self._spelling):
            return self._ask(texts)
        plain_matches = list(map(_PLAIN_WORD.fullmatch, texts))
        fallback_ids = iter(
            self._ask([text for text, match in zip(texts, plain_matches) if not match])
        )
        tokenize = self.tokenizer.model.tokenize
        typecode = self.id_type.char
        return [
            (
                array(
                    typecode,
                    [token.id for token in tokenize(text.translate(self._spelling))],
                ).tobytes()
                if match
                else next(fallback_ids)
            )
            for text, match in zip(texts, plain_matches)
        ]

    def _ask(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            array(self.id_type.char, encoding.ids).tobytes() for encoding in encodings
        ]

    def _learn_spelling(self) -> dict[int, str]:
        """Build a translation table from a plain word's letters and leading space to model input."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        if pre_tokenizer is None or any(
            _PLAIN_WORD.fullmatch(content) for content in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
        char_map[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(
            char_map[ord("a")]
        )
        return (
            char_map
            if pre_tokenize(f" {_LETTERS}") == [f" {_LETTERS}".translate(char_map)]
            else {}
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """Return this worker process's encoder, so its word cache is reused across tasks."""
    return WordEncoder(definition)
