"""Load tokenizer files and pre-tokenize texts so that each distinct word is encoded only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from vouchmark.llm.arrays import (
    DictEncodedTexts,
    make_byte_mask,
    iter_chunk_slices,
    cut,
    flatten_list_array,
    hash_strings,
    to_list_array,
    to_utf8_buffers,
)

# Vocabulary files used by the jobs.
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

_LOWER_CASE = range(0x61, 0x7B)
_DIGITS = range(0x30, 0x3A)
_PRINTED = range(0x21, 0x7F)
# In UTF-8, non-ASCII whitespace starts with one of these bytes or with 0xC2.
_MULTIBYTE_SPACE_LEAD_BYTES = range(0xE1, 0xE4)
# Excludes the apostrophe and characters used in special tokens.
_PUNCTUATION = make_byte_mask(b" \n!#$%&*,.?").tobytes()
_MAX_REMEMBERED_BYTES = 2**26
_LIBRARY_BYTES, _WORDS_PER_TEXT = 2**14, 32
# Covers every type of boundary at which texts are split.
_PROBE_TEXT = "One two,  three.\nFour!! 56 é\n\nseven's "


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return Path(folder, name).read_text(encoding="utf-8")


class WordTokenizer:
    """Encodes each distinct word once with the tokenizers library and caches the results across calls.

    Raises ``ValueError`` if the tokenizer's tokens cross word boundaries.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary = self._tokenizer.get_vocab_size()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        word_end_ids = [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
        self._ends_word = np.isin(np.arange(self.vocabulary), word_end_ids)
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._model_alone.pre_tokenizer = WhitespaceSplit()
        probe = pa.array([_PROBE_TEXT])
        for translation_table in (self._letter_spellings(), {}):
            self._spellings = translation_table
            self._memory = _TokenCache()
            if self.encode(probe)[0].tolist() == self._ask_library(probe)[0].as_py():
                return
        raise ValueError("The tokenizer must encode word by word.")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._memory.size > _MAX_REMEMBERED_BYTES:
            self._memory = _TokenCache()
        pieces = split_at_word_boundaries(texts)
        cache_indices = self._memory.find(pieces.distinct)
        for pattern, encode_fn in self._ways_to_ask():
            misses = np.flatnonzero(cache_indices < 0)
            misses = misses[
                pc.match_substring_regex(
                    pieces.distinct.take(misses), pattern
                ).to_numpy(False)
            ]
            if len(new_pieces := pieces.distinct.take(misses)):
                encoded = [
                    encode_fn(new_pieces[chunk])
                    for chunk in iter_chunk_slices(
                        pc.binary_length(new_pieces), _LIBRARY_BYTES
                    )
                ]
                cache_indices[misses] = self._memory.add(new_pieces, encoded)
        return pieces.expand(*flatten_list_array(self._memory.ids.take(cache_indices)))

    def _ways_to_ask(self) -> Iterator[tuple[str, Callable[[pa.Array], pa.Array]]]:
        """Yield the encoding strategies, fastest first, each with a regex matching the pieces it can handle."""
        if self._spellings:
            yield f"^ ?[{''.join(map(chr, self._spellings))}]+$", partial(
                self._ask_together, spelled=True
            )
        if self._ends_word.any():
            yield r"^ ?\pL+$", partial(self._ask_together, spelled=False)
        yield "", self._ask_library

    def _letter_spellings(self) -> dict[int, str]:
        """Map each Latin letter to its model input, so words of these letters can skip the normalizer and pre-tokenizer."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content.strip()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if (
            normalizer is None
            or pre_tokenizer is None
            or not self._ends_word.any()
            or any(map(str.isalpha, added_tokens))
        ):
            return {}
        letters = filter(str.isalpha, map(chr, range(256)))
        pre_tokenized = {
            letter: pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            for letter in letters
        }
        return {
            ord(letter): parts[0][0][1:-1]
            for letter, parts in pre_tokenized.items()
            if len(parts) == 1
        }

    def _ask_together(self, words: pa.Array, spelled: bool) -> pa.Array:
        """Encode words in space-joined batches. Much faster than one text per word, but requires end-of-word markers."""
        batches = to_list_array(
            pc.ascii_ltrim(words, " "),
            np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words)),
        )
        texts, tokenizer = (
            pc.binary_join(batches, pa.scalar(" ", words.type)).to_pylist(),
            self._tokenizer,
        )
        if spelled:
            texts, tokenizer = [
                text.translate(self._spellings) for text in texts
            ], self._model_alone
        ids, _ = flatten_list_array(_encode(tokenizer, texts))
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return (
            to_list_array(ids, offsets)
            if len(offsets) == len(words) + 1
            else self._ask_library(words)
        )

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        return _encode(self._tokenizer, texts.to_pylist())


class _TokenCache:
    """Cache of text pieces and their token ``ids``. Lookups binary-search sorted hashes to avoid a full scan."""

    def __init__(self) -> None:
        self._pieces = pa.array([""], pa.large_string())
        self.ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    @property
    def size(self) -> int:
        return self._pieces.nbytes + self.ids.nbytes

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, or -1 on a cache miss."""
        hashes, inverse = np.unique(hash_strings(pieces), return_inverse=True)
        indices = self._places[np.searchsorted(self._hashes, hashes)][inverse]
        return np.where(
            pc.equal(self._pieces.take(indices), pieces).to_numpy(False), indices, -1
        )

    def add(self, pieces: pa.Array, ids: list[pa.Array]) -> np.ndarray:
        """Insert the pieces with their token ids and return their cache indices."""
        hashes = hash_strings(pieces)
        indices = len(self._pieces) + np.arange(len(pieces))
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._places = np.insert(self._places, insert_positions, indices[order])
        self._pieces, self.ids = pa.concat_arrays(
            [self._pieces, pieces]
        ), pa.concat_arrays([self.ids, *ids])
        return indices


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def split_at_word_boundaries(texts: pa.Array) -> DictEncodedTexts:
    """Split texts where any tokenizer that separates letters from spaces and punctuation must start a new token.

    Splits occur before a space that precedes a word, between a letter and punctuation, and after a single newline.
    """
    data, _ = to_utf8_buffers(texts)
    is_letter = _in_byte_range(data | 0x20, _LOWER_CASE)
    can_start_word = (
        is_letter
        | _in_byte_range(data, _DIGITS)
        | (data > 0xC2) & ~_in_byte_range(data, _MULTIBYTE_SPACE_LEAD_BYTES)
    )
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_punctuation = np.frombuffer(data.tobytes().translate(_PUNCTUATION), bool)
    # Include two-byte accented Latin letters, but not the multiplication and division signs in the same range.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    split_before = np.zeros(len(data), bool)
    split_before[:-1] = is_space[:-1] & can_start_word[1:]
    split_before[1:] |= is_letter[:-1] & is_punctuation[1:]
    split_before[2:] |= (
        _in_byte_range(data[:-2], _PRINTED) & is_newline[1:-1] & can_start_word[2:]
    )
    return cut(texts, split_before)


def _in_byte_range(data: np.ndarray, byte_range: range) -> np.ndarray:
    return data - np.uint8(byte_range.start) < len(byte_range)
