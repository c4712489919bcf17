"""Byte-level BPE encoding and decoding with an existing vocabulary.

Token IDs match those of the ``tokenizers`` library without added special tokens, truncation or padding. Merges are
applied by ``merge_tree``, once per distinct word in a chunk. No shuffle is required.
"""

import json
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from vouchmark.llm.arrays import (
    DictEncodedTexts,
    iter_chunk_slices,
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffers,
)
from vouchmark.llm.corpus import CHUNK_BYTES, with_text_columns
from vouchmark.llm.merge_tree import MergeTable
from vouchmark.llm.tokenizing import split_at_word_boundaries

# Larger chunks have a lower proportion of distinct words but need more memory per task.
_ENCODE_CHUNK_BYTES = 2 * CHUNK_BYTES
# Pre-tokenization pattern that byte-level vocabularies use to split text into words.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to their own code points. All other bytes map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteVocabulary:
    """A byte-level BPE vocabulary loaded from tokenizer JSON. Other tokenizer types raise ``ValueError``."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        token_to_id = config["model"]["vocab"]
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(unprintable)
        }
        self._byte_ids = np.array(
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            "(" + ("|".join(map(regex.escape, longest_first)) or "(?!)") + ")"
        )
        id_to_bytes = {
            token_id: bytes(char_to_byte.get(char, 0) for char in token)
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._unknown_id = max(id_to_bytes) + 1
        self._spellings = to_utf8_buffers(
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(self._unknown_id + 1)
                ]
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = split_at_word_boundaries(texts)
        word_lists = [
            self._words(piece) if "<" in piece else _PRETOKENIZE_PATTERN.findall(piece)
            for piece in pieces.distinct.to_pylist()
        ]
        words = DictEncodedTexts.of(
            pa.array(chain.from_iterable(word_lists), pa.large_string()),
            lengths_to_offsets(list(map(len, word_lists))),
        )
        return to_list_array(
            *pieces.expand(
                *words.expand(*self._merges.merge(*self._symbols(words.distinct)))
            )
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        decoded = []
        for chunk_slice in iter_chunk_slices(
            id_lists.value_lengths(), CHUNK_BYTES // 8
        ):
            ids = id_lists[chunk_slice].flatten().fill_null(-1).to_numpy()
            lookup_ids = np.where(
                (ids >= 0) & (ids < self._unknown_id), ids, self._unknown_id
            )
            tokens = DictEncodedTexts(
                None,
                lookup_ids,
                lengths_to_offsets(
                    id_lists[chunk_slice].value_lengths().fill_null(0).to_numpy()
                ),
            )
            data, offsets = tokens.expand(*self._spellings)
            decoded += [
                str(data[start:stop], "utf-8", "replace")
                for start, stop in pairwise(offsets)
            ]
        return pa.array(decoded, pa.string())

    def _words(self, piece: str) -> list[str]:
        parts = self._special.split(piece)
        return [
            word
            for i, part in enumerate(parts)
            for word in ([part] if i % 2 else _PRETOKENIZE_PATTERN.findall(part))
        ]

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial token IDs and offsets for distinct words: one ID per byte, or one per special token."""
        data, offsets = to_utf8_buffers(words)
        symbols = self._byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        for token, token_id in self._special_ids.items():
            if (index := words.index(token).as_py()) >= 0:
                symbols[offsets[index]] = token_id
                keep_mask[offsets[index] + 1 : offsets[index + 1]] = False
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def encode(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add an ``ids`` column with the token IDs of each full text. Null or empty texts get an empty array.

    A special token that appears literally in a text is encoded as its own ID. Among pairs of equal rank, the leftmost
    is merged first. Each row is encoded independently, including duplicates. An existing ``ids`` column is replaced.
    """
    return with_text_columns(
        docs, lambda texts: [vocabulary.encode(texts)], "ids array<int>"
    )


def decode(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add or replace a ``decoded`` column with the text of each row's ``ids``, including special tokens.

    A null array is treated as empty, null and unknown IDs are skipped, and invalid UTF-8 becomes replacement characters.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    return df.withColumn("decoded", arrow_udf(decode_batches, "string")("ids"))


def encode_and_decode(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Apply ``encode`` followed by ``decode`` in a single Python UDF."""

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = vocabulary.encode(texts)
        return ids, vocabulary.decode(ids)

    return with_text_columns(
        docs, round_trip, "ids array<int>, decoded string", _ENCODE_CHUNK_BYTES
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and not any(map(model.get, unsupported_options))
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not is_plain_bpe or not is_byte_level or pre_tokenizer["add_prefix_space"]:
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")
    for token in config["added_tokens"]:
        has_options = token["lstrip"] or token["rstrip"] or token["single_word"]
        if has_options or not regex.fullmatch(
            r"<[^\s.,!]*\w[^\s.,!]*>", token["content"]
        ):
            raise ValueError(
                f"The special token {token['content']!r} isn't a plain name in angle brackets."
            )
