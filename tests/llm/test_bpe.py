import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows
from tests.rows import create_df
from vouchmark.llm.arrays import flatten_list_array
from vouchmark.llm.bpe import ByteVocabulary, decode, encode
from vouchmark.llm.jobs import document_tokens
from vouchmark.llm.merge_tree import MergeTable
from vouchmark.llm.tokenizing import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    read_tokenizer,
)

TEXT_FRAGMENTS = [
    *"ab Z\n\t\r.,!'<|19é你🙂\x00\x1c\x85\xa0 　́",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary(read_tokenizer(BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER_FILE))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=EDGE_CASE_TEXTS)
def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    vocabulary, library, texts
):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("length", [1, 2, 3, 4, 7, 255, 256, 257, 1001])
def test_tied_pairs_merge_leftmost_first(length):
    merged, _ = MergeTable(np.array([[0, 0, 1], [1, 1, 2]])).merge(
        *flatten_list_array(pa.array([[0] * length]))
    )
    assert merged.tolist() == [2] * (length // 4) + [1] * (length % 4 // 2) + [0] * (
        length % 2
    )


def test_encodes_edge_case_rows_and_long_words_without_truncation(
    spark, vocabulary, library
):
    rows = make_edge_case_rows() + [(1, "abracadabra" * 3_000), (2, " " * 5_000 + "x")]
    actual = decode(
        encode(documents(spark, rows, ["ids", "decoded"]), vocabulary), vocabulary
    ).collect()
    assert [(row.ids, row.decoded) for row in actual] == [
        (library.encode(r[1] or "").ids, r[1] or "") for r in rows
    ]
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, library):
    partial_emoji_ids = library.encode("🙂").ids[:1]
    ids_df = create_df(
        spark,
        [([*partial_emoji_ids, 64, 999_999],), ([None, -1, 64],), (None,)],
        "ids array<int>",
    )
    expected = [library.decode([*partial_emoji_ids, 64, 999_999]), "a", ""]
    assert [row.decoded for row in decode(ids_df, vocabulary).collect()] == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary(read_tokenizer(WORD_TOKENIZER_FILE))


def test_sample_document_digests_match_reference_tokenizer(spark, data_root, library):
    def build_expected_row(row):
        ids = library.encode(row.text).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    sf_dir = str(data_root / "sf0.001")
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    assert_same_rows(
        document_tokens(spark, sf_dir).collect(), list(map(build_expected_row, rows))
    )
