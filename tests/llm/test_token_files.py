import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from vouchmark.llm.jobs import stored_tokens
from vouchmark.llm.range_coder import decode_ids, encode_ids
from vouchmark.llm.token_files import read_token_files, write_token_files
from vouchmark.llm.tokenizing import WORD_TOKENIZER_FILE, read_tokenizer

VOCAB_SIZE = 50_000


def bits_per_id(ids):
    encoded = encode_ids(ids, VOCAB_SIZE)
    assert np.array_equal(decode_ids(encoded, len(ids), VOCAB_SIZE), ids)
    return 8 * len(encoded) / len(ids)


@pytest.mark.parametrize("count", [1, 2, 508, 509, 510, 512, 40_000])
def test_range_coder_round_trips_token_ids(count):
    rng = np.random.default_rng(count)
    for ids in (
        rng.integers(VOCAB_SIZE, size=count),
        rng.choice([0, VOCAB_SIZE - 1], count, p=[0.02, 0.98]),
    ):
        bits_per_id(ids)


def test_each_context_order_compresses_predictable_ids():
    rng, count = np.random.default_rng(0), 200_000
    assert bits_per_id(rng.integers(16, size=count)) < 4.6
    assert bits_per_id(np.resize(rng.permutation(1024), count)) < 1
    # Each ID has about 16 likely successors, so predicting the next one requires an order-2 context.
    assert bits_per_id(np.resize(rng.integers(128, size=2048), count)) < 2


def test_edge_case_rows_are_stored_in_order_across_blocks_and_files(spark, tmp_path):
    tokenizer = read_tokenizer(WORD_TOKENIZER_FILE)
    edge_case_text = "ΟΔΟΣ é İt's <|endoftext|>, a.\nB!!  x y 1,5"
    rows = (
        [(i * (-7) ** 9, generate_text(i)) for i in range(-30, 30)]
        + [(5, edge_case_text)]
        + make_edge_case_rows()
    )
    write_token_files(
        documents(spark, rows, ["start", "file"]),
        str(tmp_path),
        tokenizer,
        2,
        block_bytes=2_000,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    reference_tokenizer = Tokenizer.from_str(tokenizer)
    expected = [
        (
            row[0],
            reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids
            + [2],
        )
        for row in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows[:-2]),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(tmp_path), tokenizer, 2)

    # Deliberately corrupt one byte to trigger a checksum failure.
    part_file = min(tmp_path.glob("*.tok"))
    part_file.write_bytes(
        part_file.read_bytes()[:-1] + bytes([part_file.read_bytes()[-1] ^ 1])
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), read_tokenizer(WORD_TOKENIZER_FILE), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_stored_sample_tokens_match_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER_FILE))
    expected, start = [], 0
    for row in sorted(spark.read.parquet(f"{data_dir}/documents.parquet").collect()):
        ids = np.array(
            reference_tokenizer.encode(row.text, add_special_tokens=False).ids + [2],
            "<u4",
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_tokens(spark, data_dir).collect()) == expected


def test_files_are_split_by_size_when_long_texts_have_adjacent_ids(spark, tmp_path):
    rows = [
        (doc_id, "word " * (2_000 if doc_id < 100 else 10)) for doc_id in range(3_000)
    ]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        read_tokenizer(WORD_TOKENIZER_FILE),
        2,
        file_bytes=100_000,
    )
    tokens_per_file = (
        spark.read.parquet(str(tmp_path / "index"))
        .groupBy("file")
        .sum("n_ids")
        .collect()
    )
    assert max(num_tokens for _, num_tokens in tokens_per_file) <= 100_000 / 5 + 2_001
