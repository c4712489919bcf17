import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_same_rows
from tests.llm.texts import generate_text
from tests.rows import create_df
from vouchmark.llm import corpus
from vouchmark.llm.__main__ import main
from vouchmark.llm.warc_reader import read_warc
from vouchmark.llm.warc_writer import write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string"


def member(payload, level=6):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    pages = {
        (1, "http://a.example/", "<p>same</p>"): 7,
        (None, None, "<p>same</p>"): 7,
        (7, "http://a.example/\r\nWARC-Type: revisit", "<p>same</p>"): None,
        (7, "http://a.example/again", "<p>same</p>"): None,
        (2, "http://b.example/ü", None): 3,
        (3, "", ""): None,
        (4, "http://c.example/", generate_text("long", 200_000, "cc")): None,
        (None, "http://d.example/", "\r\n\r\nWARC/1.1\r\n"): None,
    }
    create_df(spark, [(*page, "junk") for page in pages], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for (page_id, _, html), original_id in pages.items():
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    main(["archived_pages", str(tmp_path), str(tmp_path / "o ut")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "o ut/archived_pages")).collect(), expected
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("o ut/warc/*.warc.gz")
    )
    assert (
        decompressed.count(b"\r\nWARC-Type: "),
        decompressed.count(b"<p>same</p>"),
    ) == (len(pages), 2)


@pytest.mark.parametrize("split_bytes", [997, 65_536, 2**22])
def test_records_are_read_exactly_once_regardless_of_split_boundaries(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    # These synthetic uncompressed members embed gzip magic numbers and whole archives to create false record boundaries.
    nested_archive = b"".join(member(rng.randbytes(900)) for _ in range(150))
    payloads = [
        b"",
        nested_archive,
        b"\x1f\x8b\x08" * 50,
        *(rng.randbytes(700) for _ in range(90)),
        member(b"last"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(payload, level=0) for payload in payloads)
    )
    (tmp_path / "empty.warc.gz").touch()
    actual = sorted(
        read_warc(spark, str(tmp_path), split_bytes)
        .select("offset", "payload")
        .collect()
    )
    assert [row.payload for row in actual] == payloads


def test_corruption_at_split_start_raises(spark, tmp_path):
    # Deliberately corrupt the second gzip member's magic number.
    first, second = member(b"one"), member(b"two")
    (tmp_path / "a.warc.gz").write_bytes(first + b"\x00" + second[1:] + first)
    with pytest.raises(PythonException, match=f"at byte {len(first)}"):
        read_warc(spark, str(tmp_path), split_bytes=len(first)).collect()


@pytest.mark.parametrize("rows", [0, 3])
def test_small_payloads_are_not_deduplicated_and_empty_input_writes_no_records(
    spark, tmp_path, rows
):
    write_warc(
        create_df(spark, [(n, "u", "tiny", None) for n in range(rows)], PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=5,
    )
    assert [
        row.headers["warc-type"] for row in read_warc(spark, str(tmp_path)).collect()
    ] == ["response"] * rows


def test_reads_hidden_and_nested_archives(spark, tmp_path):
    names = [
        ".d é.warc.gz",
        "_b.warc.gz",
        "_old/k=1/e.warc.gz",
        "a.warc.gz",
        "seg1/c.warc.gz",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(member(name.encode()))
    assert (
        sorted(
            row.payload.decode() for row in read_warc(spark, str(tmp_path)).collect()
        )
        == names
    )


def test_duplicate_rows_get_unique_record_ids_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (page_id, "u", html, None)
        for page_id, html in [(1, "a"), (2, "a"), (None, "b"), (3, "c")] * 3
    ]
    write_warc(
        create_df(spark, [*rows, (4, "u", "d", None)], PAGES_SCHEMA), str(tmp_path)
    )
    records = {
        row.headers["warc-record-id"]: row
        for row in read_warc(spark, str(tmp_path)).collect()
    }
    referenced_ids = [
        row.headers["warc-refers-to"]
        for row in records.values()
        if "warc-refers-to" in row.headers
    ]
    assert (
        len(records),
        [records[record_id].payload for record_id in referenced_ids],
    ) == (13, [b"a"] * 3)
