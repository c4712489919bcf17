import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from vouchmark.llm.jobs import document_shards
from vouchmark.llm.sharding import assign_shards, write_shards


def bytes_per_shard(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, medium_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    }
    actual = document_shards(spark, medium_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert_contiguous_slots(actual)
    totals = bytes_per_shard(actual)
    shards_by_text = defaultdict(set)
    assert sorted(totals) == list(range(8))
    assert max(totals.values()) < 1.1 * min(totals.values())
    for row in actual:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert max(map(len, shards_by_text.values())) == 1


@pytest.mark.parametrize("shards, homes", [(3, [1]), (5, [2, 3])])
def test_hot_key_spans_only_required_shards_and_edge_case_rows_get_slots(
    spark, shards, homes
):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else "hot", 200), "aa", "web")
        for doc_id in range(3_000)
    ] + make_edge_case_rows()
    actual = assign_shards(
        documents(spark, rows, ["shard", "size", "row", "a.b"]), shards=shards
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in actual],
        [(r[0], len((r[1] or "").encode()) + 1) for r in rows],
    )
    assert_contiguous_slots(actual)
    assert {row["a.b"] for row in actual} == {"junk"}
    assert (
        len({row.shard for row in actual if row.doc_id in range(0, 3_000, 3)}) in homes
    )
    totals = bytes_per_shard(actual).values()
    assert max(totals) - min(totals) <= max(row.size for row in actual)


def test_written_shards_reach_target_size_and_cluster_by_metadata(spark, tmp_path):
    rows = [
        (doc_id, f"{doc_id:099}", "ab"[doc_id % 2], "xy"[doc_id // 2 % 2])
        for doc_id in range(400)
    ]
    write_shards(documents(spark, rows), str(tmp_path / "out"), target_bytes=10_000)
    group_counts = (
        spark.read.parquet(str(tmp_path / "out"))
        .groupBy("shard", "lang", "source")
        .count()
        .collect()
    )
    assert sorted(group_counts) == [
        (0, "a", "x", 100),
        (1, "a", "y", 100),
        (2, "b", "x", 100),
        (3, "b", "y", 100),
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), shards=2).collect() == []


def reference_shard_assignments(rows, num_shards):
    """Map each document ID to its shard by recursively building a k-d tree over ``(point, hash, ids)`` groups."""
    docs_by_text = defaultdict(list)
    for doc_id, text, lang, source in rows:
        docs_by_text[text].append(((lang, source, len(text.encode()) + 1), doc_id))
    hashes = {
        text: (xxhash.xxh64_intdigest(text.encode(), 42) + 2**63) % 2**64
        for text in docs_by_text
    }
    all_groups = [
        (min(docs)[0], hashes[text], sorted(doc_id for _, doc_id in docs))
        for text, docs in docs_by_text.items()
    ]

    def get_weights(groups):
        return [point[2] * len(ids) for point, _, ids in groups]

    def get_extents(groups):
        langs, sources, sizes = zip(*(point for point, _, _ in groups))
        return len(set(langs)) - 1, len(set(sources)) - 1, max(sizes) - min(sizes)

    def split_node(groups, first_shard, num_leaves):
        if num_leaves == 1 or not groups:
            return {doc_id: first_shard for _, _, ids in groups for doc_id in ids}
        widths = [
            extent / (root_extent or 1)
            for extent, root_extent in zip(get_extents(groups), get_extents(all_groups))
        ]
        groups = sorted(
            groups, key=lambda group: (group[0][widths.index(max(widths))], group[:2])
        )
        left_target = sum(get_weights(groups)) / num_leaves * (num_leaves // 2)
        avg_shard_bytes = sum(get_weights(all_groups)) / num_shards
        capacities = [
            left_target - prefix_sum
            for prefix_sum in accumulate(get_weights(groups), initial=0)
        ]
        median_weight = sum(
            weight
            for weight, capacity in zip(get_weights(groups), capacities)
            if 0 < capacity <= weight <= avg_shard_bytes
        )
        left, right = [], []
        for (point, text_hash, ids), weight, capacity in zip(
            groups, get_weights(groups), capacities
        ):
            num_left_if_unsplit = len(ids) * (
                0 < capacity <= weight or capacity - median_weight > weight / 2
            )
            num_left = (
                num_left_if_unsplit
                if weight <= avg_shard_bytes
                else max(0, int((capacity - median_weight) / point[2] + 0.5))
            )
            left += [(point, text_hash, ids[:num_left])] * bool(ids[:num_left])
            right += [(point, text_hash, ids[num_left:])] * bool(ids[num_left:])
        return split_node(left, first_shard, num_leaves // 2) | split_node(
            right, first_shard + num_leaves // 2, num_leaves - num_leaves // 2
        )

    return split_node(all_groups, 0, num_shards)


@pytest.mark.parametrize(
    "shards, copies, homes",
    [(8, (2, 60, 72, 110), [1, 1, 1, 1]), (5, (220, 3), [2, 1])],
)
def test_shards_match_reference_tree_and_split_only_oversized_duplicate_groups(
    spark, shards, copies, homes
):
    texts = [f"copy {count}".ljust(100) for count in copies for _ in range(count)]
    texts += [str(i).ljust(60 + i % 81) for i in range(1_000 - len(texts))]
    rows = [
        (doc_id, text, "abc"[len(text) % 3], f"s{doc_id % 7}")
        for doc_id, text in enumerate(texts)
    ]
    actual = assign_shards(documents(spark, rows), shards=shards).collect()
    assert {row.doc_id: row.shard for row in actual} == reference_shard_assignments(
        rows, shards
    )
    assert [
        len({r.shard for r in actual if texts[r.doc_id].strip() == f"copy {count}"})
        for count in copies
    ] == homes
    assert (
        max(bytes_per_shard(actual).values())
        < 1.1 * sum(row.size for row in actual) / shards
    )


def test_edge_case_rows_are_written_exactly_once(spark, tmp_path):
    rows = make_edge_case_rows() + [(1, generate_text("hot", 4_000), "aa", "web")] * 40
    write_shards(
        documents(spark, rows, ["shard", "row", "document"]),
        str(tmp_path / "odd"),
        shards=2,
    )
    written = spark.read.parquet(str(tmp_path / "odd")).drop("shard").collect()
    assert_same_rows(written, [(*row, "junk", "junk") for row in rows])
    write_shards(documents(spark, []), str(tmp_path / "none"))
    assert not list(tmp_path.glob("none/shard=*"))
