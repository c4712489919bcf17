from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.rows import create_df
from vouchmark.llm.tokenizing import BYTE_TOKENIZER_FILE, read_tokenizer

CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "ambiguous",
    "row",
    "kept",
    "contaminated",
    "ids",
]


def write_source(spark, source_dir, rows, labels, benchmark_items):
    documents(spark, rows, CONFLICTING_COLUMNS).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    create_df(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, lang=lang), lang, "web")
        for doc_id, lang in enumerate(["aa", "bb"] * 60)
    ]
    # The insult is synthetic test data.
    toxic = [
        (doc_id, f"{generate_text(doc_id)} nitwit", "aa", "web")
        for doc_id in range(200, 230)
    ]
    toxic.append((230, f"n1tw1t {generate_text(230)}", "aa", "web"))
    duplicates = [
        (300, clean[0][1].upper(), "aa", "web"),
        (301, f"{clean[2][1]} kato", "aa", "web"),
        make_edge_case_rows()[5],
    ]
    contaminated = [
        (400, f"{generate_text(400)} {generate_text('item', 20)}", "aa", "web")
    ]
    non_alphabetic = [*make_edge_case_rows()[:4], make_edge_case_rows()[-1]]
    rows = clean + toxic + duplicates[:2] + contaminated + make_edge_case_rows()
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(225)]
    source_dir = write_source(
        spark, tmp_path, rows, labels, [(1, generate_text("item", 20))]
    )

    docs_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, [non_alphabetic, toxic, duplicates, contaminated]
    ):
        stage(spark, docs_df, source_dir).write.parquet(f"{source_dir}/{name}")
        docs_df = spark.read.parquet(f"{source_dir}/{name}")
        for row in dropped:
            rows.remove(row)
        assert_same_rows(
            docs_df.collect(),
            [(*row, *["junk"] * len(CONFLICTING_COLUMNS)) for row in rows],
        )

    reference_tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER_FILE))
    expected = [
        (row[0], len(ids := reference_tokenizer.encode(row[1]).ids), ids)
        for row in rows
    ]
    assert_same_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, source_dir).collect(), expected
    )
    assert_same_rows(corpus_pipeline.run(spark, source_dir).collect(), expected)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_source(spark, tmp_path, [], [], []))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "ids"],
        [],
    )
