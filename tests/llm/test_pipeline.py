"""Tests for the pipeline and the predefined queries. The insults, credential and benchmark item are synthetic."""

import hashlib
import os

import duckdb
import pytest

import corpus_pipeline
from homestand.llm import queries
from homestand.llm.tables import SCHEMAS, read_corpus_table
from homestand.llm.tokenizer import load_tokenizer
from homestand.sources.storage import materialize
from homestand.sources.tables import table_path
from tests.llm.support import generate_text, table
from tests.support import assert_rows_equal, sample_dir

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def _write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).coalesce(2).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


@needs_tokenizer
def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    item = generate_text(500, 30)
    secret = hashlib.sha1(b"made up").hexdigest()
    texts = {n: generate_text(n, 80) for n in range(200)} | {
        200: None,
        201: f'{generate_text(201, 40)} token = "{secret}"',
    }
    toxic = {
        n: f"{generate_text(n, 40)} grumpkin snarlwit {generate_text(n + 50, 40)} grumpkin"
        for n in range(300, 340)
    }
    duplicates = {400: texts[7], 401: f"{texts[8]} more", 402: ""}
    contaminated = {403: f"{generate_text(403, 80)} {item}"}
    texts |= toxic | duplicates | contaminated
    labels = [(n, 1, int(n in toxic)) for n in texts if n % 5]
    data_dir = _write_tables(spark, tmp_path, labels=labels, benchmark=[(1, item)])

    def build_rows():
        return [
            (n, text, None, "web", None if text is None else len(text), "extra")
            for n, text in texts.items()
        ]

    docs_df = table(spark, build_rows(), f"{SCHEMAS['documents']}, doc string")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped in zip(
        filter_stages, [toxic, duplicates, contaminated, {}], strict=True
    ):
        texts = {n: text for n, text in texts.items() if n not in dropped}
        if name == "secret_scan":
            texts[201] = texts[201].replace(secret, "[REDACTED]")
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(docs_df, build_rows())
    tokenizer = load_tokenizer()
    token_counts_df = pack(spark, docs_df, data_dir).groupBy("doc_id").sum("n_tokens")
    assert_rows_equal(
        token_counts_df,
        [
            (n, len(tokenizer.encode_ordinary(text or "")) + 1)
            for n, text in texts.items()
        ],
    )


@needs_tokenizer
def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    data_dir = _write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []


@needs_tokenizer
def test_cli_writes_token_ids_for_invalid_utf8_text(spark, tmp_path):
    data_dir = _write_tables(
        spark, tmp_path, labels=[(n, 1, 0) for n in range(4)], benchmark=[]
    )
    # Near-duplicates of one text that deliberately contains an invalid UTF-8 byte.
    corrupt_text_expr = (
        f"concat('{generate_text(1, 80)} ', string(X'ff'), ' ', id) AS text"
    )
    spark.range(4).selectExpr("id AS doc_id", corrupt_text_expr).write.parquet(
        table_path(data_dir, "documents")
    )
    corpus_pipeline.main([data_dir, str(tmp_path / "batches")])
    [[tokens]] = [
        batch.token_ids
        for batch in spark.read.parquet(str(tmp_path / "batches")).collect()
    ]
    assert (
        load_tokenizer().decode(tokens)
        == f"{generate_text(1, 80)} \ufffd 0<|endoftext|>"
    )


def test_sample_contamination_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.001")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, data_dir), expected)


def test_toxicity_precision_and_recall_on_held_out_sample(spark):
    data_dir = sample_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    metric_exprs = (
        "sum(toxic * predicted) / sum(predicted)",
        "sum(toxic * predicted) / sum(toxic)",
    )
    precision, recall = scored_df.filter("held_out").selectExpr(*metric_exprs).first()
    assert precision > 0.9 and recall > 0.9


def test_page_and_shard_queries_preserve_sample_row_counts(spark):
    data_dir = sample_dir("sf0.001")
    pages = queries.page_texts(spark, data_dir).collect()
    assert len(pages) == read_corpus_table(spark, data_dir, "pages").count()
    assert all(
        0 < page.n_chars == len(page.text) and "©" not in page.text for page in pages
    )
    sharded_rows = queries.document_shards(spark, data_dir).collect()
    shard_sizes = [
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in range(8)
    ]
    assert len(sharded_rows) == read_corpus_table(spark, data_dir, "documents").count()
    assert all(
        abs(size - sum(shard_sizes) / 8) <= max(row.size for row in sharded_rows)
        for size in shard_sizes
    )


def test_reading_tables_preserves_stored_column_types(spark, tmp_path):
    data_dir = _write_tables(
        spark, tmp_path, documents=[(1, "to be or not", None, None, None)]
    )
    table(spark, [("quiz-7", "Or not")], "item_id string, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )
    result = queries.benchmark_contamination(spark, data_dir).first()
    assert (result.n_hit, result.items_sha256) == (
        2,
        hashlib.sha256(b"quiz-7").hexdigest(),
    )

    embeddings_df = table(
        spark,
        [(1, [1e-200], "extra")],
        "vec_id int, embedding array<double>, note string",
    )
    embeddings_df.write.parquet(table_path(data_dir, "embeddings"))
    assert read_corpus_table(spark, data_dir, "embeddings").collect() == [
        (1, [1e-200], None)
    ]
