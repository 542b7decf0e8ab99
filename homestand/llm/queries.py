"""Predefined queries that run the corpus operators with default settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestand.llm.decontamination import find_contamination
from homestand.llm.embedding_dedup import find_similar_vectors
from homestand.llm.html_extraction import extract_main_text
from homestand.llm.near_dedup import find_near_duplicates
from homestand.llm.packing import pack_documents
from homestand.llm.secret_examples import fit_synthetic_forest
from homestand.llm.secret_scan import find_secrets
from homestand.llm.sharding import assign_shards
from homestand.llm.tables import read_corpus_table
from homestand.llm.tokenizer import load_tokenizer
from homestand.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity


def is_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out for model evaluation."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sequence of up to 2,048 tokens a batch and slot, using 16 buckets and 65,536-token batches."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), load_tokenizer()
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at a cosine similarity of at least 0.95, and its resulting cluster."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards of nearly equal byte size, keeping identical texts adjacent."""
    records = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "xxhash64(coalesce(text, '')) AS text_hash",
    )
    sharded = assign_shards(
        records,
        8,
        key=F.col("text_hash"),
        tie_break=F.col("doc_id"),
        size=F.col("size"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS both_tables (is_item, id, text)
), windows AS (
    SELECT id AS item_id, width, array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM (
        SELECT *, least(len(words), 13) AS width, unnest(range(1, greatest(len(words) - 11, 2))) AS place
        FROM texts WHERE is_item AND len(words) > 0)
), phrases AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM phrases JOIN windows USING (width, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate credential in the documents, with the forest classifier's prediction."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(docs, fit_synthetic_forest(docs))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxicity.passages",
    )
