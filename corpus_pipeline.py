"""Build training batches from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets, and pack.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. ``DATA_DIR`` contains the ``documents``, ``labels``
and ``benchmark`` tables. One row of padded token ids per batch is written to ``OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestand.llm.decontamination import drop_contaminated
from homestand.llm.near_dedup import drop_near_duplicates
from homestand.llm.packing import collate_batches, pack_documents
from homestand.llm.queries import is_held_out
from homestand.llm.secret_examples import fit_synthetic_forest
from homestand.llm.secret_scan import redact_secrets
from homestand.llm.tables import read_corpus_table
from homestand.llm.tokenizer import load_tokenizer
from homestand.llm.toxicity import drop_toxic, fit_toxicity
from homestand.session import session_builder
from homestand.sources.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier, excluding held-out labels, and drop the documents it flags."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials without dropping documents, and update ``n_chars`` where the text changes."""
    scan_input = docs.select("text", "source", F.struct("*").alias("doc"))
    redacted = redact_secrets(scan_input, fit_synthetic_forest(docs))
    n_chars = F.expr("if(text <=> doc.text, doc.n_chars, length(text))")
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted.select(doc.alias("doc")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all tokens into batches of similar-length sequences."""
    return pack_documents(docs, load_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run_stages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return each stage's output by name, materializing it in shared scratch storage for the next stage to read."""
    results = {}
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir), name)
    return results


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return the batch and slot assignment of each sequence in the cleaned documents."""
    return run_stages(spark, data_dir)["packing"]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into batches of token ids."
    )
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("output", help="new folder for the batches")
    args = parser.parse_args(argv)
    tokenizer = load_tokenizer()
    results = run_stages(session_builder().getOrCreate(), args.data_dir)
    collate_batches(
        results["packing"], results["secret_scan"], tokenizer
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
