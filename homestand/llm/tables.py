"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homestand.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's expected columns, null if missing. Stored types, such as string ids or doubles, are preserved."""
    path = table_path(data_dir, name)
    stored_fields = {field.name: field for field in spark.read.parquet(path).schema}
    fields = [
        stored_fields.get(field.name, field)
        for field in StructType.fromDDL(SCHEMAS[name])
    ]
    return spark.read.schema(StructType(fields)).parquet(path)
