"""Schemas and a reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.words import SLICE_BYTES
from tidemark.sources.inputs import table_path

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema and default the session to small Arrow batches."""
    set_default_arrow_batch_size(spark)
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already configures a size.

    Spark's default sends tens of megabytes per batch, which both the JVM and Python hold in several
    buffers. This setting does not affect results.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, SLICE_BYTES)
