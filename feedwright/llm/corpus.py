"""Helpers for reading corpus tables and normalising documents to the schema that operators expect."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.batches import SLICE_BYTES, release_memory
from feedwright.session import set_conf_if_unset
from feedwright.sources.tables import table_path
from feedwright.storage import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, such as ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it has fewer partitions than the cluster has cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_version(text: Column | str) -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return F.xxhash64(text)


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id``, ``version`` and ``text`` to avoid column name collisions, dropping rows with a null id."""
    return docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        text_version(text_column).alias("version"),
        sanitize_text(text_column).alias("text"),
    ).where("doc_id IS NOT NULL")


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to text rows with ``mapInArrow`` while keeping off-heap memory usage low.

    Arrow batches are limited to ``SLICE_BYTES`` instead of 64 MiB, unless the session already sets a limit.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    set_conf_if_unset(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES
    )
    return df.mapInArrow(process_partition, schema)
