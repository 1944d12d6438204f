"""Read the Parquet control tables in a data folder using their declared schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwright import schemas
from feedwright.storage import escape_glob

# By default, a stream ignores files a week older than the latest it has seen. Late-arriving files must be processed.
UNLIMITED_FILE_AGE = "36500d"

SPLIT_BYTES_SETTING = "spark.feedwright.maxSplitBytes"
MIN_SPLIT_BYTES = 2**20
MAX_SPLIT_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a control table, which may be a single Parquet file or a folder of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a control table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(schemas.TABLES[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def compute_split_size(spark: SparkSession, total_bytes: int) -> int:
    """Return the split size in bytes for raw files, targeting two tasks per core within the split size limits."""
    max_split_bytes = int(spark.conf.get(SPLIT_BYTES_SETTING, str(MAX_SPLIT_BYTES)))
    return min(
        max_split_bytes,
        max(
            MIN_SPLIT_BYTES, total_bytes // (2 * spark.sparkContext.defaultParallelism)
        ),
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def create_inline_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it launches no Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return (
        spark.createDataFrame(arrow_table, schema).coalesce(1)
        if rows
        else create_empty_dataframe(spark, schema)
    )


def prevent_auto_broadcast(df: DataFrame) -> DataFrame:
    """Prevent automatic broadcast joins by unioning with an empty RDD, whose size Spark cannot estimate.

    Otherwise Spark assumes data read from a file listing is as small as the listing itself and may broadcast it.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def union_all(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column position, keeping the first DataFrame's column names."""
    for other_df in other_dfs:
        df = df.union(other_df)
    return df


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path``, up to ``max_files`` per micro-batch."""
    parent, name = posixpath.split(path.rstrip("/"))
    # A file stream requires a folder or a glob. This glob matches only ``path``, so it also works for a single file.
    path_glob = f"{escape_glob(parent)}/{{{escape_glob(name)}}}"
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files, recursiveFileLookup=True
    )
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(path_glob)
