"""Transforms a table of raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves the columns of ``docs``. Null and empty texts
pass every filter and are packed as empty documents. Rows with a null id can only be dropped by the toxicity filter,
and rows with the same id and text are treated identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright import storage
from feedwright.llm import queries
from feedwright.llm.corpus import ensure_min_partitions, read_corpus_table
from feedwright.llm.decontamination import drop_contaminated
from feedwright.llm.jaccard_join import drop_near_duplicates
from feedwright.llm.line_dedup import remove_repeated_blocks


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic after obfuscated words are normalized."""
    return docs.where(
        queries.train_toxicity_model(docs, sf_dir).score("text")
        < queries.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks and passages that appear in an earlier document, and drop documents left blank as a result.
    Near-duplicates are not exempt, because the next stage only sees the edited text and may keep them.
    """
    stats_column = f"removed_{storage.generate_unique_name()}"
    is_edited = F.col(stats_column)["chars_removed"] > 0
    deduplicated_df = remove_repeated_blocks(docs, count_column=stats_column)
    filtered_df = deduplicated_df.where(~is_edited | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        filtered_df = filtered_df.withColumn(
            "n_chars", F.when(is_edited, F.length("text")).otherwise(F.col("n_chars"))
        )
    return filtered_df.drop(stats_column)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2,048 tokens."""
    return queries.build_packing_plan(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to a new folder under
    ``spark.checkpoint.dir`` and read again, so a lost executor never costs more than a part of one stage.
    """
    checkpoint_dir = (
        f"{storage.checkpoint_folder(spark)}/corpus-{storage.generate_unique_name()}"
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, ensure_min_partitions(docs, "doc_id"), sf_dir).write.parquet(
            f"{checkpoint_dir}/{name}"
        )
        docs = spark.read.parquet(storage.escape_glob(f"{checkpoint_dir}/{name}"))
    return docs
