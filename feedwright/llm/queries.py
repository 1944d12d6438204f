"""Queries that run the operators on the full tables of a corpus directory. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright import storage
from feedwright.llm import decontamination, line_dedup, packing, warc
from feedwright.llm.capture_index import build_capture_index
from feedwright.llm.corpus import ensure_min_partitions, read_corpus_table
from feedwright.llm.html_extraction import extract_main_text
from feedwright.llm.jaccard_join import JaccardJoin
from feedwright.llm.tokenization import broadcast_tokenizer
from feedwright.llm.toxicity import ToxicityModel, join_labels
from feedwright.llm.url_filters import HostReputation, UrlRule, classify_urls
from feedwright.llm.urls import extract_path
from feedwright.scale.lookup import CheckpointedTable, checkpoint_dataframe

PACKING_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
# Hold out a quarter of the labels to evaluate the toxicity model.
HOLDOUT_FILTER = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Reference implementation of URL rule matching in DuckDB SQL, used by the tests.
URL_RULE_MATCHES_SQL = f"""
    WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
    parts AS (
        SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
# The pages table has no timestamps, so its archives use a fixed crawl date.
CRAWL_DATE = datetime(2025, 1, 1, tzinfo=UTC)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"), "page_id")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main ``text`` and its length, ``n_chars``."""
    articles = read_pages(spark, data_dir).select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new folder under ``spark.checkpoint.dir``, and index the records as they are read back."""
    archive_dir = (
        f"{storage.checkpoint_folder(spark)}/archives-{storage.generate_unique_name()}"
    )
    warc.write_archives(read_pages(spark, data_dir), archive_dir, F.lit(CRAWL_DATE))
    index = build_capture_index(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return warc.resolve_revisits(index).select(
        *record_columns, "url_key", "position", "capture_number"
    )


def compute_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's reputation.

    The trailing number in a page's path is its document id. The page counts as bad if that document is labelled
    toxic or low quality. Unlabelled pages are not used to fit host reputation, but are still classified.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    labels = read_corpus_table(spark, data_dir, "labels").where(
        "coalesce(quality, toxic) IS NOT NULL"
    )
    doc_labels = CheckpointedTable.of(
        labels.groupBy("doc_id").agg(
            F.expr("bool_or(quality <=> 0 OR toxic <=> 1) AS bad")
        )
    )
    doc_id = (
        F.regexp_extract(extract_path("url"), r"/([0-9]+)(\.html|/)?$", 1)
        .try_cast("bigint")
        .alias("doc_id")
    )
    labelled_urls = doc_labels.attach(
        pages.select("url", doc_id), ["doc_id"], spread_by=["url"]
    )
    return classify_urls(pages, HostReputation.fit(labelled_urls), URL_RULES)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, its ``predicted`` class, and whether its label was ``held_out``."""
    docs = read_documents(spark, data_dir)
    score = train_toxicity_model(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", F.expr(HOLDOUT_FILTER).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the non-holdout labels in ``data_dir``, using ``docs`` only to learn spelling."""
    spark = docs.sparkSession
    labels = read_corpus_table(spark, data_dir, "labels").where(f"NOT {HOLDOUT_FILTER}")
    return ToxicityModel.fit(docs, join_labels(read_documents(spark, data_dir), labels))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks and passages that occur in an earlier document. Return each document's remaining ``text``
    with its ``lines_removed`` and ``chars_removed`` counts."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_blocks(docs, count_column="removed").select(
        "doc_id", "text", "removed.*"
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk in training sequences of 2,048 tokens."""
    return build_packing_plan(read_documents(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack ``docs``, replacing each chunk's token ids with the checksum ``ids_crc32``.

    The chunks are checkpointed before packing so that each task needs one Python worker instead of two.
    """
    chunks = packing.tokenize_and_chunk(
        docs, broadcast_tokenizer(docs.sparkSession, PACKING_TOKENIZER)
    )
    return packing.pack_sequences(
        checkpoint_dataframe(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    )


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using 4-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin.of(
        read_documents(spark, data_dir), width=4, threshold=0.85
    ).components()


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, its number of leaked benchmark items, how many of those have
    changed numbers, names or units, and its maximum coverage of any item."""
    leaks = decontamination.find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("items"),
        F.expr("count_if(changed_slots > 0) AS changed"),
        F.max("coverage").alias("most"),
    )
    doc_ids = read_corpus_table(spark, data_dir, "documents").select("doc_id")
    return (
        CheckpointedTable.of(leak_stats)
        .attach(doc_ids, ["doc_id"], "left", spread_by=["doc_id"])
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS leaked_items",
            "coalesce(changed, 0) AS reparameterised_items",
            "coalesce(most, 0) AS coverage",
        )
    )
