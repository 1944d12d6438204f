"""Helpers for building small synthetic datasets for the corpus tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedwright.sources.tables import create_inline_table


def generate_text(seed: int, num_words: int) -> str:
    """Generate random lowercase words. Different seeds produce almost no words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdegiklmnoprstuv", k=rng.randint(5, 8)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    df = create_inline_table(spark, rows, "doc_id BIGINT, text STRING").repartition(3)
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in extra_columns))


def read_tokenizer_definition(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")
