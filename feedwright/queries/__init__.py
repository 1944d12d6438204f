"""Built-in reports and checks on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the data directory. Any results they record go to a sandbox: a new working directory under
``spark.checkpoint.dir``, with its own copy of the ledgers and its own database names. To persist those results,
call the corresponding job in ``feedwright.plans`` with your own ``Site``.

``sql/`` contains DuckDB SQL reference implementations of most queries. The tests compare the two sets of results.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from feedwright.site import Site

# A fixed timestamp keeps query results deterministic for the same input data.
REPORTING_CLOCK = datetime(2025, 1, 1, 12)


def sandbox(
    spark: SparkSession, data_dir: str, clock: datetime = REPORTING_CLOCK
) -> Site:
    """Create an isolated ``Site`` for a single query."""
    return Site.sandbox(spark, data_dir, clock=clock)
