"""Skew-resistant running aggregates and lag, for keys with too many rows for one task.

A standard window sorts all rows of a key in a single task. These helpers split each key into blocks of nearby
positions and apply the window within each block. Only one or two rows per block are shuffled together to propagate
results across block boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    block_bits: Sequence[int],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the rows with the same key and a smaller ``position_col``.

    ``position_col`` must be an integer column that is unique within the non-null ``keys``. Each block spans
    ``2 ** block_bits[0]`` positions; further ``block_bits`` entries group the blocks recursively to handle very
    sparse positions. Each aggregate in ``sums`` starts at 0 and also adds ``<name>_total``, the sum over all rows
    of the key. Each aggregate in ``maxima`` starts at null.
    """
    maxima = maxima or {}
    block_col = f"_block{len(block_bits)}"
    partition_cols = [*keys, block_col] if block_bits else list(keys)
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = {
        name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
        for name, value in sums.items()
    }
    running_aggs |= {
        name: F.max(value).over(preceding_window) for name, value in maxima.items()
    }
    if not block_bits:
        full_window = preceding_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            running_aggs
            | {
                f"{name}_total": F.sum(value).over(full_window)
                for name, value in sums.items()
            }
        )

    df = df.withColumn(block_col, F.shiftright(position_col, block_bits[0]))
    block_aggs_df = df.groupBy(*partition_cols).agg(
        *(F.sum(value).alias(f"{name}_own") for name, value in sums.items()),
        *(F.max(value).alias(f"{name}_own") for name, value in maxima.items()),
    )
    block_prefix_df = with_preceding_aggregates(
        block_aggs_df,
        keys,
        block_col,
        block_bits[1:],
        sums={f"{name}_carry": F.col(f"{name}_own") for name in sums},
        maxima={f"{name}_carry": F.col(f"{name}_own") for name in maxima},
    ).selectExpr(
        *partition_cols,
        *(f"{name}_carry" for name in running_aggs),
        *(f"{name}_carry_total AS {name}_total" for name in sums),
    )
    combined_aggs = {name: F.expr(f"{name} + {name}_carry") for name in sums}
    combined_aggs |= {name: F.greatest(name, f"{name}_carry") for name in maxima}
    return (
        df.withColumns(running_aggs)
        .join(block_prefix_df, partition_cols, "left")
        .withColumns(combined_aggs)
        .drop(block_col, *(f"{name}_carry" for name in running_aggs))
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    block_id: Column,
    order_cols: Sequence[str],
    wanted: str = "true",
) -> DataFrame:
    """Add each row's ``previous`` row within its key, then filter on the SQL predicate ``wanted``.

    ``previous`` is a struct of ``order_cols`` and is null for a key's first row. It may refer to a row that does not
    match ``wanted``. ``block_id`` must be non-null and split the sort order into contiguous ranges, such as a
    timestamp truncated to the hour.
    """
    lag_expr = f"lag(struct({', '.join(order_cols)}))"
    partition_by = ", ".join(keys)
    order_by = ", ".join(order_cols)
    block_window = f"OVER (PARTITION BY {partition_by}, _block ORDER BY {order_by})"
    # The first and last rows of a key's blocks share the null window partition. Other rows stay partitioned by block.
    interior_block_expr = (
        "CASE WHEN _inside IS NOT NULL AND NOT _is_last THEN _block END"
    )
    boundary_window = (
        f"OVER (PARTITION BY {partition_by}, {interior_block_expr} ORDER BY {order_by})"
    )
    return (
        df.withColumn("_block", block_id)
        .selectExpr(
            "*",
            f"{lag_expr} {block_window} AS _inside",
            f"lead(_block) {block_window} IS NULL AS _is_last",
        )
        .where(f"_is_last OR ({wanted})")
        .selectExpr(
            "* EXCEPT (_block, _inside, _is_last)",
            f"coalesce(_inside, {lag_expr} {boundary_window}) AS previous",
        )
        .where(wanted)
    )
