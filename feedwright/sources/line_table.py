"""A landing zone backed by two tables: a file listing and a table with one row per line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.scale.lookup import CheckpointedTable
from feedwright.scale.ordered import with_preceding_aggregates
from feedwright.sources.landing import IS_RECORD_SQL, LandingZone

# Line numbers are computed in blocks of 2 ** 20 positions (1 MiB of text if positions are byte offsets).
LINE_BLOCK_BITS = (20,)
# Above this threshold, Spark no longer pushes a rank limit down before the shuffle.
_MAX_RANKED_LINES = 1000


@dataclass(frozen=True)
class LineTableZone(LandingZone):
    """A table-backed landing zone. ``line_rows`` has ``file_id``, ``line_pos`` and ``line``, and may be unsorted."""

    files: DataFrame
    line_rows: DataFrame

    def sizes(self) -> DataFrame:
        sizes_df = self.line_rows.groupBy("file_id").agg(
            F.expr("sum(octet_length(line) + 1L) AS size_bytes")
        )
        return self.files.join(sizes_df, "file_id", "left").fillna({"size_bytes": 0})

    def line_counts(self, selected_files: DataFrame) -> DataFrame:
        counts_df = self.line_rows.groupBy("file_id").agg(
            F.expr("count(*) AS line_count")
        )
        return selected_files.join(counts_df, "file_id", "left").fillna(
            {"line_count": 0}
        )

    def first_lines(self, selected_files: DataFrame, num_lines: int = 1) -> DataFrame:
        """Find the first line positions without scanning the text column, then read only up to the maximum position."""
        top_n_df = _smallest_n_per_key(
            self.line_rows.select("file_id", "line_pos"),
            ["file_id"],
            "line_pos",
            num_lines,
        )
        lookup = CheckpointedTable.of(
            top_n_df.withColumnRenamed("rank", "line_no"), last="max(line_pos)"
        )
        head_df = self.line_rows.where(F.col("line_pos") <= lookup.facts["last"])
        return lookup.attach(
            head_df, ["file_id", "line_pos"], spread_by=["line_pos"]
        ).join(selected_files, "file_id")

    def lines(self, selected_files: CheckpointedTable) -> DataFrame:
        return selected_files.attach(
            self.line_rows, ["file_id"], spread_by=["line_pos"]
        )

    def numbered_lines(self, selected_files: CheckpointedTable) -> DataFrame:
        df = self.lines(selected_files.distinct("file_id"))
        counts_df = with_preceding_aggregates(
            df, ["file_id"], "line_pos", LINE_BLOCK_BITS, sums={"lines": F.lit(1)}
        )
        numbered_df = counts_df.selectExpr(
            *df.columns, "lines + 1 AS line_no", "lines_total AS line_count"
        )
        return selected_files.attach(numbered_df, ["file_id"], spread_by=["line_pos"])

    def records(self, selected_files: CheckpointedTable) -> DataFrame:
        """Compute each file's header and footer boundaries, then filter on them without sorting the lines."""
        num_lines, min_file_id, max_file_id = selected_files.frame.selectExpr(
            "max(greatest(header_count, footer_count, 1))",
            "min(file_id)",
            "max(file_id)",
        ).first()
        if num_lines is None or num_lines > _MAX_RANKED_LINES:
            return (
                self.numbered_lines(selected_files)
                .where(IS_RECORD_SQL)
                .drop("line_no", "line_count")
            )
        # The join implies this range, but an explicit filter lets the scan skip row groups that hold only other files.
        lines_df = self.line_rows.where(
            F.col("file_id").between(min_file_id, max_file_id)
        )
        bounds_df = selected_files.frame.join(
            _get_head_tail_positions(lines_df, num_lines), "file_id"
        ).selectExpr(
            "* EXCEPT (head, tail)",
            "get(head, header_count - 1) AS header_end",
            "get(tail, footer_count - 1) AS footer_start",
        )
        return (
            selected_files.derive(bounds_df, growth=2)
            .attach(lines_df, ["file_id"], spread_by=["line_pos"])
            .where(
                "(header_count = 0 OR line_pos > header_end) AND (footer_count = 0 OR line_pos < footer_start)"
            )
            .drop("header_end", "footer_start")
        )


def _get_head_tail_positions(lines_df: DataFrame, num_lines: int) -> DataFrame:
    """Return each file's first and last ``num_lines`` positions as ``head`` (ascending) and ``tail`` (descending)."""
    if num_lines == 1:
        return lines_df.groupBy("file_id").agg(
            F.expr("array(min(line_pos)) AS head"),
            F.expr("array(max(line_pos)) AS tail"),
        )
    # The bitwise complement reverses the sort order, so a single pass ranks each file from both ends.
    stacked_df = lines_df.selectExpr(
        "file_id",
        "stack(2, true, line_pos, false, ~line_pos) AS (from_start, distance)",
    )
    return (
        _smallest_n_per_key(
            stacked_df, ["file_id", "from_start"], "distance", num_lines
        )
        .groupBy("file_id")
        .agg(
            F.expr(
                "sort_array(collect_list(distance) FILTER (WHERE from_start)) AS head"
            ),
            F.expr(
                "sort_array(collect_list(~distance) FILTER (WHERE NOT from_start), false) AS tail"
            ),
        )
    )


def _smallest_n_per_key(
    df: DataFrame, keys: list[str], order_column: str, n: int
) -> DataFrame:
    """Return the ``n`` smallest values per key with their ``rank``. Spark applies the limit before the shuffle."""
    if n == 1:
        return df.groupBy(*keys).agg(
            F.min(order_column).alias(order_column), F.lit(1).alias("rank")
        )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order_column))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)
