"""Common interface for reading text files from a landing zone."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from feedwright.scale.lookup import CheckpointedTable

IS_RECORD_SQL = "line_no > header_count AND line_no <= line_count - footer_count"


class LandingZone(ABC):
    """Base class for sources of text files and their lines.

    ``files`` is the file listing: ``file_id``, ``folder``, ``file_name`` and ``modified_at``. Methods take the
    selected files as rows with a ``file_id`` and pass their other columns through. A file selected twice (e.g. for
    two targets) is read once and its lines are returned twice. No method loads an entire file into a single task.
    """

    files: DataFrame

    @abstractmethod
    def sizes(self) -> DataFrame:
        """Return ``files`` with a ``size_bytes`` column."""

    @abstractmethod
    def line_counts(self, selected_files: DataFrame) -> DataFrame:
        """Return the selected files with a ``line_count`` column, which is 0 for empty files."""

    @abstractmethod
    def first_lines(self, selected_files: DataFrame, num_lines: int = 1) -> DataFrame:
        """Return the first ``num_lines`` lines of each selected file as ``line_no`` (one-based) and ``line``."""

    @abstractmethod
    def lines(self, selected_files: CheckpointedTable) -> DataFrame:
        """Return every ``line`` of the selected files with ``line_pos``, a sort key that may have gaps."""

    @abstractmethod
    def numbered_lines(self, selected_files: CheckpointedTable) -> DataFrame:
        """Return ``lines`` with a consecutive, one-based ``line_no`` and the file's ``line_count``."""

    @abstractmethod
    def records(self, selected_files: CheckpointedTable) -> DataFrame:
        """Return ``lines`` excluding each file's first ``header_count`` and last ``footer_count`` lines.

        Both counts are columns of ``selected_files``.
        """

    def with_line_numbers(
        self, lines_df: DataFrame, selected_files: CheckpointedTable
    ) -> DataFrame:
        """Add ``line_no`` to a small subset of the selected files' lines."""
        numbered_df = self.numbered_lines(selected_files.distinct("file_id")).select(
            "file_id", "line_pos", "line_no"
        )
        return lines_df.join(numbered_df, ["file_id", "line_pos"])

    def counted(
        self, selected_files: DataFrame, separately_read_files: DataFrame
    ) -> LandingZone:
        """Return a landing zone that can read the selected files repeatedly without recomputing line counts.

        Each folder containing a file in ``separately_read_files`` can then be read without scanning the others.
        """
        return self

    def without_unreadable(
        self, selected_files: CheckpointedTable
    ) -> tuple[LandingZone, DataFrame]:
        """Return a landing zone that excludes unreadable selected files, and those files with their ``fault``."""
        return self, selected_files.frame.limit(0).selectExpr("*", "'' AS fault")
