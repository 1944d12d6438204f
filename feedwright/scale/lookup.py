"""Lookup joins that measure the lookup table's size in bytes before deciding whether to broadcast it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from feedwright.functions.sql import identifier
from feedwright.storage import checkpoint_folder

BROADCAST_BYTES_SETTING = "spark.feedwright.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
SINGLE_PARTITION_MAX_BYTES = 4 * 2**20
NUM_SALT_BUCKETS = 4096


@dataclass(frozen=True)
class CheckpointedTable:
    """A checkpointed table with an upper bound on its ``size`` in bytes, and write-time metrics in ``facts``.

    Adaptive query execution would also detect a small table, but only after shuffling the other side of the join.
    When that side holds every line of every file, knowing the size up front avoids the largest shuffle.
    """

    frame: DataFrame
    size: int
    facts: Mapping[str, Any]

    @classmethod
    def of(cls, frame: DataFrame, **metric_exprs: str) -> CheckpointedTable:
        """Checkpoint ``frame``, computing its size, ``rows`` count and the SQL aggregates ``metric_exprs`` in one pass.

        Very small tables are coalesced to one partition so they can be grouped and ranked without a shuffle.
        """
        row_size_expr = " + ".join(
            _size_in_bytes_sql(identifier(field.name), field.dataType)
            for field in frame.schema
        )
        checkpointed_df, metrics = checkpoint_with_metrics(
            frame, rows="count(*)", bytes=f"sum(8L + {row_size_expr})", **metric_exprs
        )
        lookup = cls(checkpointed_df, metrics["bytes"] or 0, metrics)
        return (
            lookup.derive(checkpointed_df.coalesce(1))
            if lookup.small and lookup.size <= SINGLE_PARTITION_MAX_BYTES
            else lookup
        )

    @property
    def small(self) -> bool:
        """Whether the table's size is within the broadcast threshold."""
        return self.size <= int(
            self.frame.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def derive(self, frame: DataFrame, growth: int = 1) -> CheckpointedTable:
        """Wrap a derived ``frame`` that is at most ``growth`` times this table's size. Otherwise, use ``of``."""
        return replace(self, frame=frame, size=self.size * growth)

    def narrow(self, *expressions: str) -> CheckpointedTable:
        """Project to fewer or smaller columns. If too large to broadcast, re-measure in case the projection fits."""
        frame = self.frame.selectExpr(*expressions)
        return self.derive(frame) if self.small else CheckpointedTable.of(frame)

    def select(self, *columns: Column | str) -> CheckpointedTable:
        return self.derive(self.frame.select(*columns))

    def where(self, condition: Column | str) -> CheckpointedTable:
        return self.derive(self.frame.where(condition))

    def distinct(self, *columns: Column | str) -> CheckpointedTable:
        return self.derive(self.frame.select(*columns).distinct())

    def attach(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to this table on ``join_keys`` without shuffling all rows of a hot key into one task.

        A small table is broadcast. Otherwise ``df`` is salted on the ``spread_by`` columns (default: all), and each
        lookup row is replicated only to the salt buckets that occur for its key. Salting is skipped when the join
        keys include ``spread_by``, because the rows are already well distributed.
        """
        join_keys = list(join_keys)
        if self.small:
            return df.join(F.broadcast(self.frame), join_keys, how)
        if spread_by and set(spread_by) <= set(join_keys):
            return df.join(self.frame.hint("merge"), join_keys, how)
        salted_df = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*(spread_by or ["*"])), F.lit(NUM_SALT_BUCKETS))
        )
        salted_lookup_df = self.frame.hint("merge").join(
            salted_df.select(*join_keys, "_salt").distinct(), join_keys
        )
        return salted_df.join(
            salted_lookup_df.hint("merge"), [*join_keys, "_salt"], how
        ).drop("_salt")


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared checkpoint directory so that it survives executor loss."""
    spark = frame.sparkSession
    checkpoint_folder(spark)
    checkpointed_df = frame.checkpoint()
    query_execution = checkpointed_df._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() < 2**63:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the digit count would
    # triple each iteration until planning takes longer than execution, so discard an inflated estimate.
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            query_execution.toRdd(), checkpointed_df._jdf.schema(), False
        ),
        spark,
    )


def checkpoint_with_metrics(
    frame: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the checkpointed ``frame`` and the values of the SQL aggregates ``metric_exprs``, computed in one pass."""
    observation = Observation()
    aggregates = (F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items())
    return (
        checkpoint_dataframe(frame.observe(observation, *aggregates)),
        observation.get,
    )


def _size_in_bytes_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that estimates a value's size in a Spark row: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_in_bytes_sql(
                        f"{expr}.{identifier(f.name)}", f.dataType, depth
                    )
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_in_bytes_sql(f"map_entries({expr})", ArrayType(entry_type), depth)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16 + 8L * greatest(size({expr}), 0)"
    if isinstance(data_type, ArrayType):
        acc, element = f"_total{depth}", f"_item{depth}"
        element_size_expr = _size_in_bytes_sql(
            element, data_type.elementType, depth + 1
        )
        return f"16 + coalesce(aggregate({expr}, 0L, ({acc}, {element}) -> {acc} + {element_size_expr}), 0)"
    return "24" if isinstance(data_type, DecimalType) else "8"
