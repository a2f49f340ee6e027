"""Running totals and row numbers that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from landgauge.execution import materialize


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], amount: str
) -> DataFrame:
    """Add the sum of ``amount`` over the group's preceding rows (``total_before``) and all its rows (``group_total``).

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned evenly, so a large
    group spans many partitions and only one subtotal per group and partition is accumulated sequentially.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    keys = ", ".join(group_by)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        partitioned.groupBy(*group_by, "range_no")
        .agg(expr(f"sum({amount}) AS subtotal"))
        .selectExpr(
            *group_by,
            "range_no",
            f"coalesce(sum(subtotal) OVER (PARTITION BY {keys} ORDER BY range_no {frame}), 0) AS range_start",
            f"sum(subtotal) OVER (PARTITION BY {keys}) AS group_total",
        )
    )
    local_total = f"sum({amount}) OVER (PARTITION BY {keys}, range_no ORDER BY {', '.join(order_by)} {frame})"
    return partitioned.join(offsets, [*group_by, "range_no"]).selectExpr(
        *df.columns,
        f"range_start + coalesce({local_total}, 0) AS total_before",
        "group_total",
    )


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group as ``output_col``, along with the ``group_size``."""
    numbered = with_running_total(df, group_by, order_by, "1L")
    return numbered.withColumnsRenamed(
        {"total_before": output_col, "group_total": "group_size"}
    )
