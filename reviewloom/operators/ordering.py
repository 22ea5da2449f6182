"""Ranking and row numbering without moving a whole table or a large group into a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from reviewloom.runtime.session import checkpoint

Order = Sequence[Column | str]


def preview(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows. ``order_by`` is required because a DataFrame has no inherent order."""
    return df.orderBy(*order_by).limit(n)


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the limit in each input partition before the shuffle, so even skewed groups shuffle few rows.
    """
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(col("rank_no") <= k)


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at ``first``.

    Rows are numbered within the range partitions of a distributed sort; only one summary row per partition is
    collected to the driver.
    """
    id_columns = {
        output_col: monotonically_increasing_id(),
        "_range": spark_partition_id(),
    }
    numbered = checkpoint(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        numbered.groupBy("_range").agg(count("*"), F.min(output_col)).collect()
    )
    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    for partition_id, n_rows, min_id in partition_stats:
        offsets[partition_id] = first - min_id
        first += n_rows
    return numbered.withColumn(
        output_col, col(output_col) + lit(offsets)[col("_range")]
    ).drop("_range")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate per-value counts to the non-null value with the highest count; ties go to the smallest value."""
    return F.min(when(isnotnull(value_col), struct(-col(count_col), value_col)))[
        value_col
    ]
