"""Row numbers, running totals and medians over groups of any size.

A window function processes an entire group in one task. These operators instead range-partition the data,
process each partition independently, and propagate only one subtotal across each partition boundary.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowglass.functions.numbers import floor_divide
from flowglass.operators.joins import join_null_safe
from flowglass.workspace import snapshot

SortOrder = Sequence[Column | str]

MAX_ROWS_PER_EXPLODE = 2_000
MIN_ROWS_PER_BLOCK = 100_000
MAX_ROWS_PER_BLOCK = 4_000_000
# Part file numbers have five digits. Beyond that, the file names would no longer sort in partition order.
MAX_BLOCKS = 100_000


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    values: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each entry in ``values``.

    ``order_by`` should uniquely order the rows within a group, and values must not be null.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitioning.
    partitioned = snapshot(partitioned, last_range=F.max("_range"))
    window = Window.partitionBy("_range", *by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {name: F.sum(value).over(running_window) for name, value in values.items()}
    sums |= {
        f"{name}_total": F.sum(value).over(full_window)
        for name, value in values.items()
    }
    result = partitioned.frame.withColumns(sums)
    if partitioned.metrics["last_range"]:
        # Only a partition's first and last groups can cross a boundary, so at most two rows per partition are broadcast.
        offsets = F.broadcast(_compute_partition_offsets(partitioned.frame, values, by))
        result = join_null_safe(result, offsets, ["_range", *by], "left")
        result = result.withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carried_{name}") for name in sums}
        )
    return result.select(*df.columns, *sums)


def _compute_partition_offsets(
    partitioned: DataFrame, values: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets for the running and group totals of groups that span multiple partitions."""
    subtotals = partitioned.groupBy("_range", *by).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    window = Window.partitionBy(*by)
    return subtotals.select(
        "_range",
        *by,
        F.count("*").over(window).alias("_ranges"),
        *(
            (F.sum(name).over(window.orderBy("_range")) - F.col(name)).alias(
                f"_carried_{name}"
            )
            for name in values
        ),
        *(
            (F.sum(name).over(window) - F.col(name)).alias(f"_carried_{name}_total")
            for name in values
        ),
    ).filter("_ranges > 1")


def with_row_number(
    df: DataFrame, order_by: SortOrder, by: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``."""
    return with_running_totals(df, order_by, {name: F.lit(1)}, by).drop(f"{name}_total")


def get_top_k_per_group(
    df: DataFrame,
    order_by: SortOrder,
    k: int,
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with 1-based row numbers.

    Up to Spark's window group limit threshold, each task keeps only its local top ``k`` rows per group
    before the shuffle. A larger ``k`` falls back to range-partitioned row numbering.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_row_number(df, order_by, by, name)
    else:
        candidates = df if by else df.orderBy(*order_by).limit(k)
        ranked = candidates.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    return ranked.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def repeat_rows_in_order(
    counts: DataFrame,
    order_by: SortOrder,
    count_col: str,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Repeat each row ``count_col`` times, sorted by ``order_by``, with the row number in ``place``.

    This sorts data with many duplicates while shuffling only the distinct rows. Partition n holds the
    n-th block of row numbers, so a row with a very high count is expanded across multiple tasks.
    """
    cumulative = snapshot(
        with_running_totals(counts, order_by, {"_last": F.col(count_col)}),
        rows=F.max("_last"),
    )
    total_rows = cumulative.metrics["rows"] or 1
    rows_per_core = math.ceil(
        total_rows / counts.sparkSession.sparkContext.defaultParallelism
    )
    block_size = rows_per_block or min(
        max(rows_per_core, MIN_ROWS_PER_BLOCK), MAX_ROWS_PER_BLOCK
    )
    block_size = max(block_size, math.ceil(total_rows / MAX_BLOCKS))
    runs = cumulative.frame.withColumn("_first", F.col("_last") - F.col(count_col) + 1)
    blocks = _split_runs(runs, block_size).repartitionById(
        math.ceil(total_rows / block_size), F.col("_piece").cast("int")
    )
    # Spark holds a row's entire explode output in memory, so split long runs before sorting.
    short_runs = _split_runs(blocks, MAX_ROWS_PER_EXPLODE).sortWithinPartitions(
        "_first"
    )
    return short_runs.select(
        F.explode(F.sequence("_first", "_last")).alias("place"),
        *counts.drop(count_col).columns,
    )


def _split_runs(runs: DataFrame, chunk_size: int) -> DataFrame:
    """Split each run of row numbers, ``_first`` to ``_last``, at multiples of ``chunk_size``."""
    first = F.col("_first")
    last = F.col("_last")
    chunk_id = F.col("_piece")
    chunk_ids = F.explode(
        F.sequence(
            floor_divide(first - 1, chunk_size), floor_divide(last - 1, chunk_size)
        )
    )
    bounds = {
        "_first": F.greatest(first, chunk_id * chunk_size + 1),
        "_last": F.least(last, (chunk_id + 1) * chunk_size),
    }
    return runs.withColumn("_piece", chunk_ids).withColumns(bounds)


def compute_exact_medians(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    name: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's ``row_count`` and the count, mean and exact median of its non-null values.

    The statistics are named ``<name>_count``, ``<name>_mean`` and ``<name>_median``. For an even count, the
    two middle values are averaged. Unlike Spark's ``median``, this never holds a group's values in memory.
    If the input is pre-aggregated to one row per group and value, pass its count column as ``weight``.
    """
    keys = (*by, F.col(value_col).alias("_value"))
    counts = (df.select(*keys, weight) if weight else df.groupBy(*keys).count()).toDF(
        *by, "_value", "_rows"
    )
    value = F.col("_value").cast("double")
    non_null_count = F.when(value.isNotNull(), F.col("_rows")).otherwise(0)
    cumulative = with_running_totals(
        counts, ["_value"], {"_through": non_null_count}, by
    )
    midpoint_offset = F.when(
        value.isNotNull(), 2 * F.col("_through") - F.col("_through_total")
    )
    middle_sum = F.min(F.when(midpoint_offset >= 0, value)) + F.min(
        F.when(midpoint_offset > 0, value)
    )
    return cumulative.groupBy(*by).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(non_null_count).alias(f"{name}_count"),
        F.try_divide(F.sum(value * F.col("_rows")), F.sum(non_null_count)).alias(
            f"{name}_mean"
        ),
        (middle_sum / 2).alias(f"{name}_median"),
    )
