"""Join a large DataFrame to a lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.functions.wide import quoted
from flowglass.workspace import Snapshot, snapshot

SLICES_PER_TASK = 16
MAX_SLICES = 8192
BUCKETS_PER_SLICE = 16


def join_lookup(
    df: DataFrame, lookup: DataFrame | Snapshot, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join that handles skew in ``df``. Join keys must have matching names and types.

    The lookup is materialized to measure its size. A small lookup is broadcast to avoid shuffling ``df``.
    A large one uses a shuffle join, salting hot keys with a hash of each row that excludes non-key float and
    map columns. Rows with identical hashed columns share a salt, so pre-aggregate them or add a unique ID.

    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported lookup join: {how}")
    if not isinstance(lookup, Snapshot):
        lookup = snapshot(lookup)
    if lookup.fits_broadcast:
        return join_null_safe(df, F.broadcast(lookup.frame), on, how)
    return _join_salted(df, lookup.frame, on, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Each key column appears once in the result."""
    key_aliases = {
        key: get_unused_column_name(f"_right_{index}", left, right)
        for index, key in enumerate(on)
    }
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def get_unused_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with a column in any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a salted join: hash the keys into buckets and salt those larger than an even slice of ``df``."""
    spark = df.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_slices = min(SLICES_PER_TASK * num_tasks, MAX_SLICES)
    bucket = F.pmod(F.xxhash64(*map(quoted, on)), F.lit(BUCKETS_PER_SLICE * num_slices))
    bucket_col, num_salts_col, salt_col = (
        get_unused_column_name(name, df, lookup)
        for name in ("_bucket", "_salts", "_salt")
    )
    bucket_sizes = df.groupBy(bucket.alias(bucket_col)).count()
    salt_counts = bucket_sizes.selectExpr(
        bucket_col,
        f"int(ceil({num_slices} * count / sum(count) OVER ())) AS {num_salts_col}",
    )
    # Fewer than ``num_slices`` buckets can exceed one slice, which bounds the data collected and broadcast.
    hot_buckets = F.broadcast(
        spark.createDataFrame(salt_counts.filter(f"{num_salts_col} > 1").toArrow())
    )

    def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        bucketed = input_df.withColumn(bucket_col, bucket).join(
            hot_buckets, bucket_col, "left"
        )
        bucketed = bucketed.withColumn(
            num_salts_col, F.coalesce(num_salts_col, F.lit(1))
        )
        return bucketed.selectExpr(
            *map(quoted, input_df.columns), f"{salt_expr} AS {salt_col}"
        )

    # Force a sort-merge join: the lookup is known to be too large to broadcast, whatever Spark estimates.
    replicated_lookup = with_salt(
        lookup, f"explode(sequence(0, {num_salts_col} - 1))"
    ).hint("merge")
    # Salts must be deterministic across task retries, so exclude floats, whose sums can vary when recomputed.
    # Maps cannot be hashed.
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if name in on or not (dtype in ("double", "float") or "map<" in dtype)
    ]
    salted_df = with_salt(
        df, f"pmod(hash({', '.join(map(quoted, hash_cols))}), {num_salts_col})"
    )
    return join_null_safe(salted_df, replicated_lookup, [*on, salt_col], how).drop(
        salt_col
    )
