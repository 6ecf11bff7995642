"""Exact-size uniform sampling that is independent of input order and partitioning.

Each row's unique, non-null key is hashed with the seed to a score, and the lowest-scoring rows form the sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flowglass.functions.wide import quoted
from flowglass.operators.joins import join_lookup
from flowglass.operators.ordering import get_top_k_per_group
from flowglass.workspace import materialize, snapshot

SAMPLE_SIZE = 1000
SEED = 42
# Up to this sample size, each task computes a local top-k and the sampled keys are inlined in an IN filter.
MAX_TOP_ROWS = 10_000


def _draw(seed: int, *keys: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def sample_in_one_pass(
    df: DataFrame, keys: Sequence[str], size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all if fewer. Suits text sources, which need a full scan."""
    sort_keys = [_draw(seed, *keys), *keys]
    if size <= MAX_TOP_ROWS:
        return df.orderBy(*sort_keys).limit(size)
    return get_top_k_per_group(df, sort_keys, size, name="_place").drop("_place")


def sample_exact(
    df: DataFrame, key: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample a columnar table: run :func:`sample_in_one_pass` on the key column, then fetch the matching rows.

    Integer keys are fetched with a pushed-down filter, so the scan can skip data that contains none of them.
    """
    sampled_keys = sample_in_one_pass(df.select(key), [key], size, seed)
    if size > MAX_TOP_ROWS or not isinstance(df.schema[key].dataType, IntegralType):
        return materialize(join_lookup(df, sampled_keys, [key], "left_semi"))
    keys_sql = ", ".join(str(row[key]) for row in sampled_keys.collect())
    return materialize(
        df.filter(f"{quoted(key)} IN ({keys_sql})" if keys_sql else "false")
    )


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows per group, or all if fewer, and add the group size as ``group_rows``.

    Only rows scoring below a cutoff are sorted. It is raised if too few qualify, so it never affects the result.
    """
    group_sizes = df.groupBy(*by).agg(F.count("*").alias("group_rows"))
    group_sizes = snapshot(
        group_sizes, expected=F.zeroifnull(F.sum(F.least("group_rows", F.lit(size))))
    )
    scored = join_lookup(df, group_sizes, by).withColumn("_draw", _draw(seed, key))
    target_candidates = 2.0 * size + 32
    while True:
        candidates = scored.filter(
            F.col("_draw") * F.col("group_rows") < target_candidates
        )
        sample = snapshot(
            get_top_k_per_group(candidates, ["_draw", key], size, by, "_place").drop(
                "_draw", "_place"
            )
        )
        if sample.rows >= group_sizes.metrics["expected"]:
            return sample.frame
        target_candidates *= 8
