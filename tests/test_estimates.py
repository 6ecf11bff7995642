"""Validate sampling, sketches and matrix computations against exact single-machine results."""

import math

import numpy as np
import pandas as pd
import pytest

from flowglass.operators import correlations, sampling, sketches
from flowglass.plans import estimates, frequencies, measures
from flowglass.schema import DATA_COLUMNS, MEASURE_COLUMNS
from tests.builders import read_part_files
from tests.comparison import table_to_rows, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def flows(folder):
    return pd.read_parquet(f"{folder}/flows.parquet")


def rank_error(values, estimate, target_rank):
    """Return the minimum distance between the target rank and any 1-based rank of the estimate."""
    return np.abs(np.flatnonzero(np.sort(values) == estimate) + 1 - target_rank).min()


def select_finite_rows(flows):
    values = flows[list(MEASURE_COLUMNS)].astype(float)
    return values[np.isfinite(values).all(axis=1)]


def test_sample_has_exact_size_is_uniform_and_is_fully_written(
    spark, folder, flows, tmp_path
):
    sampled_ids = [
        row.flow_id
        for row in frequencies.exact_size_sample(spark, folder, str(tmp_path)).collect()
    ]
    assert (
        len(sampled_ids)
        == flows.flow_id.isin(sampled_ids).sum()
        == min(1000, len(flows))
    )
    assert np.mean(np.array(sampled_ids) < flows.flow_id.median()) == pytest.approx(
        0.5, abs=0.07
    )
    [[header, *lines]] = read_part_files(tmp_path / "sample")
    assert (header, len(lines)) == (",".join(DATA_COLUMNS), len(sampled_ids))


def test_line_sample_contains_only_data_lines(spark, data_dir):
    sampled_rows = frequencies.sample_exact(spark, data_dir).collect()
    data_lines = table_to_rows(
        run_sql("FROM flow_csv_lines WHERE line_no > 1", data_dir)
    )
    assert len(set(sampled_rows) & set(data_lines)) == len(sampled_rows) == 1000


def test_sample_depends_on_seed_not_partitioning(spark):
    def collect_sample(df, size=50, seed=1):
        return set(sampling.sample_exact(df, "id", size, seed).collect())

    df = spark.range(5000, numPartitions=1)
    assert (
        collect_sample(df)
        == collect_sample(df.repartition(7))
        != collect_sample(df, seed=2)
    )
    assert collect_sample(df) < collect_sample(df, size=2500)


def test_every_label_is_sampled(spark, folder, flows):
    sample = frequencies.sample_per_label(spark, folder).toPandas()
    label_counts = flows.groupby("label", dropna=False).size()
    groups = sample.groupby("label", dropna=False)
    assert sample.flow_id.is_unique and len(
        sample.merge(flows, on=["flow_id", "label"])
    ) == len(sample)
    assert groups.size().equals(
        label_counts.clip(upper=100)
    ) and groups.label_flows.max().equals(label_counts)


def test_approx_distinct_counts(spark, folder):
    count_exprs = ", ".join(
        f"[count({name}), count(DISTINCT {name})]" for name in DATA_COLUMNS
    )
    [counts] = table_to_rows(run_sql(f"SELECT {count_exprs} FROM flows", folder))
    profile = {
        row.column_name: row[1:]
        for row in estimates.approx_distinct_profile(spark, folder).collect()
    }
    expected = [
        (non_null_count, pytest.approx(distinct_count, rel=0.05))
        for non_null_count, distinct_count in counts
    ]
    assert profile == dict(zip(DATA_COLUMNS, expected))


def test_approx_distinct_counts_with_special_values(spark):
    rows = [
        (value, None, 7)
        for value in (0.0, -0.0, math.nan, -math.nan, math.inf, -math.inf, None)
    ]
    df = spark.createDataFrame(rows, "rate double, unused string, constant int")
    profile_df = sketches.estimate_distinct_counts(df, df.columns)
    assert sorted(profile_df.collect()) == [
        ("constant", 7, 1),
        ("rate", 6, 4),
        ("unused", 0, 0),
    ]


def test_approx_quantiles(spark, folder, flows):
    rows = estimates.approx_label_quantiles(spark, folder).collect()
    expected = {
        (None if pd.isna(label) else label, name): group[name][np.isfinite(group[name])]
        for label, group in flows.groupby("label", dropna=False)
        for name in ("flow_duration", "flow_bytes_s", "flow_packets_s")
    }
    assert len(rows) == 5 * sum(len(values) > 0 for values in expected.values())
    for label, name, percentile, count, estimate in rows:
        assert count == len(expected[label, name])
        assert (
            rank_error(expected[label, name], estimate, percentile * count / 100)
            <= 0.005 * count + 1
        )


def test_approx_medians(spark, folder):
    sql = """
        SELECT flow_duration, list(total_length_of_fwd_packets) FILTER (total_length_of_fwd_packets IS NOT NULL)
        FROM flows GROUP BY flow_duration HAVING count(*) >= 3"""
    payloads = dict(table_to_rows(run_sql(sql, folder)))
    rows = estimates.approx_cluster_medians(spark, folder).collect()
    assert dict(row[:2] for row in rows) == {
        entity: len(values or []) for entity, values in payloads.items()
    }
    for entity, count, estimate in rows:
        assert (estimate is None) == (count == 0)
        assert (
            count == 0
            or rank_error(payloads[entity], estimate, (count + 1) / 2)
            <= 0.01 * count + 0.5
        )


def test_approx_daily_distinct_pairs(spark, folder, flows):
    pairs = flows[["captured_at", "destination_port", "total_fwd_packets"]].dropna()
    days = pairs.pop("captured_at").dt.date

    def approx_distinct(mask):
        return pytest.approx(len(pairs[mask].drop_duplicates()), rel=0.05)

    expected = [
        (
            day,
            sum(days == day),
            approx_distinct(days == day),
            approx_distinct(days <= day),
        )
        for day in sorted(set(days))
    ]
    assert (
        sorted(estimates.approx_daily_distinct_pairs(spark, folder).collect())
        == expected
    )


def test_correlation_matrix(spark, folder, flows):
    finite_rows = select_finite_rows(flows)
    expected_matrix = finite_rows.corr()
    rows = measures.measure_correlation_matrix(spark, folder).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 3003
    for left_col, right_col, count, correlation in rows:
        assert MEASURE_COLUMNS.index(left_col) < MEASURE_COLUMNS.index(
            right_col
        ) and count == len(finite_rows)
        expected = expected_matrix[left_col][right_col]
        assert correlation == (
            None if np.isnan(expected) else pytest.approx(expected, abs=1e-9)
        )


def test_correlation_of_constant_tiny_and_offset_measures(spark):
    columns = ("id", "0.1D AS constant", "id * 1e-20D AS tiny", "1e12D - id AS offset")
    df = spark.range(30_000, numPartitions=5).selectExpr(*columns)
    row_count, matrix = correlations.compute_correlations(df, df.columns)
    assert row_count == 30_000 and list(matrix[0]) == pytest.approx(
        [1, math.nan, 1, -1], nan_ok=True
    )


def test_principal_components_are_the_leading_eigenvectors(spark, folder, flows):
    finite_rows = select_finite_rows(flows)
    matrix = finite_rows.loc[:, finite_rows.nunique() > 1].corr()
    result = measures.measure_principal_components(spark, folder).toPandas()
    vectors = (
        result.pivot(index="measure_name", columns="component", values="loading")
        .loc[matrix.index]
        .to_numpy()
    )
    variances = result.groupby("component").variance_share.max().to_numpy() * len(
        matrix
    )
    assert len(result) == 5 * len(matrix)
    assert variances == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:5])
    assert matrix.to_numpy() @ vectors == pytest.approx(vectors * variances, abs=1e-6)
    assert vectors.T @ vectors == pytest.approx(np.eye(5), abs=1e-6)
