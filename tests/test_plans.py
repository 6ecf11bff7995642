"""Check each query's results against its reference SQL and inspect its physical plan."""

import pytest

from flowglass.plans import catalog
from flowglass.workspace import materialize
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.failures import losing_shuffle_output
from tests.recording import UNSCALABLE_OPERATORS, recording

QUERIES = catalog()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_scalable_plan(
    spark, awkward_dir, as_if_large, tmp_path, name
):
    with recording(spark, tmp_path) as recorded:
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir),
            get_reference_sql(QUERIES[name]),
            awkward_dir,
        )
    assert (
        "Scan parquet" in recorded.steps()
        and not recorded.steps() & UNSCALABLE_OPERATORS
    )


def test_plan_check_detects_operators_upstream_of_checkpoint(
    spark, as_if_large, tmp_path
):
    with recording(spark, tmp_path) as recorded:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert recorded.steps() & UNSCALABLE_OPERATORS


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("traffic_summary_job", 1),
        ("cluster_discovery_job", 0),
        ("csv_type_inference", 79),
        ("quality_rule_audit", 5),
        ("missing_value_profile", 79),
        ("measure_class_correlation", 78),
        ("measure_class_separation", 78),
        ("measure_correlation_matrix", 3003),
        ("measure_principal_components", 0),
        ("approx_distinct_profile", 79),
        ("sorted_port_label_extract", 0),
        ("sample_per_label", 0),
        ("delivery_upsert", 0),
        ("cluster_components", 0),
        ("cluster_hub_scores", 0),
        ("duration_port_core", 0),
        ("duration_port_communities", 0),
        ("malicious_flow_detector", 0),
        ("malicious_odds_model", 11),
        ("stream_thresholded_edges", 0),
    ],
)
def test_empty_tables_return_expected_row_count(spark, empty_dir, name, rows):
    assert len(QUERIES[name](spark, empty_dir).collect()) == rows


@pytest.mark.parametrize(
    "name", ["thresholded_edges", "duration_threshold_sweep", "convert_delimiter"]
)
def test_matches_sql_after_shuffle_output_loss(spark, data_dir, as_if_large, name):
    with losing_shuffle_output(spark):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    QUERIES["class_summary"](spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<destination_port:bigint,flow_duration:bigint,label:string>"
        in plan
    )
    assert "LessThanOrEqual(destination_port,65535)" in plan
    QUERIES["filter_upper_bounds"](spark, data_dir).explain("formatted")
    assert "LessThanOrEqual(destination_port,1000000)" in capsys.readouterr().out


def test_sampling_scans_only_key_column_and_fetches_rows_with_pushed_filter(
    spark, data_dir, tmp_path
):
    with recording(spark, tmp_path) as recorded:
        QUERIES["exact_size_sample"](spark, data_dir)
    scans = [
        node["metadata"]
        for node in recorded.nodes()
        if node["nodeName"].startswith("Scan parquet")
    ]
    assert {
        scan["ReadSchema"]
        for scan in scans
        if "In(flow_id" not in scan["PushedFilters"]
    } == {"struct<flow_id:bigint>"}
