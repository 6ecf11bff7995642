"""Column selection, row validation and data quality audits for the typed tables."""

from pyspark.sql import DataFrame, SparkSession

from flowglass.operators import columns, quality
from flowglass.operators.lines import get_non_blank_data_lines, with_flow_columns
from flowglass.operators.quality import FLOW_RULES, RECORD_RULES
from flowglass.plans import sql
from flowglass.schema import DATA_COLUMNS, MEASURE_COLUMNS
from flowglass.sources.tables import load_table

_RANGE_FILTER_COLUMNS = "flow_id, destination_port, total_length_of_fwd_packets, total_length_of_bwd_packets"


def columns_by_name_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``flow_id`` and the flow columns whose names contain ``destination``."""
    return columns.select_matching(
        load_table(spark, data_dir, "flows"), "destination", keep=["flow_id"]
    )


COLUMNS_BY_NAME_PATTERN_SQL = "SELECT flow_id, COLUMNS('(?i)destination') FROM flows"


def select_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each flow's TCP flag counts by matching column names against a regular expression."""
    return columns.select_matching(
        load_table(spark, data_dir, "flows"), "_flag_count$", keep=["flow_id"]
    )


SELECT_MATCHING_SQL = "SELECT flow_id, COLUMNS('_flag_count$') FROM flows"


def select_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first and last data columns of the flows table by position."""
    return columns.select_positions(
        load_table(spark, data_dir, "flows").selectExpr(*DATA_COLUMNS), [1, -1]
    )


SELECT_POSITIONS_SQL = "SELECT destination_port, label FROM flows"


def select_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each CSV line's label, with its port and duration cast to integers (null if invalid)."""
    lines = get_non_blank_data_lines(load_table(spark, data_dir, "flow_csv_lines"))
    parsed_df = with_flow_columns(
        lines, columns=["destination_port", "flow_duration", "label"]
    )
    column_specs = {
        "line_id": ("line_id", "bigint"),
        "label": ("label", "string"),
        "port": ("destination_port", "bigint"),
        "duration": ("flow_duration", "bigint"),
    }
    return columns.select_typed(parsed_df, column_specs)


SELECT_TYPED_SQL = f"""
SELECT line_id, coalesce(f[79], '') AS label, {sql.parse_integer("f[1]")} AS port, {sql.parse_integer("f[2]")} AS duration
FROM (SELECT line_id, {sql.split_csv_fields()} AS f FROM flow_csv_lines WHERE {sql.NON_BLANK_DATA_LINE_PREDICATE})
"""


def valid_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows that have a label, a duration and a port in 0..65535."""
    valid_df = quality.filter_valid_flows(load_table(spark, data_dir, "flows"))
    return valid_df.select("flow_id", "label", "destination_port", "flow_duration")


VALID_FLOWS_SQL = f"SELECT flow_id, label, destination_port, flow_duration FROM flows WHERE {sql.VALID_FLOW_PREDICATE}"


def flow_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid flows with an ``is_malicious`` flag, the input to the benign versus malicious analyses."""
    return quality.flag_malicious(valid_flows(spark, data_dir))


FLOW_VALIDATION_SQL = (
    f"SELECT *, {sql.IS_MALICIOUS_EXPR} AS is_malicious FROM ({VALID_FLOWS_SQL})"
)


def flag_malicious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``is_malicious`` flag to every flow. Unlabelled flows are treated as not malicious."""
    return quality.flag_malicious(
        load_table(spark, data_dir, "flows").select("flow_id", "label")
    )


FLAG_MALICIOUS_SQL = f"SELECT flow_id, label, coalesce({sql.IS_MALICIOUS_EXPR}, 0) AS is_malicious FROM flows"


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connection records whose protocol, service and flag are all non-null and non-empty."""
    records = load_table(spark, data_dir, "service_records").select(
        "record_id", *RECORD_RULES.required
    )
    return records.filter(quality.all_non_empty(records, RECORD_RULES.required))


FILTER_NON_EMPTY_SQL = """
SELECT record_id, protocol_type, service, flag FROM service_records
WHERE protocol_type <> '' AND service <> '' AND flag <> ''
"""


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows whose port and byte totals are non-negative."""
    flows = load_table(spark, data_dir, "flows").select("flow_id", *FLOW_RULES.limits)
    return flows.filter(quality.non_negative(FLOW_RULES.limits))


FILTER_NON_NEGATIVE_SQL = f"""
SELECT {_RANGE_FILTER_COLUMNS} FROM flows
WHERE destination_port >= 0 AND total_length_of_fwd_packets >= 0 AND total_length_of_bwd_packets >= 0
"""


def filter_upper_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows whose port and byte totals are within plausible upper bounds."""
    flows = load_table(spark, data_dir, "flows").select("flow_id", *FLOW_RULES.limits)
    return flows.filter(quality.all_within_limits(FLOW_RULES.limits))


FILTER_UPPER_BOUNDS_SQL = f"""
SELECT {_RANGE_FILTER_COLUMNS} FROM flows
WHERE destination_port <= 1e6 AND total_length_of_fwd_packets <= 1e8 AND total_length_of_bwd_packets <= 1e8
"""


def filter_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude connection records whose string columns contain the test traffic marker."""
    records = load_table(spark, data_dir, "service_records").select(
        "record_id", *RECORD_RULES.searched
    )
    return records.filter(
        quality.none_contain_word(RECORD_RULES.searched, RECORD_RULES.test_marker)
    )


FILTER_TEST_ROWS_SQL = """
SELECT record_id, protocol_type, service, flag, label FROM service_records
WHERE concat_ws(' ', protocol_type, service, flag, label) NOT ILIKE '%test%'
"""


def exclude_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude flows with destination port 0, keeping those with a null port."""
    return quality.exclude_matching(
        load_table(spark, data_dir, "flows").select("flow_id", "destination_port")
    )


EXCLUDE_MATCHING_SQL = "SELECT flow_id, destination_port FROM flows WHERE destination_port IS DISTINCT FROM 0"


def quality_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connection records that fail each quality rule, and those that fail only that rule."""
    return quality.audit_rules(
        load_table(spark, data_dir, "service_records"), RECORD_RULES
    )


QUALITY_RULE_AUDIT_SQL = """
WITH fails AS (
    SELECT (protocol_type <> '' AND service <> '' AND flag <> '') IS NOT TRUE AS valid_key,
        (duration >= 0 AND src_bytes >= 0 AND dst_bytes >= 0) IS NOT TRUE AS non_negative,
        (duration <= 1e6 AND src_bytes <= 1e8 AND dst_bytes <= 1e8) IS NOT TRUE AS reasonable_range,
        concat_ws(' ', protocol_type, service, flag, label) ILIKE '%test%' AS not_test,
        valid_key::INTEGER + non_negative::INTEGER + reasonable_range::INTEGER + not_test::INTEGER AS broken,
        broken > 0 AS all_rules
    FROM service_records)
""" + " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, count(*) AS checked_rows, count(*) FILTER ({rule}) AS failed_rows,
        count(*) FILTER ({rule} AND broken = 1) AS failed_alone FROM fails"""
    for rule in (
        "valid_key",
        "non_negative",
        "reasonable_range",
        "not_test",
        "all_rules",
    )
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and data columns of the flows table."""
    return quality.table_shape(
        load_table(spark, data_dir, "flows").selectExpr(*DATA_COLUMNS)
    )


TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, 79 AS column_count FROM flows"


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, NaN and infinite values in each data column of the flows table."""
    return quality.count_missing_values(load_table(spark, data_dir, "flows"))


def _build_missing_values_sql(
    table: str, numeric_columns: tuple[str, ...], string_columns: tuple[str, ...]
) -> str:
    blank_expr = (
        f"count(*) FILTER (regexp_full_match({{0}}, '{sql.WHITESPACE_PATTERN}*'))"
    )
    non_finite_exprs = (
        "count(*) FILTER (isnan({0}::DOUBLE)), count(*) FILTER (isinf({0}::DOUBLE))"
    )
    count_templates = dict.fromkeys(
        numeric_columns, f"0, {non_finite_exprs}"
    ) | dict.fromkeys(string_columns, f"{blank_expr}, 0, 0")
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*), count(*) - count({name}), {template.format(name)} FROM {table}"
        for name, template in count_templates.items()
    )
    return f"FROM ({union_sql}) profile(column_name, total_rows, null_count, blank_count, nan_count, infinite_count)"


MISSING_VALUE_PROFILE_SQL = _build_missing_values_sql(
    "flows", MEASURE_COLUMNS, ("label",)
)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and blank values in the connection record columns checked by the quality rules."""
    records = load_table(spark, data_dir, "service_records")
    return quality.count_missing_values(
        records, (*RECORD_RULES.limits, *RECORD_RULES.searched)
    )


MISSING_PROFILE_SQL = _build_missing_values_sql(
    "service_records",
    ("duration", "src_bytes", "dst_bytes"),
    ("protocol_type", "service", "flag", "label"),
)


def flow_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-column consistency violations, with one row per flow and failed check."""
    return quality.find_consistency_violations(load_table(spark, data_dir, "flows"))


FLOW_CONSISTENCY_AUDIT_SQL = """
WITH rates AS (
    SELECT *, (total_length_of_fwd_packets::DOUBLE + total_length_of_bwd_packets) * 1e6 / flow_duration AS bytes_s,
        (total_fwd_packets::DOUBLE + total_backward_packets) * 1e6 / flow_duration AS packets_s
    FROM flows WHERE flow_duration > 0)
SELECT flow_id, 'negative_duration' AS check_name, file_id FROM flows WHERE flow_duration < 0
UNION ALL SELECT flow_id, 'byte_rate', file_id FROM rates WHERE abs(flow_bytes_s - bytes_s) > 0.001 * abs(bytes_s)
UNION ALL SELECT flow_id, 'packet_rate', file_id FROM rates
    WHERE abs(flow_packets_s - packets_s) > 0.001 * abs(packets_s)
UNION ALL SELECT flow_id, 'header_copy', file_id FROM flows WHERE fwd_header_length <> fwd_header_length_2
UNION ALL SELECT flow_id, 'length_order', file_id FROM flows WHERE min_packet_length > max_packet_length
"""


def repeated_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flows and count the distinct labels in each group to expose label conflicts."""
    return quality.find_duplicate_flows(load_table(spark, data_dir, "flows"))


REPEATED_FLOWS_SQL = f"""
SELECT min(flow_id) AS first_flow_id, count(*) AS copies, count(DISTINCT file_id) AS file_count,
    count(DISTINCT label) AS label_count
FROM flows GROUP BY {", ".join(MEASURE_COLUMNS)} HAVING copies > 1
"""
