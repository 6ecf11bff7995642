"""Data quality rules for filtering rows, and audits that report the violations."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.functions import flows as flow
from flowglass.functions import text
from flowglass.functions.numbers import (
    matches_numeric_condition,
    is_finite,
    parse_decimal,
)
from flowglass.functions.times import MICROS_PER_SECOND
from flowglass.functions.wide import name_at, quoted
from flowglass.operators.columns import build_index_range, with_expensive_columns
from flowglass.operators.joins import join_lookup
from flowglass.operators.lines import with_fields
from flowglass.schema import (
    BACKWARD_BYTES,
    BENIGN,
    DATA_COLUMNS,
    FORWARD_BYTES,
    MEASURE_COLUMNS,
    COLUMN_POSITIONS,
)

# Maximum relative difference between a stored rate and the rate recomputed from the totals.
RATE_TOLERANCE = 0.001


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_non_empty(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return true where no column is null or an empty string. Whitespace does not count as empty."""
    dtypes = dict(df.dtypes)
    return all_of(
        F.col(name) != "" if dtypes[name] == "string" else F.col(name).isNotNull()
        for name in columns
    )


def non_negative(columns: Iterable[str]) -> Column:
    """Return true where every column is a non-negative number. Nulls, NaN and non-numeric strings fail."""
    return all_of(
        matches_numeric_condition(
            F.col(name), lambda number: (number >= 0) & ~F.isnan(number)
        )
        for name in columns
    )


def all_within_limits(limits: Mapping[str, float]) -> Column:
    """Return true where every column is at or below its limit. Nulls, NaN and non-numeric strings fail."""
    return all_of(
        matches_numeric_condition(F.col(name), partial(operator.ge, limit))
        for name, limit in limits.items()
    )


def none_contain_word(columns: Iterable[str], word: str) -> Column:
    """Return true where none of the string columns contains ``word``, ignoring case. Nulls pass."""
    return ~text.contains_word(F.concat_ws(text.TAB, *columns), word)


@dataclass(frozen=True)
class QualityRules:
    """Row-level rules: required columns, numeric ranges from 0 to a limit, and a marker for test traffic."""

    required: Sequence[str]
    limits: Mapping[str, float]
    searched: Sequence[str]
    test_marker: str = "test"

    def checks(self, df: DataFrame) -> dict[str, Column]:
        """Return each rule's predicate by name. A row passes a rule only if the predicate is true."""
        return {
            "valid_key": all_non_empty(df, self.required),
            "non_negative": non_negative(self.limits),
            "reasonable_range": all_within_limits(self.limits),
            "not_test": none_contain_word(self.searched, self.test_marker),
        }


FLOW_RULES = QualityRules(
    required=("flow_duration", "total_fwd_packets", "total_backward_packets"),
    limits={
        "destination_port": 1_000_000,
        FORWARD_BYTES: 100_000_000,
        BACKWARD_BYTES: 100_000_000,
    },
    searched=("label",),
)
RECORD_RULES = QualityRules(
    required=("protocol_type", "service", "flag"),
    limits={"duration": 1_000_000, "src_bytes": 100_000_000, "dst_bytes": 100_000_000},
    searched=("protocol_type", "service", "flag", "label"),
)


def quality_filter(df: DataFrame, rules: QualityRules = FLOW_RULES) -> DataFrame:
    """Keep the rows that pass every rule. Supports streaming DataFrames."""
    return df.filter(all_of(rules.checks(df).values()))


def filter_lines_by_rules(
    lines: DataFrame, rules: QualityRules = FLOW_RULES, delimiter: str = text.TAB
) -> DataFrame:
    """Keep the raw flow lines that pass every rule, unchanged. The whole line is searched for the test marker."""
    fields = {
        name: text.field_at(F.col("fields"), COLUMN_POSITIONS[name])
        for name in (*rules.required, *rules.limits)
    }
    fields |= {
        name: parse_decimal(fields[name], padding=r"\s") for name in rules.limits
    }
    split_lines = with_fields(
        lines, delimiter, first=max(COLUMN_POSITIONS[name] for name in fields)
    )
    valid_lines = quality_filter(
        with_expensive_columns(split_lines, **fields),
        replace(rules, searched=("line_text",)),
    )
    return valid_lines.select(*lines.columns)


def audit_rules(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Count checked rows, failed rows and rows that fail no other rule, per rule and for ``all_rules``."""
    checks = rules.checks(df)
    failure_counts = df.groupBy(
        *(
            (~F.coalesce(check, F.lit(False))).alias(name)
            for name, check in checks.items()
        )
    ).count()
    failed_rule_count = sum(F.col(name).cast("int") for name in checks)

    def count_rows(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def summarize_rule(name: str, is_violation: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rule_name"),
            count_rows(F.lit(True)).alias("checked_rows"),
            count_rows(is_violation).alias("failed_rows"),
            count_rows(is_violation & (failed_rule_count == 1)).alias("failed_alone"),
        )

    summaries = [
        *(summarize_rule(name, F.col(name)) for name in checks),
        summarize_rule("all_rules", failed_rule_count > 0),
    ]
    return failure_counts.agg(F.array(*summaries).alias("verdicts")).select(
        F.inline("verdicts")
    )


def filter_valid_flows(
    df: DataFrame,
    label_col: str = "label",
    port_col: str = "destination_port",
    duration_col: str = "flow_duration",
) -> DataFrame:
    """Keep the flows that have a label, a duration and a port in 0..65535."""
    return df.filter(
        flow.is_valid_flow(F.col(label_col), F.col(port_col), F.col(duration_col))
    )


def flag_malicious(
    df: DataFrame, label_col: str = "label", benign_label: str = BENIGN
) -> DataFrame:
    """Add ``is_malicious``: 0 if the label is null or exactly ``benign_label``, otherwise 1."""
    return df.withColumn(
        "is_malicious", F.zeroifnull(flow.is_malicious(F.col(label_col), benign_label))
    )


def filter_labelled_flows(df: DataFrame) -> DataFrame:
    """Keep the flows with a non-null label and add ``is_malicious``."""
    return flag_malicious(df.filter("label IS NOT NULL"))


def exclude_matching(
    df: DataFrame, column: str = "destination_port", pattern: str = r"\A\s*0\z"
) -> DataFrame:
    """Drop rows whose value, as a string, matches ``pattern`` (by default, flows to port 0). Nulls are kept."""
    return df.filter(~text.as_text(F.col(column)).rlike(pattern))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def count_missing_values(
    df: DataFrame, columns: Sequence[str] = DATA_COLUMNS
) -> DataFrame:
    """Count the null, blank, NaN and infinite values in each column."""
    is_string = {name: dtype == "string" for name, dtype in df.dtypes}
    # Encode strings as doubles so all columns fit in one array: null if null, NaN if blank, otherwise 0.
    to_double_templates = {
        True: r"IF({0} RLIKE r'\S', 0, length({0}) * double('NaN'))",
        False: "double({0})",
    }
    values_sql = ", ".join(
        to_double_templates[is_string[name]].format(quoted(name)) for name in columns
    )
    values = df.selectExpr(f"posexplode(array({values_sql})) AS (index, value)")
    # Drop valid values before aggregating, except in the first column, which provides the row count.
    invalid_predicate = "value IS NULL OR abs(value) >= double('Infinity')"
    values_to_count = values.filter(f"index = 0 OR {invalid_predicate}").selectExpr(
        "*", "1 AS rows"
    )
    profile = (
        values_to_count.union(
            build_index_range(df.sparkSession, len(columns)).selectExpr(
                "index", "0D", "0"
            )
        )
        .groupBy("index")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr("count_if(value IS NULL) AS null_count"),
            F.expr("count_if(isnan(value)) AS nans"),
            F.expr("count_if(abs(value) = double('Infinity')) AS infinite_count"),
        )
    )
    is_string_index = F.col("index").isin(
        [index for index, name in enumerate(columns) if is_string[name]]
    )
    return profile.select(
        name_at(columns, F.col("index")).alias("column_name"),
        F.expr("max(rows) OVER () AS total_rows"),
        "null_count",
        F.when(is_string_index, F.col("nans")).otherwise(0).alias("blank_count"),
        F.when(is_string_index, 0).otherwise(F.col("nans")).alias("nan_count"),
        "infinite_count",
    )


def find_consistency_violations(flows: DataFrame) -> DataFrame:
    """Return one row per flow and failed consistency check. Checks with a null input are skipped."""
    duration = F.col("flow_duration")

    def has_rate_mismatch(rate_col: str, forward_col: str, backward_col: str) -> Column:
        rate = F.col(rate_col)
        expected = F.try_divide(
            (F.col(forward_col).cast("double") + F.col(backward_col))
            * MICROS_PER_SECOND,
            duration,
        )
        exceeds_tolerance = ~is_finite(rate) | (
            F.abs(rate - expected) > RATE_TOLERANCE * F.abs(expected)
        )
        return (duration > 0) & expected.isNotNull() & exceeds_tolerance

    checks = {
        "negative_duration": duration < 0,
        "byte_rate": has_rate_mismatch("flow_bytes_s", FORWARD_BYTES, BACKWARD_BYTES),
        "packet_rate": has_rate_mismatch(
            "flow_packets_s", "total_fwd_packets", "total_backward_packets"
        ),
        "header_copy": F.col("fwd_header_length") != F.col("fwd_header_length_2"),
        "length_order": F.col("min_packet_length") > F.col("max_packet_length"),
    }
    failed_checks = F.array(
        *(F.when(is_violation, name) for name, is_violation in checks.items())
    )
    return flows.select(
        "flow_id", F.explode(failed_checks).alias("check_name"), "file_id"
    ).filter("check_name IS NOT NULL")


def find_duplicate_flows(
    flows: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return one row per group of flows with identical measures, with its row, file and label counts.

    A hash prefilters the many flows that occur only once. The remaining candidates are grouped by the
    measure values themselves, so hash collisions never produce false duplicates.
    """
    measures_sql = ", ".join(map(quoted, measures))
    hashed_flows = flows.selectExpr(
        "flow_id",
        "file_id",
        "label",
        f"xxhash64({measures_sql}) AS mark",
        f"struct({measures_sql}) AS content",
    )
    duplicate_hashes = (
        hashed_flows.groupBy("mark").count().filter("count > 1").select("mark")
    )
    groups = join_lookup(hashed_flows, duplicate_hashes, ["mark"], "left_semi").groupBy(
        "content"
    )
    return (
        groups.agg(
            F.min("flow_id").alias("first_flow_id"),
            F.count("*").alias("copies"),
            F.count_distinct("file_id").alias("file_count"),
            F.count_distinct("label").alias("label_count"),
        )
        .filter("copies > 1")
        .drop("content")
    )
