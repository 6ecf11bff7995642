"""Pieces of DuckDB SQL that the statements beside the queries share."""

from flowglass.schema import MEASURE_COLUMNS

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

LINE_TEXT_EXPR = r"regexp_replace(line_text, '\r$', '')"
NON_BLANK_DATA_LINE_PREDICATE = (
    f"line_no <> 1 AND NOT regexp_full_match(line_text, '{WHITESPACE_PATTERN}*')"
)
TSV_FIELDS_EXPR = f"string_split({LINE_TEXT_EXPR}, chr(9))"

IS_MALICIOUS_EXPR = "(label <> 'BENIGN')::INTEGER"
CAPTURE_DAY_EXPR = "(captured_at AT TIME ZONE 'UTC')::DATE"
VALID_FLOW_PREDICATE = "label IS NOT NULL AND flow_duration IS NOT NULL AND destination_port BETWEEN 0 AND 65535"
QUALITY_FLOW_PREDICATE = """flow_duration IS NOT NULL AND total_fwd_packets IS NOT NULL AND total_backward_packets IS NOT NULL
    AND destination_port BETWEEN 0 AND 1e6 AND total_length_of_fwd_packets BETWEEN 0 AND 1e8
    AND total_length_of_bwd_packets BETWEEN 0 AND 1e8 AND coalesce(label, '') NOT ILIKE '%test%'"""

SIGNIFICANT_EDGES_SUBQUERY = """(
    SELECT flow_id, flow_duration AS entity, label AS token, total_length_of_fwd_packets AS outcome,
        count(*) OVER (PARTITION BY flow_duration) AS cluster_size
    FROM flows QUALIFY cluster_size >= 3)"""

MEASURE_VALUES_SUBQUERY = f"""(
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM (
        SELECT flow_id, label, flow_duration, destination_port, unnest({list(MEASURE_COLUMNS)}) AS measure_name,
            unnest([{", ".join(MEASURE_COLUMNS)}]::DOUBLE[]) AS value
        FROM flows))"""


def split_csv_fields(line: str = LINE_TEXT_EXPR) -> str:
    """The list of a line's unquoted CSV fields."""
    raw = f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    return f"""list_transform({raw}, lambda v: CASE WHEN v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END)"""


def parse_integer(text: str) -> str:
    """Padded digits as a BIGINT, else null."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS BIGINT) END"


def parse_decimal(text: str, padding: str = " ") -> str:
    """A padded decimal number as a DOUBLE, else null."""
    return f"try_cast(regexp_extract({text}, '^{padding}*({NUMBER_PATTERN}){padding}*$', 1) AS DOUBLE)"


def zero_fill(number: str) -> str:
    """A number as a DOUBLE, or 0 unless it is finite."""
    return f"CASE WHEN isfinite(({number})::DOUBLE) THEN ({number})::DOUBLE ELSE 0 END"


def normalize_whitespace(text: str) -> str:
    """Text trimmed, with one space for each run of white space."""
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def moments(name: str, rounded: bool = False) -> str:
    """The mean, population deviation, minimum and maximum of a column."""
    statistics = {
        "mean": ("avg", 3),
        "std": ("stddev_pop", 3),
        "min": ("min", 1),
        "max": ("max", 1),
    }
    return ", ".join(
        (f"round({function}({name}), {decimals})" if rounded else f"{function}({name})")
        + f" AS {name}_{moment}"
        for moment, (function, decimals) in statistics.items()
    )


def aggregate_joined_outcomes(edges: str, count_type: str = "DECIMAL(38, 0)") -> str:
    """Per significant entity, the statistics of the outcomes that are joined to its edges by token."""
    return f"""
WITH edges AS {edges},
links AS (
    SELECT entity, token, count(*) AS edge_count, sum(count(*)) OVER (PARTITION BY entity)::BIGINT AS cluster_size
    FROM edges GROUP BY entity, token QUALIFY cluster_size >= 3),
outcomes AS (SELECT token, outcome, count(*) AS lines FROM edges WHERE isfinite(outcome) GROUP BY ALL),
pairs AS (
    SELECT entity, cluster_size, outcome, sum(edge_count * lines) AS weight,
        sum(weight) OVER (PARTITION BY entity ORDER BY outcome) AS through,
        sum(weight) OVER (PARTITION BY entity) AS total
    FROM links LEFT JOIN outcomes ON links.token IS NOT DISTINCT FROM outcomes.token
    GROUP BY entity, cluster_size, outcome)
SELECT entity, cluster_size, coalesce(sum(weight), 0)::{count_type} AS outcome_count,
    sum(weight * outcome) / sum(weight) AS outcome_mean,
    (min(outcome) FILTER (through >= (total + 1) // 2) + min(outcome) FILTER (through > total // 2)) / 2
        AS outcome_median
FROM pairs GROUP BY entity, cluster_size
"""


VALID_CSV_ROWS_SUBQUERY = f"""(
    SELECT f[79] AS label, {parse_integer("f[1]")} AS port, {parse_integer("f[2]")} AS duration
    FROM (SELECT {split_csv_fields()} AS f FROM flow_csv_lines WHERE line_no <> 1)
    WHERE label <> '' AND duration IS NOT NULL AND port BETWEEN 0 AND 65535)"""

QUALITY_TSV_LINES_SUBQUERY = f"""(
    SELECT * FROM (SELECT *, {TSV_FIELDS_EXPR} AS f FROM flow_tsv_lines WHERE line_no <> 1)
    WHERE f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND line_text NOT ILIKE '%test%'
        AND {parse_decimal("f[1]", WHITESPACE_PATTERN)} BETWEEN 0 AND 1e6
        AND {parse_decimal("f[5]", WHITESPACE_PATTERN)} BETWEEN 0 AND 1e8
        AND {parse_decimal("f[6]", WHITESPACE_PATTERN)} BETWEEN 0 AND 1e8)"""
