"""Ingest raw lines into a typed table: header parsing, type inference, casting and validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowglass.functions import text
from flowglass.functions.numbers import FLOAT_PATTERN, parse_float, parse_integer
from flowglass.functions.text import COMMA
from flowglass.operators.columns import (
    NON_ALPHANUMERIC_PATTERN,
    DEFAULT_COLUMN_NAME,
    build_index_range,
    with_expensive_columns,
)
from flowglass.operators.lines import get_header_lines, with_fields
from flowglass.schema import FIELD_COUNT, MEASURE_TYPES, COLUMN_POSITIONS

# Integers of up to 18 digits always fit in 64 bits, so matches need no overflow check.
_PLAIN_INTEGER_PATTERN = "-?[0-9]{1,18}+"


def _split_header_fields(delimiter: str) -> Column:
    return text.split_fields(F.regexp_replace("line_text", "\\A\ufeff", ""), delimiter)


def parse_header_columns(lines: DataFrame, delimiter: str = COMMA) -> DataFrame:
    """Return one row per file and header field, with its raw, stripped and normalized name.

    Normalized names are snake_case. Duplicates within a file get the suffix ``_n`` on their n-th occurrence.
    """
    names = get_header_lines(lines).select(
        "file_id",
        F.posexplode(_split_header_fields(delimiter)).alias("index", "raw_name"),
    )
    snake_case = F.lower(
        F.btrim(F.regexp_replace("raw_name", NON_ALPHANUMERIC_PATTERN, "_"), F.lit("_"))
    )
    names = names.withColumn(
        "name", F.coalesce(F.nullif(snake_case, F.lit("")), F.lit(DEFAULT_COLUMN_NAME))
    )
    names = names.withColumn(
        "use",
        F.row_number().over(Window.partitionBy("file_id", "name").orderBy("index")),
    )
    return names.select(
        "file_id",
        (F.col("index") + 1).alias("field_position"),
        "raw_name",
        text.strip(F.col("raw_name")).alias("stripped_name"),
        F.concat_ws("_", "name", F.nullif("use", F.lit(1))).alias("column_name"),
    )


def infer_column_types(
    lines: DataFrame, delimiter: str = COMMA, field_count: int = FIELD_COUNT
) -> DataFrame:
    """Infer the narrowest type that fits all values at each field position, and count the values by type.

    ``lines`` must contain only data lines. Lines without exactly ``field_count`` fields are ignored.
    """
    complete_lines = with_fields(lines, delimiter).filter(
        F.size("fields") == field_count
    )
    values = complete_lines.select(F.posexplode("fields").alias("index", "value"))
    value = F.col("value")
    count_cols = ("empty_values", "integer_values", "float_values", "text_values")
    type_code = (
        F.when(F.trim(value) == "", 0)
        .when(
            value.rlike(rf"\A{_PLAIN_INTEGER_PATTERN}\z")
            | parse_integer(value).isNotNull(),
            1,
        )
        .when(value.rlike(rf"\A *+{FLOAT_PATTERN} *+\z"), 2)
        .otherwise(3)
    )
    counts = values.groupBy("index", type_code.alias("kind")).count()
    zero_counts = build_index_range(lines.sparkSession, field_count).selectExpr(
        "index", "0", "0L"
    )
    profile = (
        counts.union(zero_counts)
        .groupBy("index")
        .agg(
            *(
                F.expr(f"sum(IF(kind = {code}, count, 0)) AS {name}")
                for code, name in enumerate(count_cols)
            )
        )
    )
    inferred_type = (
        F.when(F.col("text_values") > 0, "string")
        .when(F.col("float_values") > 0, "double")
        .when(F.col("integer_values") > 0, "bigint")
        .otherwise("string")
    )
    return profile.select(
        (F.col("index") + 1).alias("field_position"),
        inferred_type.alias("inferred_type"),
        *count_cols,
    )


def parse_key_fields(df: DataFrame) -> DataFrame:
    """Parse ``label``, ``destination_port`` and ``flow_duration``; empty strings and invalid integers become null."""
    parsed = with_expensive_columns(
        df,
        port=parse_integer(F.col("destination_port")),
        duration=parse_integer(F.col("flow_duration")),
    )
    return parsed.selectExpr(
        "nullif(label, '') AS label",
        "port AS destination_port",
        "duration AS flow_duration",
    )


def validate_lines(lines: DataFrame, delimiter: str = COMMA) -> DataFrame:
    """Add ``fields``, a validation ``status`` and ``bad_field``, the position of the first invalid numeric field.

    The status is ``field_count`` if the line does not have exactly 79 fields, otherwise ``bad_number`` or ``ok``.
    """
    fields = F.col("fields")
    is_complete = F.size(fields) == FIELD_COUNT
    # Fast path: one regex validates typical lines. Only non-matching lines are checked field by field.
    patterns = (
        _PLAIN_INTEGER_PATTERN if dtype == "bigint" else FLOAT_PATTERN
        for dtype in MEASURE_TYPES.values()
    )
    matches_fast_path = F.col("line_text").rlike(
        r"\A" + "".join(rf"{pattern}\Q{delimiter}\E" for pattern in patterns)
    )
    integer_flags = F.expr(
        f"array({', '.join(str(dtype == 'bigint') for dtype in MEASURE_TYPES.values())})"
    )

    def is_valid_field(field: Column, is_integer: Column) -> Column:
        is_parseable = F.when(is_integer, parse_integer(field).isNotNull()).otherwise(
            parse_float(field).isNotNull()
        )
        return (F.trim(field) == "") | is_parseable

    first_invalid = F.array_position(
        F.zip_with(
            F.slice(fields, 1, len(MEASURE_TYPES)), integer_flags, is_valid_field
        ),
        False,
    )
    bad_field = F.when(is_complete & ~matches_fast_path, first_invalid.cast("int"))
    validated_lines = with_expensive_columns(
        with_fields(lines, delimiter), bad_field=bad_field
    )
    status = (
        F.when(~is_complete, "field_count")
        .when(F.col("bad_field") > 0, "bad_number")
        .otherwise("ok")
    )
    return validated_lines.withColumns(
        {"status": status, "bad_field": F.nullifzero("bad_field")}
    )


def typed_flows(validated_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast the ``ok`` rows of :func:`validate_lines` to the 79-column schema, plus ``keep``. Empty values become null."""
    measure_exprs = (
        f"try_cast(nullif(trim(fields[{COLUMN_POSITIONS[name] - 1}]), '') AS {dtype}) AS {name}"
        for name, dtype in MEASURE_TYPES.items()
    )
    label_expr = f"nullif(fields[{COLUMN_POSITIONS['label'] - 1}], '') AS label"
    return validated_lines.filter("status = 'ok'").selectExpr(
        *keep, *measure_exprs, label_expr
    )


def validate_data_cards(
    lines: DataFrame, cards: DataFrame, delimiter: str = COMMA
) -> DataFrame:
    """Reconcile each file's loaded row and column counts with its data card.

    A card's row count may include the header. Counts missing from the card are not checked.
    """
    is_header = F.col("line_no") == 1
    actual_counts = lines.groupBy("file_id").agg(
        F.count_if(~is_header & ~text.is_blank(F.col("line_text"))).alias(
            "loaded_rows"
        ),
        F.max(F.when(is_header, F.size(_split_header_fields(delimiter)))).alias(
            "loaded_columns"
        ),
    )
    expected_counts = cards.select(
        "file_id", "stated_rows", "stated_columns", F.lit(True).alias("has_card")
    )
    loaded_rows = F.col("loaded_rows")
    status = (
        F.when(F.col("has_card").isNull(), "no_card")
        .when(loaded_rows.isNull(), "no_data")
        .when(F.col("loaded_columns") != F.col("stated_columns"), "column_mismatch")
        .when(
            ~F.col("stated_rows").between(loaded_rows, loaded_rows + 1), "row_mismatch"
        )
        .otherwise("ok")
    )
    return actual_counts.join(expected_counts, "file_id", "full").select(
        "file_id",
        F.zeroifnull(loaded_rows).alias("loaded_rows"),
        "loaded_columns",
        "stated_rows",
        "stated_columns",
        status.alias("status"),
    )
