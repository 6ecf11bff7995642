"""Clean, count, filter and profile flow TSV files, then publish per-label signals with outlier flags."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions import text
from flowglass.functions.numbers import leading_number
from flowglass.functions.text import TAB
from flowglass.operators import codes, ratios, signals
from flowglass.operators.columns import with_expensive_columns
from flowglass.operators.frequency import (
    TieBreak,
    count_values,
    build_frequency_reports,
    select_report,
    sort_as_text,
)
from flowglass.operators.lines import (
    PREVIEW_LINES,
    extract_ports_and_labels,
    with_flow_columns,
    drop_blank_lines,
)
from flowglass.operators.quality import filter_lines_by_rules
from flowglass.schema import BACKWARD_BYTES, FORWARD_BYTES
from flowglass.sources.delimited import write_table
from flowglass.sources.filesystem import require_source_outside_output
from flowglass.sources.lines import (
    create_lines_df,
    read_first_lines,
    read_header,
    read_lines_with_offsets,
    write_formatted,
    write_lines,
)
from flowglass.workspace import materialize, run_concurrently

TOP_LABELS = 10
PROFILED_COLUMN = "total_fwd_packets"

# Row format of the ratio report: group, count, and mean, min and max ratio.
RATIO_LINE = "%-20s\t%6d\t%10.3f\t%10.3f\t%10.3f"


def run(
    spark: SparkSession, source: str, output: str, realign: bool = False
) -> DataFrame:
    """Overwrite the directories listed below under ``output`` and return the ranked signals with outlier flags.

    Cleaning normalizes each field. With ``realign``, it collapses runs of whitespace into tabs instead.

    ``cleaned``, ``sample_before``, ``sample_after``: the cleaned copy and five-line samples before and after cleaning.
    ``freq_label``, ``freq_port``, ``top_labels``, ``port_label_pairs``: computed from the cleaned copy.
    ``ratio_*``, ``code_*``: the byte ratios and the text profile of the raw lines.
    ``filtered``: the raw lines that pass the quality rules.
    ``signals``, ``signals_outliers``, ``signals_ranked``: computed from the filtered lines.

    The input is scanned three times: to clean, to filter and to profile. All other outputs are derived from the
    cleaned and filtered copies.
    """
    require_source_outside_output(spark, source, output)
    lines = read_lines_with_offsets(spark, source).select("line_text")
    header = read_header(spark, source)

    def publish_filtered() -> DataFrame:
        write_lines(filter_lines_by_rules(lines), f"{output}/filtered", header)
        return _publish_signals(
            read_lines_with_offsets(spark, f"{output}/filtered").select("line_text"),
            output,
        )

    def publish_cleaned() -> None:
        clean_fn = text.collapse_white_space if realign else text.tidy_tab_fields
        _publish_cleaned(
            lines,
            create_lines_df(spark, read_first_lines(spark, source, PREVIEW_LINES)),
            clean_fn,
            output,
        )

    return run_concurrently(
        spark,
        publish_filtered,
        publish_cleaned,
        partial(_publish_profiles, lines, output),
    )[0]


def publish_frequencies(
    pairs: DataFrame, output: str, weight: str | None = None
) -> DataFrame:
    """Write ``freq_port``, ``freq_label`` and ``top_labels`` as TSV with headers and return both frequency tables."""
    reports = materialize(
        build_frequency_reports(
            pairs, {"port": "port", "label": "label"}, TieBreak.TEXT_ASCENDING, weight
        )
    )

    def write_report(name: str, subdir: str, top_n: int | None = None) -> None:
        report_df = select_report(reports, name, top_n).select(
            F.col("field_value").alias(name), "flow_count"
        )
        write_table(report_df, f"{output}/{subdir}", TAB)

    run_concurrently(
        pairs.sparkSession,
        partial(write_report, "port", "freq_port"),
        partial(write_report, "label", "freq_label"),
        partial(write_report, "label", "top_labels", TOP_LABELS),
    )
    return reports


def write_ratio_report(profile: DataFrame, by: str, path: str) -> None:
    """Write a ratio profile as aligned text with three decimal places."""
    columns = (by, "flow_count", "ratio_mean", "ratio_min", "ratio_max")
    write_formatted(
        profile.orderBy(by), path, RATIO_LINE, *columns, header=TAB.join(columns)
    )


def _publish_cleaned(
    lines: DataFrame,
    sample_lines: DataFrame,
    clean_fn: Callable[[Column], Column],
    output: str,
) -> None:
    spark = sample_lines.sparkSession
    cleaned_col = clean_fn(F.col("line_text"))

    def write_cleaned_and_counts() -> None:
        write_lines(
            lines.select(cleaned_col),
            f"{output}/cleaned",
            sample_lines.select(cleaned_col).first()[0],
        )
        cleaned_df = drop_blank_lines(
            read_lines_with_offsets(spark, f"{output}/cleaned")
        )
        pairs = materialize(
            count_values(extract_ports_and_labels(cleaned_df), "port", "label")
        )
        run_concurrently(
            spark,
            partial(publish_frequencies, pairs, output, "flow_count"),
            partial(write_pairs, pairs),
        )

    def write_pairs(pairs: DataFrame) -> None:
        sorted_pairs = sort_as_text(pairs, ["port", "label"], "flow_count").drop(
            "place"
        )
        write_table(sorted_pairs, f"{output}/port_label_pairs", TAB)

    run_concurrently(
        spark,
        write_cleaned_and_counts,
        partial(write_lines, sample_lines, f"{output}/sample_before"),
        partial(
            write_lines, sample_lines.select(cleaned_col), f"{output}/sample_after"
        ),
    )


def _publish_profiles(lines: DataFrame, output: str) -> None:
    fields_df = with_flow_columns(
        lines, TAB, [PROFILED_COLUMN, FORWARD_BYTES, BACKWARD_BYTES]
    )
    bytes_df = with_expensive_columns(
        fields_df,
        sent=leading_number(F.col(FORWARD_BYTES)),
        received=leading_number(F.col(BACKWARD_BYTES)),
    )
    profile = materialize(
        ratios.build_ratio_profile(
            ratios.with_ratio(bytes_df, "sent", "received"), PROFILED_COLUMN
        )
    )
    code_counts = codes.count_codes(profile, PROFILED_COLUMN, "flow_count")
    tables = {
        "ratio_buckets": ratios.count_buckets_from_profile(profile),
        "code_affixes": codes.find_common_affixes(code_counts),
        "code_case_duplicates": codes.find_case_duplicates(code_counts),
        "code_lengths": codes.compute_length_distribution(code_counts),
    }
    run_concurrently(
        lines.sparkSession,
        partial(
            write_ratio_report, profile, PROFILED_COLUMN, f"{output}/ratio_summary"
        ),
        *(
            partial(write_table, table, f"{output}/{name}", TAB)
            for name, table in tables.items()
        ),
    )


def _publish_signals(filtered_lines: DataFrame, output: str) -> DataFrame:
    spark = filtered_lines.sparkSession
    measures = signals.TRAFFIC_MEASURES
    fields_df = with_flow_columns(filtered_lines, TAB, list(measures.values()))
    flows = with_expensive_columns(
        fields_df,
        label=text.strip_trailing_cr(F.substring_index("line_text", TAB, -1)),
        **{name: leading_number(F.col(column)) for name, column in measures.items()},
    )
    signals_df = signals.round_signals(
        signals.signals(flows, {name: F.col(name) for name in measures}), measures
    )
    ranked_df = materialize(signals.rank_signals(signals.flag_outliers(signals_df)))
    formatted_df = signals.format_signals(ranked_df, measures)
    run_concurrently(
        spark,
        partial(
            write_table,
            formatted_df.select(*signals_df.columns),
            f"{output}/signals",
            TAB,
        ),
        partial(
            write_table, formatted_df.drop("place"), f"{output}/signals_outliers", TAB
        ),
        partial(
            write_table,
            formatted_df.orderBy("place").select(*signals_df.columns),
            f"{output}/signals_ranked",
            TAB,
        ),
    )
    return ranked_df
