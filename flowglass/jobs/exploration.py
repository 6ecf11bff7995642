"""Profile delivered flow files, keeping values as raw strings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowglass.functions.text import COMMA, contains_word
from flowglass.operators.frequency import (
    COUNT_LINE_FORMAT,
    TieBreak,
    count_values,
    get_distinct_values,
    build_frequency_reports,
    select_report,
)
from flowglass.operators.lines import (
    PREVIEW_LINES,
    with_flow_columns,
    drop_blank_lines,
    drop_port_zero_lines,
)
from flowglass.operators.sampling import SAMPLE_SIZE, SEED, sample_in_one_pass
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

# Maps each frequency report to the column it counts.
REPORTS = {
    "dst_port": "destination_port",
    "total_fwd_pkts": "total_fwd_packets",
    "total_bwd_pkts": "total_backward_packets",
}


def run(
    spark: SparkSession,
    source: str,
    output: str,
    delimiter: str = COMMA,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    top_ports: int = 10,
    header_word: str = "destination",
) -> DataFrame:
    """Overwrite the directories listed below under ``output`` and return the three frequency tables.

    ``sample``: the header and a random sample of data lines.
    ``freq_<report>``, ``top_dst_port``: counts and values as text, in descending order of frequency.
    ``port_packet_pairs``: the distinct pairs of port and forward packet count, sorted lexicographically.
    ``matching_header``: the header, if it contains ``header_word`` (case-insensitive).
    ``preview``: the first five data lines whose port is not 0.

    The input is scanned twice: once to count and once to sample. The sample is reproducible for a given seed
    as long as the input splits are the same.
    """
    require_source_outside_output(spark, source, output)
    lines = drop_blank_lines(read_lines_with_offsets(spark, source))
    header = read_header(spark, source)

    def write_sample() -> None:
        with_file_name = lines.withColumn(
            "file_name", F.substring_index("path", "/", -1)
        )
        sample = sample_in_one_pass(
            with_file_name,
            ["file_name", "offset", "place", "line_text"],
            sample_size,
            seed,
        )
        write_lines(
            sample.select("line_text").repartition(1), f"{output}/sample", header
        )

    def write_matching_header() -> None:
        matching_header = create_lines_df(spark, [header]).filter(
            contains_word(F.col("line_text"), header_word)
        )
        write_lines(matching_header, f"{output}/matching_header")

    def filter_preview(file_lines: DataFrame) -> DataFrame:
        return drop_port_zero_lines(
            drop_blank_lines(file_lines.filter("NOT is_header")), delimiter
        )

    def write_preview() -> None:
        write_lines(
            create_lines_df(
                spark, read_first_lines(spark, source, PREVIEW_LINES, filter_preview)
            ),
            f"{output}/preview",
        )

    write_counts = partial(_publish_counts, lines, output, delimiter, top_ports)
    return run_concurrently(
        spark, write_counts, write_sample, write_matching_header, write_preview
    )[0]


def _publish_counts(
    lines: DataFrame, output: str, delimiter: str, top_ports: int
) -> DataFrame:
    columns = list(REPORTS.values())
    value_counts = materialize(
        count_values(with_flow_columns(lines, delimiter, columns), *columns)
    )
    reports = materialize(
        build_frequency_reports(
            value_counts, REPORTS, TieBreak.TEXT_DESCENDING, weight="flow_count"
        )
    )
    pair_columns = ["destination_port", "total_fwd_packets"]
    pairs = get_distinct_values(value_counts, pair_columns).orderBy(
        F.concat_ws(delimiter, *pair_columns)
    )

    def write_report(name: str, subdir: str, top_n: int | None = None) -> None:
        report = select_report(reports, name, top_n)
        write_formatted(
            report, f"{output}/{subdir}", COUNT_LINE_FORMAT, "flow_count", "field_value"
        )

    run_concurrently(
        lines.sparkSession,
        *(partial(write_report, name, f"freq_{name}") for name in REPORTS),
        partial(write_report, "dst_port", "top_dst_port", top_ports),
        partial(
            write_table, pairs, f"{output}/port_packet_pairs", delimiter, header=False
        ),
    )
    return reports.withColumn(
        "report_line", F.format_string(COUNT_LINE_FORMAT, "flow_count", "field_value")
    )
