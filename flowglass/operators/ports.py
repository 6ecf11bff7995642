"""Traffic and attack statistics by destination port.

Inputs contain only valid ports, so a window over one group's port counts has at most 65,536 rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowglass.functions.flows import is_valid_port
from flowglass.functions.times import utc_day
from flowglass.operators.frequency import (
    build_frequency_order,
    count_values,
    get_top_values,
)
from flowglass.operators.quality import flag_malicious
from flowglass.workspace import materialize

PORT_COLUMN = "destination_port"
NUM_TOP_PORTS = 20


def filter_timestamped_port_flows(flows: DataFrame) -> DataFrame:
    """Return flows with a capture timestamp and a valid port. Also supports streaming DataFrames."""
    return flows.filter(
        F.col("captured_at").isNotNull() & is_valid_port(F.col(PORT_COLUMN))
    )


def with_port_rank(counts: DataFrame, by: str) -> DataFrame:
    """Rank the ports in each group by ``flow_count``, breaking ties by lowest port number."""
    return counts.withColumn(
        "port_rank",
        F.row_number().over(
            Window.partitionBy(by).orderBy(*build_frequency_order(PORT_COLUMN))
        ),
    )


def get_top_ports(
    flows: DataFrame, k: int = NUM_TOP_PORTS, weight: str | None = None
) -> DataFrame:
    """Return the top ``k`` ports by flow count in ``port_rank`` order, breaking ties by lowest port number."""
    top_values = get_top_values(flows, PORT_COLUMN, k, weight=weight)
    return top_values.select(
        PORT_COLUMN, "flow_count", F.col("place").cast("bigint").alias("port_rank")
    )


def top_ports_per_label(flows: DataFrame, k: int = NUM_TOP_PORTS) -> DataFrame:
    """Return each label's top ``k`` ports by flow count, with their share of the label's total flows."""
    ranked = with_port_rank(count_values(flows, "label", PORT_COLUMN), "label")
    share = F.expr("flow_count / sum(flow_count) OVER (PARTITION BY label)")
    return ranked.withColumn("label_share", share).filter(F.col("port_rank") <= k)


def build_attack_profile(flows: DataFrame) -> DataFrame:
    """Compute each port's malicious share, distinct attack label count, most frequent attack and mean duration."""
    total_duration = F.sum(F.col("flow_duration").cast("double"))
    per_label = flows.groupBy(PORT_COLUMN, "label").agg(
        F.count("*").alias("flows"), total_duration.alias("time")
    )
    per_port = flag_malicious(per_label).groupBy(PORT_COLUMN)
    return per_port.agg(
        F.expr("sum(flows) AS flow_count"),
        F.expr("sum(flows * is_malicious) AS malicious_count"),
        F.expr("sum(flows * is_malicious) / sum(flows) AS malicious_share"),
        F.expr("sum(is_malicious) AS attack_labels"),
        F.expr(
            "min_by(label, IF(is_malicious = 1, struct(-flows, label), NULL)) AS top_attack"
        ),
        F.expr("sum(time) / sum(flows) AS duration_mean"),
    )


def compare_daily_top_ports(flows: DataFrame, k: int = NUM_TOP_PORTS) -> DataFrame:
    """Return each day's top ``k`` ports with their rank and flow count on the most recent prior day with flows.

    ``is_new`` is true if the port was not in that prior day's top ``k``. Comparison columns are null on the first day.
    """
    day = utc_day(F.col("captured_at")).alias("capture_day")
    ranked = materialize(
        with_port_rank(
            count_values(filter_timestamped_port_flows(flows), day, PORT_COLUMN),
            "capture_day",
        )
    )
    calendar = ranked.filter("port_rank = 1").selectExpr(
        "capture_day", "lag(capture_day) OVER (ORDER BY capture_day) AS previous_day"
    )
    previous_ranks = ranked.selectExpr(
        "capture_day AS previous_day",
        PORT_COLUMN,
        "port_rank AS previous_rank",
        "flow_count AS seen",
    )
    return (
        ranked.filter(F.col("port_rank") <= k)
        .join(calendar, "capture_day")
        .join(previous_ranks, ["previous_day", PORT_COLUMN], "left")
        .selectExpr(
            *ranked.columns,
            "previous_rank",
            "IF(previous_day IS NULL, NULL, coalesce(seen, 0)) AS previous_count",
            f"IF(previous_day IS NULL, NULL, coalesce(previous_rank > {k}, true)) AS is_new",
        )
    )
