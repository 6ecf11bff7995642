"""Sessionize malicious flows into episodes by label and port, splitting on inactivity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowglass.functions.flows import is_malicious
from flowglass.functions.times import MICROS_PER_MINUTE, time_bucket

EPISODE_KEY = ("label", "destination_port")
EPISODE_SCHEMA = "label string, destination_port bigint, first_seen timestamp, last_seen timestamp, flow_count bigint"
MAX_GAP_MINUTES = 5


def build_episode_fragments(
    flows: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate malicious flows into one fragment per label, port and time bucket of ``max_gap_minutes``.

    Flows in one bucket always belong to the same episode, so even a flood attack yields only one row per bucket.
    """
    malicious_flows = flows.dropna(subset=["captured_at", *EPISODE_KEY]).filter(
        is_malicious(F.col("label")) == 1
    )
    bucket = time_bucket(F.col("captured_at"), max_gap_minutes * MICROS_PER_MINUTE)
    fragments = malicious_flows.groupBy(*EPISODE_KEY, bucket.alias("slot")).agg(
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.count("*").alias("flow_count"),
    )
    return fragments.drop("slot")


def merge_episodes(
    fragments: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Merge fragments or existing episodes that overlap or are at most ``max_gap_minutes`` apart."""
    window = Window.partitionBy(*EPISODE_KEY).orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = (
        F.unix_micros("first_seen") - F.unix_micros(max_previous_end)
        > max_gap_minutes * MICROS_PER_MINUTE
    )
    return (
        fragments.withColumn("starts_anew", is_new_episode)
        .withColumn("episode", F.count_if("starts_anew").over(window))
        .groupBy(*EPISODE_KEY, "episode")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("flow_count").alias("flow_count"),
        )
        .drop("episode")
    )
