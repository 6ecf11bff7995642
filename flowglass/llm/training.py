"""Shared classifier training utilities: bounded sampling of labelled texts and gradient descent."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.functions.wide import quoted
from flowglass.llm.documents import as_text_column
from flowglass.operators.joins import join_lookup
from flowglass.workspace import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Texts over ``longest_text_bytes`` are excluded, never truncated."""

    rows: int = 6000
    text_bytes: int = 24 * 1024**2
    longest_text_bytes: int = 1024**2


def sample_key(label_col: str, text_col: str = "text") -> Column:
    """Return the row hash that :func:`draw_labelled_sample` samples by and outputs as ``key``."""
    return F.xxhash64(
        F.coalesce(as_text_column(text_col), F.lit("")), F.col(quoted(label_col))
    )


def draw_labelled_sample(
    docs: DataFrame, label_col: str, limits: SampleLimits, text_col: str = "text"
) -> pa.Table:
    """Sample distinct pairs of ``text`` and non-null ``label`` by hash, independently of partitioning and row order.

    Labels are balanced as far as their data allows, so rare labels stay represented. Duplicate texts count once.
    ``weight`` is the number of distinct texts that each sampled row represents. Only hashes are shuffled.
    """
    text = F.coalesce(as_text_column(text_col), F.lit(""))
    rows = docs.select(
        text, F.col(quoted(label_col)), sample_key(label_col, text_col)
    ).toDF("text", "label", "key")
    rows = rows.filter("label IS NOT NULL")
    keys = rows.select("key", "label", F.octet_length("text").alias("size"))
    keys = materialize(
        keys.filter(F.col("size") <= limits.longest_text_bytes).distinct()
    )
    approx_rank = (F.col("key") / 2.0**64 + 0.5) * F.col("count")
    sampled_keys = (
        join_lookup(keys, keys.groupBy("label").count(), ["label"])
        .orderBy(approx_rank, "key")
        .limit(limits.rows)
        .toArrow()
    )
    sampled_keys = sampled_keys.filter(
        np.cumsum(sampled_keys["size"].to_numpy()) <= limits.text_bytes
    )

    broadcast_keys = F.broadcast(
        docs.sparkSession.createDataFrame(sampled_keys.select(["key", "count"]))
    )
    sample = rows.join(broadcast_keys, "key").distinct().toArrow().sort_by("key")
    _, label_indices, samples_per_label = np.unique(
        sample["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    weights = sample["count"].to_numpy() / samples_per_label[label_indices]
    return sample.select(["text", "label", "key"]).append_column(
        "weight", pa.array(weights)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_odds(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted log odds of label 1, smoothed with a prior that treats it as rare when there is no data."""
    return math.log((weights @ labels + 0.1) / (weights @ (1 - labels) + 0.9))


def batches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` mini-batches of row indices, reshuffling each epoch. Yield nothing if there are no rows."""
    if num_rows:
        indices = np.concatenate(
            [
                rng.permutation(num_rows)
                for _ in range(math.ceil(steps * batch_size / num_rows))
            ]
        )
        yield from indices[: steps * batch_size].reshape(steps, batch_size)


class Adam:
    """AdamW optimizer that updates arrays in place. The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: dict[str, np.ndarray], rate: float, decay: float, steps: int
    ):
        self.parameters = parameters
        self.rate = rate
        self.decay = decay
        self.steps = steps
        self.done = 0
        self.moments = {
            name: np.zeros((2, *param.shape), param.dtype)
            for name, param in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        learning_rate = self.rate * (1 - self.done / self.steps)
        self.done += 1
        for name, param in self.parameters.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.001 * (np.square(gradients[name]) - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**self.done)
                / (np.sqrt(second_moment / (1 - 0.999**self.done)) + 1e-8)
            )
            param -= learning_rate * (direction + self.decay * param)
