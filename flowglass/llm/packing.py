"""Record packing for shuffling one record per corpus word at a few bytes each.

A Spark row is several times larger than a hash and an id. Each task therefore sorts its records by ``bucket`` and emits
one compressed row per shuffle key (``lane``). Records are NumPy structured arrays with a ``bucket`` field.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from flowglass.llm.arrays import lengths_to_offsets, run_offsets

PACKED = "lane long, records long, payload binary"
# Target text size per bucket. Its records, about 1.3 million, are sorted in a single batch.
BUCKET_TEXT_BYTES = 8 * 1024**2
FAN_OUT = 8192


@dataclass(frozen=True)
class BucketLayout:
    """Shuffle plan that routes records to ``count`` buckets.

    Each task writes to at most ``fan_out`` lanes, to avoid emitting many small rows. If there are more buckets than
    that, records first go to a lane within their bucket range, and each subsequent shuffle narrows the range.
    """

    count: int
    fan_out: int

    def _spans(self) -> list[int]:
        spans = [1]
        while (max_buckets := spans[0] * self.fan_out) < self.count:
            spans.insert(
                0, spans[0] * min(self.fan_out, math.ceil(self.count / max_buckets))
            )
        return spans

    def pack(self, records: np.ndarray, salt: int) -> pa.Table:
        """Pack records into the ``PACKED`` schema. ``salt`` must vary between writers but be stable across retries."""
        return _pack_records(records, self._spans()[0], salt)

    def group(self, packed: DataFrame, dtype: np.dtype) -> GroupedData:
        """Group packed rows so that each group holds exactly the records of one bucket."""

        def make_repack_udf(span: int):
            return lambda key, rows: _pack_records(
                unpack_records(rows, dtype), span, key[0].as_py()
            )

        for span in self._spans()[1:]:
            packed = packed.groupBy("lane").applyInArrow(make_repack_udf(span), PACKED)
        return packed.groupBy("lane")


def plan_buckets(texts: DataFrame) -> BucketLayout:
    """Choose a bucket count from the size of the ``text`` column that keeps buckets small and all cores busy."""
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return BucketLayout(
        max(2 * parallelism, math.ceil(total_bytes / BUCKET_TEXT_BYTES)), FAN_OUT
    )


def _byte_planes(records: np.ndarray) -> np.ndarray:
    """Return a byte-transposed view (all first bytes, then all second bytes, and so on) for better compression."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T


def _pack_records(records: np.ndarray, span: int, salt: int) -> pa.Table:
    lanes = records["bucket"].astype(np.int64) // span * span + salt % span
    order = np.sort(lanes << 32 | np.arange(len(lanes))) & 0xFFFFFFFF
    offsets = run_offsets(lanes[order])
    chunks = (
        _byte_planes(records.take(order[start:stop])).tobytes()
        for start, stop in pairwise(offsets)
    )
    payloads = pa.array(
        [pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks], pa.binary()
    )
    return pa.table(
        {
            "lane": lanes[order[offsets[:-1]]],
            "records": np.diff(offsets),
            "payload": payloads,
        }
    )


def unpack_records(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress packed rows into a single structured array."""
    offsets = lengths_to_offsets(rows["records"].to_numpy())
    records = np.empty(offsets[-1], dtype)
    for (start, stop), payload in zip(pairwise(offsets), rows["payload"]):
        planes = _byte_planes(records[start:stop])
        decompressed = pa.decompress(payload.as_buffer(), planes.size, "zstd")
        planes[:] = np.frombuffer(decompressed, np.uint8).reshape(planes.shape)
    return records


def build_records(dtype: np.dtype, **fields) -> np.ndarray:
    """Build a structured array from one array or scalar per field. ``bucket`` must be an array."""
    records = np.empty(len(fields["bucket"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
