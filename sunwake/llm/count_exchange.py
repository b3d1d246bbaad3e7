"""Aggregate counts of 64-bit keys across many senders and return the totals to each sender.

Each sender shards its sorted keys by their leading bits and sends each shard one compressed
message of about five bytes per key. The shard sums the counts and responds to every message with
the totals for the same keys in the same order. Each sender emits a key only once, however frequent
it is.

A very large number of senders requires so many shards that each message would hold few keys.
Intermediate relays avoid this: each merges one shard from a bounded number of senders, forwards it
in finer shards, and routes the responses back. Messages stay large and tasks small at any scale.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.llm.batches import offsets

# Limits each sender's fan-out to 2 ** MAX_BITS_PER_LEVEL shards.
MAX_BITS_PER_LEVEL = 12
# A final-level shard receives up to this many senders' worth of keys.
SENDERS_PER_SHARD = 4
# Keys are aggregated separately for each channel.
MESSAGE_SCHEMA = "sender int, channel int, shard int, keys binary, counts binary"
RESPONSE_SCHEMA = "sender int, channel int, shard int, counts binary"
SHARD_SIZE_SCHEMA = "total long, counted_keys long"


def _compress(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so unused high bits take almost no space."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
    zstd = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        zstd.compress(row) + zstd.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for row in planes
    ]
    return b"".join(blocks) + zstd.flush()


def _decompress(payloads: pa.ChunkedArray) -> list[np.ndarray]:
    planes = (
        np.frombuffer(zstandard.decompress(data), np.uint8)
        for data in payloads.to_pylist()
    )
    return [plane.reshape(8, -1).T.copy().view("<u8").ravel() for plane in planes]


def repartition_round_robin(rows: DataFrame, group_col: str, count: int) -> DataFrame:
    """Assign ``count`` zero-based groups to partitions round-robin, avoiding skew from hashing."""
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(
        math.ceil(count / math.ceil(count / max_partitions)), group_col
    )


def decode_response_totals(responses: pa.Table, channel: int) -> np.ndarray:
    """Decode one sender's responses into the totals for its keys in ``channel``, in key order."""
    payloads = responses.filter(responses["channel"].to_numpy() == channel).sort_by(
        "shard"
    )["counts"]
    return np.concatenate([np.empty(0, np.uint64), *_decompress(payloads)]).astype(
        np.int64
    )


class _Shard:
    """One shard's messages, aggregated into distinct ``keys`` and their ``totals``."""

    def __init__(self, messages: pa.Table):
        self.channel = messages["channel"][0].as_py()
        self._addresses = messages.select(["sender", "channel", "shard"])
        message_keys = [np.cumsum(deltas) for deltas in _decompress(messages["keys"])]
        self._bounds = offsets(list(map(len, message_keys)))
        self.keys, self._places = np.unique(
            np.concatenate(message_keys), return_inverse=True
        )
        counts = np.concatenate(_decompress(messages["counts"]))
        self.totals = np.bincount(self._places, counts).astype(np.int64)

    def answer(self, totals: np.ndarray | None = None) -> pa.Table:
        """Build a response to each message from per-key ``totals``, by default the shard's own."""
        counts = (self.totals if totals is None else totals)[self._places]
        payloads = [
            _compress(counts[start:end]) for start, end in pairwise(self._bounds)
        ]
        return self._addresses.append_column("counts", pa.array(payloads))


class ExchangeResult(NamedTuple):
    """The responses to all messages (``answers``) and the per-shard ``sizes`` of one channel."""

    answers: DataFrame
    sizes: DataFrame


@dataclass(frozen=True)
class Exchange:
    """Routes messages through ``levels`` of shards, each partitioning on ``bits`` more key bits."""

    levels: int
    bits: int

    @classmethod
    def among(cls, n_senders: int) -> Exchange:
        """Create the exchange with the fewest levels for ``n_senders`` senders, numbered from 0."""
        total_bits = max(1, math.ceil(math.log2(n_senders / SENDERS_PER_SHARD)))
        levels = math.ceil(total_bits / MAX_BITS_PER_LEVEL)
        return cls(levels, math.ceil(total_bits / levels))

    def messages(
        self,
        sender: int,
        channel: int,
        keys: np.ndarray,
        counts: np.ndarray,
        level: int = 1,
    ) -> pa.Table:
        """Build one message per non-empty shard. ``keys`` must be sorted in ascending order."""
        shards, starts = np.unique(keys >> 64 - level * self.bits, return_index=True)
        parts = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        key_deltas = [
            _compress(np.diff(keys[part], prepend=np.uint64(0))) for part in parts
        ]
        return pa.table(
            {
                "sender": np.full(len(parts), sender, np.int32),
                "channel": np.full(len(parts), channel, np.int32),
                "shard": shards.astype(np.int32),
                "keys": pa.array(key_deltas, pa.binary()),
                "counts": pa.array(
                    [_compress(counts[part]) for part in parts], pa.binary()
                ),
            }
        )

    def add_up(
        self, messages: DataFrame, measured_channel: int, level: int = 1
    ) -> ExchangeResult:
        """Sum counts and build responses. Each level's shuffle is written once and read twice."""
        if level < self.levels:
            return self._relay(messages, measured_channel, level)

        def measure_shard(group: pa.Table) -> pa.Table:
            if group["channel"][0].as_py() != measured_channel:
                return pa.table({})
            totals = _Shard(group).totals
            return pa.table(
                {"total": [totals.sum()], "counted_keys": [np.count_nonzero(totals)]}
            )

        shards = repartition_round_robin(
            messages, "shard", 2 ** (level * self.bits)
        ).groupBy("channel", "shard")
        responses = shards.applyInArrow(
            lambda group: _Shard(group).answer(), RESPONSE_SCHEMA
        )
        return ExchangeResult(
            responses, shards.applyInArrow(measure_shard, SHARD_SIZE_SCHEMA)
        )

    def _relay(
        self, messages: DataFrame, measured_channel: int, level: int
    ) -> ExchangeResult:
        def forward(group: pa.Table) -> pa.Table:
            shard = _Shard(group)
            relay_id = group["relay"][0].as_py()
            return self.messages(
                relay_id, shard.channel, shard.keys, shard.totals, level + 1
            )

        def respond(group: pa.Table, responses: pa.Table) -> pa.Table:
            shard = _Shard(group)
            return shard.answer(decode_response_totals(responses, shard.channel))

        group_cols = ("relay", "channel", "stretch")
        inbound_cols = {
            "relay": F.shiftright("sender", self.bits),
            "stretch": F.col("shard"),
        }
        relays = (
            messages.withColumns(inbound_cols)
            .repartition(*group_cols)
            .groupBy(*group_cols)
        )
        result = self.add_up(
            relays.applyInArrow(forward, MESSAGE_SCHEMA), measured_channel, level + 1
        )
        outbound_cols = {
            "relay": F.col("sender"),
            "stretch": F.shiftright("shard", self.bits),
        }
        relay_responses = result.answers.withColumns(outbound_cols).groupBy(*group_cols)
        return ExchangeResult(
            relays.cogroup(relay_responses).applyInArrow(respond, RESPONSE_SCHEMA),
            result.sizes,
        )
