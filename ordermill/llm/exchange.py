"""All-to-all exchange of NumPy column slices between tasks, sent as packed shuffle rows.

On a large corpus, one row per sender-receiver pair would hold a single value, and the overhead would exceed the
payload. Each sender therefore emits at most ``FAN_OUT`` rows. With more receivers than that, slices pass through
relays, each of which combines messages from many senders for one bucket of receivers and repartitions them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ordermill.llm.arrays import (
    assign_buckets,
    mix_hashes,
    lengths_to_offsets,
    pack_arrays,
    ranges,
    run_offsets,
    unpack,
)
from ordermill.llm.tasks import Columns, compute_group_count, map_groups

FAN_OUT = 1024
MESSAGE_SCHEMA = "address long, packed binary"


class MessageBatch(NamedTuple):
    """Messages stored as concatenated column slices, with the receiver, sender and length of each."""

    receivers: np.ndarray
    senders: np.ndarray
    lengths: np.ndarray
    columns: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, sender: int, receivers: np.ndarray, *columns: np.ndarray
    ) -> MessageBatch:
        """Build a batch from one sender's rows, which must be sorted by ``receivers``."""
        offsets = run_offsets(receivers)
        distinct_receivers = receivers[offsets[:-1]].astype(np.int64)
        return cls(
            distinct_receivers,
            np.full(len(distinct_receivers), sender),
            np.diff(offsets),
            columns,
        )

    @classmethod
    def received(cls, rows: pa.Table) -> MessageBatch:
        """Deserialise delivered rows into a batch sorted by sender."""
        parts = zip(*map(unpack, rows["packed"].to_pylist()), strict=True)
        receivers, senders, lengths, *columns = map(np.concatenate, parts)
        return cls(receivers, senders, lengths, columns).take(
            np.lexsort((receivers, senders))
        )

    def answered(self, *columns: np.ndarray) -> MessageBatch:
        """Build a reply to the original senders with new values for the same rows."""
        return MessageBatch(self.senders, self.receivers, self.lengths, columns)

    def take(self, indices: np.ndarray) -> MessageBatch:
        """Return the messages at ``indices``, in that order."""
        if np.array_equal(indices, np.arange(len(self.lengths))):
            return self
        rows = ranges(
            (np.cumsum(self.lengths) - self.lengths)[indices], self.lengths[indices]
        )
        columns = [column[rows] for column in self.columns]
        return MessageBatch(
            self.receivers[indices],
            self.senders[indices],
            self.lengths[indices],
            columns,
        )


class ShuffleRoute(NamedTuple):
    """A routing plan. ``receivers`` is the approximate receiver count; ``relays`` holds each stage's bucket count."""

    receivers: int
    relays: tuple[int, ...]

    @classmethod
    def to(cls, receivers: int) -> ShuffleRoute:
        """Build the route with the fewest relay stages that the fan-out limit allows."""
        powers = (FAN_OUT**level for level in range(1, receivers.bit_length()))
        return cls(
            receivers,
            tuple(num_buckets for num_buckets in powers if num_buckets < receivers),
        )

    def post(self, batches: Iterable[MessageBatch]) -> dict[str, list]:
        """Serialise batches into ``MESSAGE_SCHEMA`` rows addressed to the first hop."""
        output = {"address": [], "packed": []}
        for batch in batches:
            receivers = batch.receivers
            addresses = (
                assign_buckets(mix_hashes(receivers.view(np.uint64)), self.relays[0])
                if self.relays
                else receivers
            )
            order = np.argsort(addresses, kind="stable")
            *metadata, columns = batch.take(order)
            offsets = lengths_to_offsets(batch.lengths[order])
            for start, end in pairwise(run_offsets(addresses[order])):
                values = (column[offsets[start] : offsets[end]] for column in columns)
                output["address"].append(addresses[order[start]])
                output["packed"].append(
                    pack_arrays(*(field[start:end] for field in metadata), *values)
                )
        return output


def deliver(
    messages_df: DataFrame, route: ShuffleRoute, receiver_col: str
) -> DataFrame:
    """Shuffle messages through the relay stages. Each output row has one receiver, identified in ``receiver_col``."""
    for stage, num_buckets in enumerate(route.relays, start=1):
        salt = pmod(
            xxhash64("packed"), lit(compute_group_count(route.receivers, num_buckets))
        )
        forward_fn = partial(
            _forward_messages, route._replace(relays=route.relays[stage:])
        )
        messages_df = map_groups(
            messages_df.withColumn("lane", salt),
            ["address", "lane"],
            forward_fn,
            MESSAGE_SCHEMA,
        )
    return messages_df.select(col("address").alias(receiver_col), "packed")


def _forward_messages(route: ShuffleRoute, rows: pa.Table) -> Columns:
    return route.post([MessageBatch.received(rows)])
