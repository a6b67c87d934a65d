"""Distributed counting that gives each block the corpus-wide counts of its keys (shingles, band hashes).

Keys are range-partitioned. Each block sends its distinct keys, packed into seven bytes each, to the tasks that own
their ranges, and receives replies only for duplicate keys. This cheaply rules out the bulk of a corpus, which is unique.

The number of ranges equals the number of blocks. When both are very large, a message would hold a single key, and a
hot key present in every document would send one task a message from every block. In that case messages are routed
through relays: each pre-aggregates the requests from a group of blocks to a group of ranges and forwards the totals.
This limits each task's fan-in and fan-out to the square root of the number of blocks without changing the results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import RaggedArray, run_offsets

# Session config for the maximum number of blocks to route directly, without relays.
MAX_DIRECT_BLOCKS_CONF = "spark.riskloom.maxDirectBlocks"
MAX_DIRECT_BLOCKS = 2**14

# A block reports at most this many occurrences of a key, so counts are exact below it.
COUNT_CEILING = 255
MAX_COUNT = 2**32 - 1

# A reply has the same sender and receiver values as its request.
REQUEST_SCHEMA = (
    "sender bigint, receiver bigint, keys binary, counts binary, holders binary"
)
REPLY_SCHEMA = (
    "sender bigint, receiver bigint, keys binary, counts binary, anchors binary"
)


class KeyCounts(NamedTuple):
    """The corpus-wide count of each key in a block and, for duplicates, an anchor ID for the first item containing it.

    Both are consistent across blocks. Keys are truncated for the shuffle, so about one in 3,000 collides with an
    unrelated key: a count of 1 guarantees uniqueness, while a higher count requires exact verification.
    """

    counts: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class DistributedKeyCounter:
    """Counts keys across blocks. ``width`` is ``ceil(sqrt(blocks))``, or 1 for direct routing without relays."""

    blocks: int
    width: int

    @classmethod
    def of(cls, spark: SparkSession, num_blocks: int) -> DistributedKeyCounter:
        is_direct = num_blocks <= int(
            spark.conf.get(MAX_DIRECT_BLOCKS_CONF, str(MAX_DIRECT_BLOCKS))
        )
        return cls(num_blocks, 1 if is_direct else math.ceil(math.sqrt(num_blocks)))

    def ask(
        self, block_id: int, keys: np.ndarray, item_indices: np.ndarray
    ) -> pa.Table:
        """Build the count requests for a block's 64-bit keys, given the index of the item containing each key."""
        keys = self._shortened(keys)
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        counts = np.minimum(np.diff(runs), COUNT_CEILING).astype(np.uint8)
        item_indices = np.minimum.reduceat(
            item_indices.astype(np.uint16)[order], runs[:-1]
        )
        return _RoutingStage(self.width).requests(
            block_id, keys[order[runs[:-1]]], counts, item_indices
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Aggregate the requests from all blocks and return the replies."""
        block_stage = _RoutingStage(self.width)
        relay_stage = _RoutingStage(1, from_blocks=False)
        if self.width == 1:
            return block_stage.settle(requests)

        def forward_requests(group: pa.Table) -> pa.Table:
            received = _ReceivedRequests(group, block_stage)
            return relay_stage.requests(
                group["relay"][0].as_py(), received.keys, *received.totals()
            )

        def forward_replies(group: pa.Table, replies: pa.Table) -> pa.Table:
            received = _ReceivedRequests(group, block_stage)
            return received.replies(relay_stage.tally(received.keys, replies))

        relay_id = F.col("sender") - F.col("sender") % self.width + F.col("receiver")
        relays = requests.withColumn("relay", relay_id).groupBy("relay")
        relay_replies = relay_stage.settle(
            relays.applyInArrow(forward_requests, REQUEST_SCHEMA)
        )
        return relays.cogroup(relay_replies.groupBy("sender")).applyInArrow(
            forward_replies, REPLY_SCHEMA
        )

    def tally(self, keys: np.ndarray, replies: pa.Table) -> KeyCounts:
        """Look up the count and anchor of each of a block's keys in its replies."""
        return _RoutingStage(self.width).tally(self._shortened(keys), replies)

    def _shortened(self, keys: np.ndarray) -> np.ndarray:
        """Replace each key's high 32 bits with its range ID, keeping the low 32. A larger corpus has more ranges."""
        return (keys >> 32) * np.uint64(self.blocks) >> 32 << 32 | keys & 0xFFFFFFFF


@dataclass(frozen=True)
class _RoutingStage:
    """One shuffle from blocks or relays to receivers that each own ``width`` key ranges.

    Each key is encoded as an offset from its receiver's first key.
    """

    width: int
    from_blocks: bool = True

    @property
    def key_type(self) -> type:
        return np.uint32 if self.width == 1 else np.uint64

    def first_keys(self, messages: pa.Table) -> np.ndarray:
        return messages["receiver"].to_numpy().astype(np.uint64) * self.width << 32

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, item_ids: np.ndarray
    ) -> pa.Table:
        """Pack sorted, distinct keys into one request per receiver."""
        receivers = keys // (self.width << 32)
        relative_keys = keys - receivers * (self.width << 32)
        message_offsets = run_offsets(receivers)
        return pa.table(
            {
                "sender": np.full(len(message_offsets) - 1, sender),
                "receiver": receivers[message_offsets[:-1]].astype(np.int64),
                "keys": RaggedArray(
                    relative_keys.astype(self.key_type), message_offsets
                ).to_binary(),
                "counts": RaggedArray(counts, message_offsets).to_binary(),
                "holders": RaggedArray(item_ids, message_offsets).to_binary(),
            }
        )

    def settle(self, requests: DataFrame) -> DataFrame:
        """Run the final aggregation and return the replies. Each receiver must get all the counts for its keys."""

        def build_replies(group: pa.Table) -> pa.Table:
            received = _ReceivedRequests(group, self)
            return received.replies(received.totals())

        return requests.groupBy("receiver").applyInArrow(build_replies, REPLY_SCHEMA)

    def tally(self, keys: np.ndarray, replies: pa.Table) -> KeyCounts:
        reply_keys = RaggedArray.from_arrow(replies["keys"], self.key_type)
        duplicate_keys = (
            np.repeat(self.first_keys(replies), reply_keys.lengths) + reply_keys.values
        )
        indices = (
            pc.index_in(keys, pa.array(duplicate_keys))
            .fill_null(len(duplicate_keys))
            .to_numpy()
        )
        counts = np.append(
            RaggedArray.from_arrow(replies["counts"], np.uint32).values, np.uint32(1)
        )
        anchors = np.append(
            RaggedArray.from_arrow(replies["anchors"], np.int64).values, -1
        )
        return KeyCounts(counts[indices], anchors[indices])


class _ReceivedRequests:
    """The requests sent to one receiver, sorted by key."""

    def __init__(self, requests: pa.Table, stage: _RoutingStage) -> None:
        self.requests, self.hop = requests, stage
        self.asked = RaggedArray.from_arrow(requests["keys"], stage.key_type)
        self.order = np.argsort(self.asked.values)
        self.runs = run_offsets(self.asked.values[self.order])

    @property
    def keys(self) -> np.ndarray:
        """The distinct keys, sorted."""
        return (
            self.hop.first_keys(self.requests)[:1]
            + self.asked.values[self.order[self.runs[:-1]]]
        )

    def totals(self) -> KeyCounts:
        """Aggregate the count and anchor of each distinct key over these requests only."""
        if self.hop.from_blocks:
            counts = self._values("counts", np.uint8)
            anchors = np.repeat(
                self.requests["sender"].to_numpy() << 16, self.asked.lengths
            )
            anchors |= self._values("holders", np.uint16)
        else:
            counts = self._values("counts", np.uint32)
            anchors = self._values("holders", np.int64)
        counts = np.add.reduceat(
            counts[self.order], self.runs[:-1], dtype=np.int64
        ).clip(max=MAX_COUNT)
        return KeyCounts(
            counts.astype(np.uint32),
            np.minimum.reduceat(anchors[self.order], self.runs[:-1]),
        )

    def replies(self, key_counts: KeyCounts) -> pa.Table:
        """Build a reply to each request that has keys with a count above 1, given the counts of the distinct keys."""
        indices = np.empty(len(self.order), np.int64)
        indices[self.order] = np.repeat(
            np.arange(len(self.runs) - 1), np.diff(self.runs)
        )
        is_duplicate = key_counts.counts[indices] > 1
        reply_keys = self.asked.keep(is_duplicate)
        indices = indices[is_duplicate]
        return pa.table(
            {
                "sender": self.requests["sender"],
                "receiver": self.requests["receiver"],
                "keys": reply_keys.to_binary(),
                "counts": RaggedArray(
                    key_counts.counts[indices], reply_keys.offsets
                ).to_binary(),
                "anchors": RaggedArray(
                    key_counts.anchors[indices], reply_keys.offsets
                ).to_binary(),
            }
        ).filter(reply_keys.lengths > 0)

    def _values(self, column: str, dtype: type) -> np.ndarray:
        return RaggedArray.from_arrow(self.requests[column], dtype).values
