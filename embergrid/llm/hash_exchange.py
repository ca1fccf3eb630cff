"""Multi-hop radix exchange that finds which of each sender's hashes also occur at another sender.

Each sender partitions its sorted, distinct hashes into at most `MAX_FAN_OUT` ranges and sends one request per range.
If a range is too large for one task, intermediate *relays* each merge the requests from a subset of senders and
repartition the result, acting as senders for the next hop. Responses, one bit per hash, return along the same path.

At any scale, a sender writes at most `MAX_FAN_OUT` messages and a receiver holds at most about `HASHES_PER_RANGE`
hashes. Only the number of hops grows: one for up to 17 billion hashes, two for up to 70 trillion. Hashes are stored as
the rows of a uint64 matrix with one or two columns.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from embergrid.llm.words import (
    counts_to_offsets,
    to_binary_array,
    expand_runs,
    texts_to_bytes,
)
from embergrid.runtime import task_count

MAX_FAN_OUT = 4096
HASHES_PER_RANGE = 2**22
RANGES_PER_TASK = 4

# A negative `hash_range` marks a note: a pass-through message that is returned to its sender unchanged.
MESSAGES = (
    "sender BIGINT, hash_range BIGINT, n_hashes BIGINT, n_shared BIGINT, payload BINARY"
)


def tally(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, the inverse index of each input hash, and a duplicate flag per distinct hash."""
    order = np.argsort(hashes[:, 0])
    differs = np.diff(hashes.take(order, axis=0), axis=0) != 0
    if (differs[:, -1] > differs[:, 0]).any():
        order = np.lexsort(hashes.T[::-1])
        differs = np.diff(hashes.take(order, axis=0), axis=0) != 0
    is_first = np.concatenate([[True], differs[:, 0] | differs[:, -1]])[: len(hashes)]
    inverse = np.empty_like(order)
    run_starts = np.flatnonzero(is_first)
    inverse[order] = np.cumsum(is_first) - 1
    return (
        hashes.take(order[run_starts], axis=0),
        inverse,
        np.diff(run_starts, append=len(hashes)) > 1,
    )


def build_note_message(sender: int, payload: bytes, n_shared: int) -> pa.Table:
    """Build a pass-through message that is returned to the sender along with its responses."""
    return _build_message_table(
        [sender], [-1 - sender], [0], [n_shared], pa.array([payload])
    )


def decode_responses(responses: pa.Table) -> tuple[bytes | None, np.ndarray]:
    """Return one sender's note, if any, and a mask of its hashes that another sender also has, in request order."""
    is_note = pc.less(responses["hash_range"], 0)
    notes = responses.filter(is_note)["payload"].to_pylist()
    responses = responses.filter(pc.invert(is_note))
    responses = responses.sort_by("hash_range")
    bits = np.unpackbits(texts_to_bytes(responses["payload"])[0]).view(bool)
    return notes[0] if notes else None, bits[
        _packed_bit_positions(responses["n_hashes"].to_numpy())[0]
    ]


@dataclass(frozen=True)
class Exchange:
    """Hops `hop` through `n_hops` of a radix exchange, each of which splits a range into `fan_out` subranges.

    With `is_exact`, hashes are 128 bits. Otherwise they are 64 bits, and only the bits needed for routing on later
    hops are sent, plus 32 more. This gives a false positive rate of about one in a thousand.
    """

    fan_out: int
    n_hops: int
    is_exact: bool
    hop: int = 1

    @classmethod
    def sized(cls, spark: SparkSession, n_hashes: int, is_exact: bool) -> "Exchange":
        """Create an exchange with the fewest hops that can handle `n_hashes` while using the cluster's parallelism."""
        min_ranges = min(RANGES_PER_TASK * task_count(spark), MAX_FAN_OUT)
        n_ranges = max(min_ranges, math.ceil(n_hashes / HASHES_PER_RANGE))
        n_hops = 1
        while MAX_FAN_OUT**n_hops < n_ranges:
            n_hops += 1
        fan_out = min(math.ceil(n_ranges ** (1 / n_hops)), MAX_FAN_OUT)
        return cls(fan_out, n_hops, is_exact)

    def questions(self, sender: int, distinct_hashes: np.ndarray) -> pa.Table:
        """Build a sender's request messages from sorted, distinct hashes, as returned by `tally`."""
        shift = np.uint64(32)
        ranges = (
            (distinct_hashes[:, 0] >> shift) * np.uint64(self.fan_out**self.hop)
            >> shift
        ).view(np.int64)
        offsets = np.append(np.flatnonzero(np.diff(ranges, prepend=-1)), len(ranges))
        encoded = np.ascontiguousarray(self._sent_part(distinct_hashes))
        payloads = to_binary_array(encoded.view(np.uint8), encoded.itemsize * offsets)
        return _build_message_table(
            [sender] * len(payloads),
            ranges[offsets[:-1]],
            np.diff(offsets),
            [0] * len(payloads),
            payloads,
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return one response per request, with the count and a bitmap of its hashes that other senders also have."""
        if self.hop == self.n_hops:
            return self._grouped(requests_df, "hash_range").applyInArrow(
                lambda requests: self._reply(requests), MESSAGES
            )
        n_relays = self.fan_out ** (self.n_hops - self.hop)
        next_hop = replace(self, hop=self.hop + 1)
        relay_sql = f"if(hash_range < 0, hash_range, hash_range * {n_relays} + pmod(xxhash64(sender), {n_relays}))"
        relay_groups = self._grouped(requests_df, relay_sql)

        def forward_requests(requests: pa.Table) -> pa.Table:
            relay_id = requests["receiver"][0].as_py()
            return next_hop.questions(
                relay_id,
                tally(self._received(requests if relay_id >= 0 else requests[:0]))[0],
            )

        responses_df = next_hop.answer(
            relay_groups.applyInArrow(forward_requests, MESSAGES)
        )
        cogrouped = relay_groups.cogroup(self._grouped(responses_df, "sender"))
        return cogrouped.applyInArrow(
            lambda requests, responses: self._reply(requests, responses), MESSAGES
        )

    def _sent_part(self, hashes: np.ndarray) -> np.ndarray:
        """Return a view of the bytes of each hash sent on this hop. The most significant bytes determine the range."""
        if self.is_exact:
            return hashes.ravel().view("V16")
        byte_offset = 4 - math.ceil((self.fan_out**self.n_hops - 1).bit_length() / 8)
        dtype = "<u4" if self.hop == self.n_hops else f"V{8 - byte_offset}"
        return hashes.ravel().view(
            {
                "names": ["sent"],
                "formats": [dtype],
                "offsets": [byte_offset],
                "itemsize": 8,
            }
        )["sent"]

    def _grouped(self, messages: DataFrame, receiver_sql: str) -> GroupedData:
        """Group messages by receiver, assigning receivers to tasks round-robin so each task gets `RANGES_PER_TASK`."""
        n_tasks = math.ceil(self.fan_out**self.n_hops / RANGES_PER_TASK)
        task_sql = f"INT(pmod(if(receiver < 0, xxhash64(receiver), receiver), {n_tasks})) AS task"
        routed_df = messages.selectExpr("*", f"{receiver_sql} AS receiver").selectExpr(
            "*", task_sql
        )
        return routed_df.repartitionById(n_tasks, "task").groupBy("task", "receiver")

    def _received(self, requests: pa.Table) -> np.ndarray:
        hashes = np.zeros(
            (requests["n_hashes"].to_numpy().sum(), 1 + self.is_exact), "<u8"
        )
        sent_view = self._sent_part(hashes)
        sent_view[:] = texts_to_bytes(requests["payload"])[0].view(sent_view.dtype)
        return hashes

    def _reply(
        self, requests: pa.Table, next_hop_responses: pa.Table | None = None
    ) -> pa.Table:
        """Build responses, marking a hash as shared if it is in multiple requests or flagged in `next_hop_responses`."""
        if requests["receiver"][0].as_py() < 0:
            return requests.drop_columns(["receiver", "task"])
        _, inverse, is_duplicate = tally(self._received(requests))
        is_shared = (
            is_duplicate
            if next_hop_responses is None
            else is_duplicate | decode_responses(next_hop_responses)[1]
        )[inverse]
        senders, ranges, counts = (
            requests[name].to_numpy() for name in ("sender", "hash_range", "n_hashes")
        )
        bit_positions, byte_offsets = _packed_bit_positions(counts)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[bit_positions] = is_shared
        n_shared = np.diff(counts_to_offsets(is_shared)[counts_to_offsets(counts)])
        return _build_message_table(
            senders,
            ranges,
            counts,
            n_shared,
            to_binary_array(np.packbits(bits), byte_offsets),
        )


def _packed_bit_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions and byte offsets for runs of `counts` bits, each aligned to a byte boundary."""
    byte_offsets, (run_idx, bit_idx) = counts_to_offsets(
        (counts + 7) // 8
    ), expand_runs(counts)
    return 8 * byte_offsets[run_idx] + bit_idx, byte_offsets


def _build_message_table(*columns: np.ndarray | list[int] | pa.Array) -> pa.Table:
    arrays = [
        *(pa.array(column, pa.int64()) for column in columns[:-1]),
        columns[-1].cast(pa.binary()),
    ]
    return pa.table(arrays, ["sender", "hash_range", "n_hashes", "n_shared", "payload"])
