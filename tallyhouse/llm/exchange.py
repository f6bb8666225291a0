"""Shuffle billions of small integer records as compressed messages instead of individual rows.

A Spark row takes tens of bytes, which is too expensive with one record per word of a corpus.
Records are stored as a matrix of 64-bit integers with one row per field. A task sends one message
to each of at most ``MAX_FAN_OUT`` addresses. When more addresses are needed to keep groups small,
records go through multiple shuffles, each of which sets one digit of the address. The remaining
digits come from the sender and act as a salt, so hot keys can be partially aggregated en route.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.llm.tasks import Columns, map_groups, rows_to_columns
from tallyhouse.llm.words import mix64, counts_to_offsets

MAX_FAN_OUT = 512
ADDRESSES_PER_TASK = 8
MESSAGE_SCHEMA = "address bigint, fields int, parcel binary"

type Records = np.ndarray


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records by ``key(records)`` across ``fan ** levels`` addresses."""

    key: Callable[[Records], np.ndarray]
    fan: int
    levels: int

    @classmethod
    def among(
        cls,
        min_addresses: int,
        key: Callable[[Records], np.ndarray],
        max_fan: int = MAX_FAN_OUT,
    ) -> "Exchange":
        """Create an exchange with at least ``min_addresses`` addresses and the fewest shuffles."""
        levels = next(levels for levels in count(1) if max_fan**levels >= min_addresses)
        return cls(key, math.ceil(min_addresses ** (1 / levels)), levels)

    def send(self, sender: int, *batches: Records, level: int = 0) -> Columns:
        """Encode records as ``MESSAGE_SCHEMA`` rows.

        ``sender`` can be any number that is evenly distributed across tasks. Record types are
        distinguished by their field count.
        """
        return rows_to_columns(
            row for records in batches for row in self._parcels(sender, records, level)
        )

    def receive(
        self,
        messages: DataFrame,
        function: Callable[["Inbox"], Columns],
        schema: str,
        combiner: Callable[["Inbox"], Iterable[Records]] | None = None,
    ) -> DataFrame:
        """Shuffle the messages and apply ``function`` to the inbox at each address.

        ``combiner`` returns the records to forward from each intermediate stage. If it emits one
        record per key, at most ``fan`` records arrive for a key, regardless of the sender count.
        """

        def forward(level: int, inbox: Inbox) -> Columns:
            return self.send(
                inbox.address, *(combiner or Inbox.kinds)(inbox), level=level
            )

        for level in range(1, self.levels):
            messages = self._deliver(messages, partial(forward, level), MESSAGE_SCHEMA)
        return self._deliver(messages, function, schema)

    def _deliver(
        self, messages: DataFrame, function: Callable[["Inbox"], Columns], schema: str
    ) -> DataFrame:
        num_tasks = self.fan**self.levels // ADDRESSES_PER_TASK
        return map_groups(
            messages,
            ["address"],
            lambda group: function(Inbox(group)),
            schema,
            num_tasks,
        )

    def _parcels(self, sender: int, records: Records, level: int) -> Iterator[tuple]:
        stride = self.fan**level
        sender = sender % self.fan**self.levels
        base_address = sender - sender // stride % self.fan * stride
        digits = (mix64(self.key(records).view(np.uint64)) // stride % self.fan).astype(
            np.uint16
        )
        records = records.take(np.argsort(digits, kind="stable"), axis=1)
        compressor = zstandard.ZstdCompressor(level=1)
        for digit, (start, stop) in enumerate(
            pairwise(counts_to_offsets(np.bincount(digits)))
        ):
            if start < stop:
                # Split into byte planes so that small and slowly changing values compress well.
                planes = records[:, start:stop, None].view(np.uint8).transpose(0, 2, 1)
                yield base_address + digit * stride, len(records), compressor.compress(
                    planes.tobytes()
                )


@dataclass(frozen=True)
class Inbox:
    """The messages received at one address."""

    parcels: pa.Table

    @property
    def address(self) -> int:
        return self.parcels["address"][0].as_py()

    def kinds(self) -> Iterator[Records]:
        """Return the received records, one matrix per record type."""
        return map(self.records, pc.unique(self.parcels["fields"]).to_pylist())

    def records(self, num_fields: int) -> Records:
        """Decode all records with ``num_fields`` fields, in no particular order."""
        decompress = zstandard.ZstdDecompressor().decompress
        batches = [np.empty((num_fields, 0), np.int64)]
        for payload in self.parcels["parcel"].filter(
            pc.equal(self.parcels["fields"], num_fields)
        ):
            planes = np.frombuffer(decompress(payload.as_buffer()), np.uint8).reshape(
                num_fields, 8, -1
            )
            batches.append(planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0])
        return np.hstack(batches)
