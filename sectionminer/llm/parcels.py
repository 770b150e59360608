"""Shuffle compressed arrays instead of individual rows.

Shuffling one row per token moves several times the size of the text. A message is a single row that holds a few named,
compressed arrays. ``address`` is its grouping key, ``kind`` identifies its contents, and ``sender`` orders messages of
the same kind. A counter message carries an ``amount`` instead of a payload, to be summed over the whole job.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sectionminer.llm.arrays import (
    lengths_to_offsets,
    buffer_to_strings,
    strings_to_buffer,
)
from sectionminer.llm.batches import ddl_to_arrow_schema, to_record_batch

MESSAGE_SCHEMA = (
    "kind string, address bigint, sender bigint, payload binary, amount bigint"
)

Message = tuple[str, int, int, bytes | None, int | None]


def make_message(
    kind: str, address: int, sender: int, **arrays: np.ndarray | pa.Array
) -> Message:
    """Serialize NumPy integer arrays and Arrow string arrays into a message."""
    return (
        kind,
        int(address),
        int(sender),
        pickle.dumps({name: _pack(array) for name, array in arrays.items()}),
        None,
    )


def make_counter(kind: str, value: int) -> Message:
    """Create a counter message that adds ``value`` to the ``sum_counters`` total for ``kind``."""
    return kind, 0, 0, None, int(value)


def messages_to_batch(
    messages: Iterable[Message], arrow_schema: pa.Schema
) -> pa.RecordBatch:
    """Convert messages to a record batch. ``arrow_schema`` is the Arrow equivalent of ``MESSAGE_SCHEMA``."""
    return to_record_batch(
        list(zip(*messages, strict=True)) or [()] * len(arrow_schema), arrow_schema
    )


def filter_by_kind(messages_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages_df.filter(col("kind").isin(*kinds))


def sum_counters(messages_df: DataFrame) -> dict[str, int]:
    """Sum the counter amounts by kind. Kinds without counters default to 0."""
    return defaultdict(
        int,
        messages_df.filter(col("amount").isNotNull())
        .groupBy("kind")
        .sum("amount")
        .collect(),
    )


class Inbox:
    """The messages for one ``address``. Arrays are deserialized on access."""

    def __init__(self, rows: pa.Table):
        self.address = rows["address"][0].as_py()
        self._payloads = defaultdict(dict)
        for kind, sender, payload in zip(
            rows["kind"], rows["sender"], rows["payload"], strict=True
        ):
            self._payloads[kind.as_py()][sender.as_py()] = payload

    def senders(self, kind: str) -> list[int]:
        """Return the sorted sender ids for messages of this kind."""
        return sorted(self._payloads[kind])

    def each(self, kind: str, name: str) -> list:
        """Return the named array from each sender, in sender order."""
        return [
            _unpack(*pickle.loads(self._payloads[kind][sender].as_buffer())[name])
            for sender in self.senders(kind)
        ]

    def joined(self, kind: str, name: str) -> np.ndarray:
        """Concatenate the named integer arrays from all senders."""
        return np.concatenate([np.zeros(0, np.int64), *self.each(kind, name)])

    def unopened(self, kind: str) -> list[Message]:
        """Return the messages of this kind without deserializing them."""
        return [
            (kind, self.address, sender, payload.as_py(), None)
            for sender, payload in self._payloads[kind].items()
        ]


def apply_by_address(
    func: Callable[[Inbox], pa.RecordBatch], schema: str, *message_dfs: DataFrame
) -> DataFrame:
    """Group messages by address and apply ``func`` to each group to produce rows matching ``schema``."""

    def apply_to_group(rows: pa.Table) -> pa.Table:
        return pa.table(func(Inbox(rows)))

    return (
        reduce(DataFrame.union, message_dfs)
        .groupBy("address")
        .applyInArrow(apply_to_group, schema)
    )


def exchange_messages(
    func: Callable[[Inbox], Iterable[Message]], *message_dfs: DataFrame
) -> DataFrame:
    """Group messages by address and apply ``func`` to each group to produce new messages."""
    arrow_schema = ddl_to_arrow_schema(MESSAGE_SCHEMA)
    return apply_by_address(
        lambda inbox: messages_to_batch(func(inbox), arrow_schema),
        MESSAGE_SCHEMA,
        *message_dfs
    )


def _pack(array: np.ndarray | pa.Array) -> tuple:
    """Compress an array, delta-encoding sorted integers.

    Integers are split into byte planes because the high bytes compress well.
    """
    if isinstance(array, pa.Array):
        data, offsets = strings_to_buffer(array)
        return "strings", [zstandard.compress(data), _pack(np.diff(offsets))]
    values = array.astype("<i8")
    is_sorted = bool(np.all(values[1:] >= values[:-1]))
    values = np.diff(values, prepend=0) if is_sorted else values
    n_bytes = max(1, (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    planes = values.view(np.uint8).reshape(-1, 8).T[:n_bytes]
    return "steps" if is_sorted else "values", [
        zstandard.compress(plane.tobytes(), 1) for plane in planes
    ]


def _unpack(encoding: str, parts: list) -> np.ndarray | pa.Array:
    if encoding == "strings":
        return buffer_to_strings(
            np.frombuffer(zstandard.decompress(parts[0]), np.uint8),
            lengths_to_offsets(_unpack(*parts[1])),
        )
    planes = [np.frombuffer(zstandard.decompress(part), np.uint8) for part in parts]
    values = np.zeros((len(planes[0]), 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return (
        np.cumsum(values.view("<i8"))
        if encoding == "steps"
        else values.view("<i8").ravel()
    )
