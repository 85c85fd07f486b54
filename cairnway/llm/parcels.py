"""Shuffle fixed-size records as batched messages, with one row per sender and recipient pair.

A language model looks up several records per token, so one row per record would take several times
the size of the text. Messages store records in a columnar layout, which compresses well. Replies
preserve request order, so they need no keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cairnway.llm.batches import to_binary_array, flatten_bytes, run_bounds

MESSAGE_SCHEMA = "recipient long, sender long, fields array<binary>"
MESSAGES_TYPE = "array<struct<recipient: long, sender: long, fields: array<binary>>>"


def apply_to_messages(
    messages: DataFrame, func: Callable, schema: str, n_shards: int
) -> DataFrame:
    """Group messages by recipient and apply ``func`` to each group."""
    return _group_by_shard(messages, "recipient", n_shards).applyInArrow(
        lambda received: func(received), schema
    )


def cogroup_with_messages(
    shards: DataFrame,
    messages: DataFrame,
    func: Callable,
    schema: str,
    n_shards: int | None = None,
) -> DataFrame:
    """Cogroup each recipient's ``shard, state`` rows with its messages and apply ``func``."""
    return (
        _group_by_shard(shards.select("shard", "state"), "shard", n_shards)
        .cogroup(_group_by_shard(messages, "recipient", n_shards))
        .applyInArrow(lambda state, received: func(state, received), schema)
    )


def shard_for_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards, so sorted keys stay grouped by shard."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def build_messages(
    recipients: np.ndarray, sender: int, *fields: np.ndarray
) -> pa.RecordBatch:
    """Build one message for each run of consecutive records with the same recipient."""
    bounds = run_bounds(recipients)
    return _build_message_batch(recipients[bounds[:-1]], sender, fields, bounds)


def pack_messages(messages: pa.RecordBatch) -> pa.ListArray:
    """Pack messages into a single ``MESSAGES_TYPE`` value to store alongside the sender's state."""
    return pa.ListArray.from_arrays([0, len(messages)], messages.to_struct_array())


class Inbox:
    """The records received by one recipient, ordered by sender."""

    def __init__(self, messages: pa.Table, *dtypes: DTypeLike):
        messages = messages.sort_by("sender")
        self.fields = []
        for i, dtype in enumerate(dtypes):
            data, offsets = flatten_bytes(
                pc.list_element(messages["fields"].combine_chunks(), i)
            )
            self.fields.append(data.view(dtype))
        self._bounds = offsets // self.fields[-1].itemsize
        self._senders = messages["sender"].to_numpy()
        self._recipient = messages["recipient"][0].as_py() if len(messages) else 0

    def reply(self, *fields: np.ndarray) -> pa.RecordBatch:
        """Build reply messages with one response per received record."""
        return _build_message_batch(
            self._senders, self._recipient, fields, self._bounds
        )


def _group_by_shard(df: DataFrame, key: str, n_shards: int | None) -> GroupedData:
    """Group by shard, assigning shards to partitions round-robin if ``n_shards`` is given.

    Hash partitioning would put several shards in some partitions and leave others empty.
    """
    if n_shards is None:
        return df.groupBy(key)
    with_shard_id = df.withColumn("number", F.col(key).cast("int"))
    n_partitions = min(
        n_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return with_shard_id.repartitionById(n_partitions, "number").groupBy("number")


def _build_message_batch(
    recipients: np.ndarray,
    sender: int,
    fields: Sequence[np.ndarray],
    bounds: np.ndarray,
) -> pa.RecordBatch:
    by_field = pa.concat_arrays(
        [to_binary_array(field, bounds).cast(pa.binary()) for field in fields]
    )
    by_row = by_field.take(np.arange(len(by_field)).reshape(len(fields), -1).T.ravel())
    return pa.record_batch(
        {
            "recipient": recipients.astype(np.int64),
            "sender": np.full(len(recipients), sender, np.int64),
            "fields": pa.ListArray.from_arrays(
                np.arange(len(bounds)) * len(fields), by_row
            ),
        }
    )
