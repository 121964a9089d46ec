"""Large tables for the executors, broadcast in shards of bounded size that a worker reads one at a time."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shard_of(key: str, shards: Column | int) -> Column:
    """The shard of a 64-bit hash when all hashes are cut into ``shards`` equal ranges, in unsigned order."""
    upper = F.shiftrightunsigned(F.col(key), 32)
    return F.shiftrightunsigned(upper * F.lit(shards) if isinstance(shards, int) else upper * shards, 32).cast("int")


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins in the sorted ``keys``; one entry more than there are shards."""
    return np.searchsorted(((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32), np.arange(shards + 1))


def broadcast_rows(shards: DataFrame) -> list[Broadcast]:
    """Broadcast each row of ``shards`` by itself; the driver holds those of one partition at a time."""
    context = shards.sparkSession.sparkContext
    return [context.broadcast(row.asDict()) for row in shards.toLocalIterator()]


def read_shard(shard: Broadcast) -> dict[str, Any]:
    """A shard's row, read from the executor's copy each time.

    ``value`` would keep every shard in the memory of the worker once it has been used.
    """
    path = getattr(shard, "_path", None)
    return shard.load_from_path(path) if path else shard.value
