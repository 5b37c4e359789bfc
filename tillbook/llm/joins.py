"""Joining rows with one row per key when a few keys hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it holds more than this fraction of the rows, so there are fewer than 1000 hot keys.
HOT_SHARE = 0.001


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``per_key``; null keys match each other.

    ``per_key`` has one row per key, and its column ``count`` says how many of ``rows`` hold the key. The
    hot keys, whose number is bounded whatever the data, are broadcast, so their rows stay where they are.
    All other rows meet their key in a shuffle in which no key stands out. Both inputs are read more than
    once and should be staged.
    """
    total = per_key.agg(F.sum(count)).first()[0] or 0
    renamed = per_key.withColumnsRenamed({k: f"{k} of key" for k in keys})
    is_hot = F.col(count) > F.lit(total * HOT_SHARE)
    same = [F.col(k).eqNullSafe(F.col(f"{k} of key")) for k in keys]
    extra = [f"{k} of key" for k in keys]
    hot = F.broadcast(renamed.where(is_hot))
    spread = rows.join(F.broadcast(renamed.where(is_hot).select(*extra)), same, "left_anti")
    return rows.join(hot, same).unionByName(spread.join(renamed.where(~is_hot), same)).drop(*extra)
