"""Sharding by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relfeat.llm.running import with_running_total, with_stored_place


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, from 0, in which the key's draw is best.

    Every key draws a number for every shard, from a hash of both, and goes to
    the shard with the lowest ``-ln(draw) / weight``. A shard so gets keys in
    proportion to its weight, and appending a shard moves keys only into it.
    Null is a key like any other. Weights are positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    key = F.col(key) if isinstance(key, str) else key
    listed = F.array(*[F.lit(float(w)) for w in weights])

    def draw(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.isNull(), key, shard), 11)
        return F.struct((-F.log((bits + 0.5) / float(2**53)) / weight).alias("cost"), shard.alias("shard"))

    return F.array_min(F.transform(listed, draw))["shard"].cast("int")


def with_shard(docs: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard (0, 1, ... without gaps).

    The shard follows from ``key`` and the weights alone. Rows with one key
    share its shard; columns named ``shard`` or ``slot`` are replaced.
    """
    placed = docs.drop("shard", "slot").withColumn("shard", rendezvous_shard(key, weights))
    return with_running_total(placed, ["shard"], F.xxhash64(F.lit("slot"), *[F.col(f"`{key}`")]), F.lit(1), "slot")


def with_shard_in_stored_order(stored: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Like :func:`with_shard`, but slots follow the order in which Parquet files hold the rows.

    A training order so holds within each shard, and copies of a row keep their distance.
    """
    placed = stored.drop("shard", "slot").withColumn("shard", rendezvous_shard(key, weights))
    return with_stored_place(placed, ["shard"], "slot")
