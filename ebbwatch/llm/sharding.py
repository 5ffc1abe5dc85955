"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in SQL functions alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ebbwatch.llm.columns import AliasedTable
from ebbwatch.llm.positions import with_row_numbers

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757
LOW_32_MASK = 0xFFFFFFFF

# A key jumps about ln(shards) times. More jumps than this have a probability below 1e-50.
MAX_JUMPS = 128


def _next_random(state: Column) -> Column:
    """``state * MULTIPLIER + 1`` modulo 2^64, in halves, because ANSI arithmetic does not wrap."""
    high_factor = (MULTIPLIER >> 32) + 1
    low_factor = MULTIPLIER - (high_factor << 32)
    high = shiftright(state, 32)
    low = state.bitwiseAND(LOW_32_MASK)
    lower = low * low_factor + 1
    upper = shiftright(lower, 32) + high * low_factor + low * high_factor
    return shiftleft(upper, 32).bitwiseOR(lower.bitwiseAND(LOW_32_MASK))


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key. One more shard takes keys only into itself."""
    if not 0 < shards < 2**31:
        raise ValueError(f"cannot make {shards} shards")

    def jump(walk: Column, _: Column) -> Column:
        stride = float(2**31) / (shiftrightunsigned(walk["random"], 33) + 1)
        jumped = struct(
            _next_random(walk["random"]).alias("random"),
            walk["next"].alias("shard"),
            floor((walk["next"] + 1) * stride).alias("next"),
        )
        return when(walk["next"] < shards, jumped).otherwise(walk)

    def finish(walk: Column) -> Column:
        unfinished = raise_error(f"a key needs more than {MAX_JUMPS} jumps")
        return (
            when(walk["next"] < shards, unfinished).otherwise(walk["shard"]).cast("int")
        )

    zero = lit(0).cast("long")
    start = struct(
        _next_random(key).alias("random"), zero.alias("shard"), zero.alias("next")
    )
    return aggregate(sequence(lit(1), lit(min(shards, MAX_JUMPS))), start, jump, finish)


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard of a key of any type. Null is a key like any other."""
    return jump_hash(xxhash64(key), shards)


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard``, and its ``slot`` there, which is gapless from 0 in key order.

    The shard depends on nothing but the key and the number of shards. Rows with the same key,
    null included, share a shard and take neighbouring slots. Texts and other columns are carried
    along unread, except that columns named like the outputs are replaced.
    """
    carried = AliasedTable(rows)
    sharded = carried.rows.withColumn("shard", shard_of(carried[key], shards))
    numbered = with_row_numbers(sharded, "shard", [carried[key]], "slot")
    return carried.restore(numbered, "shard", "slot")


def rows_to_move(
    rows: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that change places with the number of shards, with ``shard`` and ``new_shard``."""
    places = {"shard": shard_of(key, shards), "new_shard": shard_of(key, new_shards)}
    return rows.withColumns(places).where(col("shard") != col("new_shard"))


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet folder with a subfolder per shard. Many tasks share a large shard."""
    sharded = rows.withColumn("shard", shard_of(key, shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
