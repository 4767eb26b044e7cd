"""A blocked Bloom filter as a small table: one row per block of 256 bits.

All four bits of a key lie in one block, so a probe is one broadcast hash join
on the block number and four bit tests, without any Python.  The filter has at
most ``blocks`` rows whatever the number of keys, which bounds the broadcast;
more keys only let more false positives through, and callers remove those with
an exact join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 65,536 blocks of 256 bits are 2 MB and pass about 2% of foreign keys when they hold a million.
BLOCKS = 1 << 16
#: The most blocks of a filter that is sized by its keys: 32 MB.
MOST_BLOCKS = 1 << 20
WORDS = 4


def blocks_for(keys: int) -> int:
    """Blocks that hold 16 to 32 of so many keys each, and pass 3% of foreign ones at most, up to ``MOST_BLOCKS``."""
    return min(MOST_BLOCKS, max(BLOCKS, 1 << (keys // 32).bit_length()))


def _bits(key: Column) -> list[Column]:
    """One bit for each 64-bit word of the key's block."""
    h = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def build(keys: DataFrame, key: str, blocks: int = BLOCKS) -> DataFrame:
    """The filter over column ``key``; null keys are not held.  At most ``blocks`` rows."""
    held = keys.where(F.col(key).isNotNull()).select(
        _block(F.col(key), blocks).alias("_block"), *[b.alias(f"_w{i}") for i, b in enumerate(_bits(F.col(key)))])
    return held.groupBy("_block").agg(*[F.bit_or(f"_w{i}").alias(f"_w{i}") for i in range(WORDS)])


def mark(rows: DataFrame, key: str, bloom: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Add boolean ``possible``: true for every row whose ``key`` is held, and for few others."""
    tested = rows.withColumn("_block", _block(F.col(key), blocks)).join(F.broadcast(bloom), "_block", "left")
    hit = reduce(lambda a, b: a & b, [F.col(f"_w{i}").bitwiseAND(b) != 0 for i, b in enumerate(_bits(F.col(key)))])
    return (tested.withColumn("possible", F.coalesce(F.col(key).isNotNull() & hit, F.lit(False)))
            .drop("_block", *[f"_w{i}" for i in range(WORDS)]))


def possible(rows: DataFrame, key: str, bloom: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Only the rows whose ``key`` may be held."""
    return mark(rows, key, bloom, blocks).where("possible").drop("possible")
