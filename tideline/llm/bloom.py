"""Bloom filters as small tables of bitmap blocks, tested inside Spark plans.

A key falls on one block and on two bits in it.  A filter holds at most
``MAX_BLOCKS`` rows of 4 KB, whatever the size of the input, so it can always
be broadcast.  Keys beyond that fill the filter more: more rows are reported
as possible members, and none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import count_rows, materialize

BLOCK_BITS = 32_768
BITS_PER_KEY = 16
MAX_BLOCKS = 8_192


class KeyFilter:
    """Tells, without a shuffle, which rows may hold one of the keys of a table.

    With ``repeated``, only the positions that two or more rows of the table
    fall on are set: a row whose key occurs once is then told apart from rows
    with repeated keys, but for a few false alarms.
    """

    def __init__(self, rows: DataFrame, key: str, repeated: bool = False) -> None:
        self.blocks = min(MAX_BLOCKS, max(1, -(-count_rows(rows) * BITS_PER_KEY // BLOCK_BITS)))
        bits = rows.select(self._block(F.col(key)).alias("block"), F.explode(F.array(*self._bits(F.col(key)))).alias("bit"))
        if repeated:
            bits = bits.groupBy("block", "bit").count().where("count > 1")
        self.table = materialize(bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")), "key-filter")

    def _block(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.blocks))

    @staticmethod
    def _bits(key: Column) -> list[Column]:
        other = F.xxhash64(key, F.lit(1))
        return [F.pmod(other, F.lit(BLOCK_BITS)), F.pmod(F.shiftright(other, 32), F.lit(BLOCK_BITS))]

    @staticmethod
    def _is_set(bit: Column) -> Column:
        byte = F.substring(F.col("bitmap"), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(bit, F.lit(8)).cast("int")) == 1

    def flag(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add a boolean column: false only if the filter's table lacks the key (or does not repeat it)."""
        first, second = self._bits(F.col(key))
        return (rows.withColumn("block", self._block(F.col(key)))
                .join(F.broadcast(self.table), "block", "left")
                .withColumn(name, F.coalesce(self._is_set(first) & self._is_set(second), F.lit(False)))
                .drop("block", "bitmap"))


def drop_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is not in a table of one column ``id``.

    Only rows that the filter cannot clear are shuffled with their texts.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"))
    flagged = KeyFilter(ids, "id").flag(packed, "key", "listed")
    unsure = flagged.where("listed").join(ids, F.col("key") == F.col("id"), "left_anti")
    return flagged.where(~F.col("listed")).select("row").unionByName(unsure.select("row")).select("row.*")
