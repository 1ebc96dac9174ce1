"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard ranks all slots of a prime-sized table in its own order: it starts at a
hashed offset and steps by a hashed skip, which visits each slot once because the
size is prime.  The shards take turns; each claims the best-ranked slot still free,
until the table is full.  All shards then own almost equally many slots, and when
one is added or removed few other slots change hands.  A row's key hashes to a slot,
so placing a row is one lookup in a small broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.tables import read_table

# Slots of the lookup table; the usual choice for some hundred shards.
TABLE_SIZE = 65537
CORPUS_SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: tuple[str, ...] | list[str], size: int = TABLE_SIZE) -> list[str]:
    """The owner of each slot.  ``size`` must be prime and at least the number of shards."""
    names = sorted(set(shards))
    if not names or not _is_prime(size) or size < len(names):
        raise ValueError("the table needs shards and a prime size of at least their number")
    turns = []
    for name in names:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        offset = int.from_bytes(digest[:8], "little") % size
        skip = int.from_bytes(digest[8:], "little") % (size - 1) + 1 if size > 2 else 1
        turns.append([name, offset, skip])
    owner: list[str | None] = [None] * size
    free = size
    while free:
        for turn in turns:
            name, slot, skip = turn
            while owner[slot] is not None:
                slot = (slot + skip) % size
            owner[slot] = name
            turn[1] = slot
            free -= 1
            if not free:
                break
    return owner


def slot_of(df: DataFrame, key: str, size: int = TABLE_SIZE) -> Column:
    """Slot of each row.  Rows without a key are spread by their other plain columns."""
    plain = [F.col(f"`{c}`") for c, kind in df.dtypes if c != key and not kind.startswith(("map", "array", "struct"))]
    spare = F.xxhash64(*plain) if plain else F.lit(0).cast("long")
    return F.pmod(F.when(F.col(key).isNull(), spare).otherwise(F.xxhash64(F.col(key))), F.lit(size)).cast("int")


def place(df: DataFrame, key: str, shards: tuple[str, ...] | list[str] = CORPUS_SHARDS,
          size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard``; columns of these names in ``df`` are replaced.

    Equal keys go to the same shard; repeated rows stay.  No row is shuffled: the
    lookup table has ``size`` rows, whatever the data, and is broadcast.
    """
    spark = df.sparkSession
    rows = df.drop("slot", "shard")
    owners = spark.createDataFrame(list(enumerate(lookup_table(shards, size))), "slot int, shard string")
    return rows.withColumn("slot", slot_of(rows, key, size)).join(F.broadcast(owners), "slot", "left") \
        .select(*[f"`{c}`" for c in rows.columns], "slot", "shard")


def write_shards(df: DataFrame, key: str, path: str, shards: tuple[str, ...] | list[str] = CORPUS_SHARDS,
                 files_per_shard: int = 4) -> None:
    """Write ``df`` as one folder per shard at the new path ``path``.

    Rows meet by shard and a part of their slot range, so no shard is one task's work.
    """
    placed = place(df, key, shards)
    placed.repartition("shard", F.col("slot") % files_per_shard).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document by its id, with the size of its text: doc_id, slot, shard, text_bytes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return place(docs, "doc_id").select("doc_id", "slot", "shard",
                                        F.coalesce(F.octet_length("text"), F.lit(0)).alias("text_bytes"))
