"""Places documents on shards through a lookup table filled by permutations.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming the first slot of its order that is
still free, so all get nearly the same number of slots.  A document's hash
names its slot.  When a shard joins or leaves, few of the other slots change
hands, so most documents stay where they are.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table

#: A prime well above 100 times the number of shards; the table takes about 1 MB.
SLOTS = 65_537


def slot_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The number of the shard that owns each slot.

    ``slots`` is prime, so that every step size visits all slots.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and at most one for each slot")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots are not a prime number")
    start = np.array([xxhash.xxh3_64_intdigest(name, 1) % slots for name in shards])
    step = np.array([xxhash.xxh3_64_intdigest(name, 2) % (slots - 1) + 1 for name in shards])
    owner, turn, claimed = np.full(slots, -1, np.int32), np.zeros(len(shards), np.int64), 0
    while claimed < slots:
        for shard in range(min(len(shards), slots - claimed)):
            slot = (start[shard] + turn[shard] * step[shard]) % slots
            while owner[slot] >= 0:
                turn[shard] += 1
                slot = (start[shard] + turn[shard] * step[shard]) % slots
            owner[slot] = shard
            turn[shard] += 1
        claimed += min(len(shards), slots - claimed)
    return owner


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; columns of these names are replaced.

    Rows with equal keys go to the same shard.  A row without a key is placed
    by its whole content, so that missing keys do not pile up on one shard.
    """
    docs = docs.drop("slot", "shard")
    owner = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(slot_table(shards, slots).tolist())], "slot int, shard string")
    spread = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*docs.columns))
    return docs.withColumn("slot", F.pmod(spread, F.lit(slots)).cast("int")).join(F.broadcast(owner), "slot", "left")


def document_shards(spark: SparkSession, base: str, shards: int = 256) -> DataFrame:
    """The shard of every document."""
    names = [f"shard-{n:05d}" for n in range(shards)]
    return place(read_table(spark, base, "documents").select("doc_id"), names).select("doc_id", "slot", "shard")
