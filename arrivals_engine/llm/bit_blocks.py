"""Keys that bring close fingerprints together, each shared by a bounded number of them.

Cut into blocks, two fingerprints within a few bits of each other agree in all but a few
blocks. So every such pair has one of the keys made from the other blocks in common. Where
a crowd of fingerprints shares a key, that key is given up, and the crowd is dealt out again
by more and smaller blocks, whose keys hold more bits. A pair is never lost: both of its
fingerprints had the key, so both are dealt out again.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivals_engine.llm.tables import saved

BITS = 64
#: Blocks beyond those that may differ, level by level. At three bits the keys of the last
#: level leave 16 bits open, so no more than 65,536 fingerprints can share one.
SPARE_BLOCKS = (2, 5, 9)
#: Fingerprints that may share a key before it is given up.
CROWD = 20_000


def block_keys(value: Column, max_bits: int, spare_blocks: int) -> Column:
    """An array of one key for each way to leave out ``max_bits`` blocks."""
    blocks = max_bits + spare_blocks
    edges = [round(BITS * k / blocks) for k in range(blocks + 1)]
    masks = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    kept = [sum(own) for own in combinations(masks, spare_blocks)]
    signed = F.lit([m - (1 << BITS) if m >> 63 else m for m in kept]).cast("array<long>")
    return F.transform(signed, lambda mask, k: F.xxhash64(F.lit(blocks), k, value.bitwiseAND(mask)))


def dealt_by_keys(prints: DataFrame, column: str, max_bits: int, crowd: int = CROWD) -> DataFrame:
    """``prints`` once for each of its keys, with the added column ``key``.

    ``column`` holds the fingerprints, each of them once. Any two within ``max_bits`` of
    each other share a key.
    """
    dealt = []
    for spare in SPARE_BLOCKS:
        keyed = prints.withColumn("key", F.explode(block_keys(F.col(column), max_bits, spare)))
        if spare == SPARE_BLOCKS[-1]:
            dealt.append(keyed)
            break
        counts = keyed.groupBy("key").agg(F.count("*").alias("n"))
        crowded = saved(counts.where(F.col("n") > crowd).select("key"), "crowded-keys")
        if crowded.isEmpty():
            dealt.append(keyed)
            break
        dealt.append(keyed.join(crowded, "key", "left_anti").select(*keyed.columns))
        again = keyed.join(crowded, "key", "left_semi").select(*prints.columns).distinct()
        prints = saved(again, "crowded-fingerprints")
    return reduce(DataFrame.union, dealt)
