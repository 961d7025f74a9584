"""Bloom filter that prunes the large side of a join before the shuffle, using only Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_FILTER_LONGS = 1 << 20


def apply_bloom_filter(
    probe_side: DataFrame, build_side: DataFrame, join_key: str
) -> DataFrame:
    """Keep the rows whose ``join_key``, a 64-bit hash, is in the materialised ``build_side``, plus false positives.

    Broadcasts a Bloom filter of at most 2 ** 20 longs. The false positive rate is about 5% at ten million
    build-side keys and grows beyond that, which slows the join but never drops a match.
    """
    word_index = F.col(join_key).bitwiseAND(_MAX_FILTER_LONGS - 1)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({join_key}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = build_side.groupBy(word_index.alias("cell")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    might_contain = (word_index == F.col("cell")) & (
        F.col("bits").bitwiseAND(bitmask) == bitmask
    )
    return probe_side.join(F.broadcast(bloom_filter), might_contain, "left_semi")
