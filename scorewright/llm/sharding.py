"""Two-pass external shuffle into shards of equal row counts, using only Spark SQL functions.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenating the buckets gives a uniform random permutation of
all records, which is split into shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.literals import build_struct
from scorewright.llm.tables import ZSTD, save
from scorewright.operators.scan import scan, total_before
from scorewright.session import shuffle_partitions
from scorewright.storage import scratch_scope

# A bucket this many times the average size indicates key skew rather than random variation.
_MAX_BUCKET_SKEW = 3


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    keys: Sequence[str] | None = None,
    size: Column | None = None,
    bucket_bytes: int = 16 << 20,
    bucket_rows: int = 50_000,
) -> DataFrame:
    """Write the rows in random order to ``path/shard=N`` and return that table, with ``shard`` and ``slot`` added.

    Shard row counts differ by at most one, and ``slot`` is a row's zero-based index in its shard. ``size`` is the
    row size in bytes, by default the length of its JSON encoding. The bucket count is chosen to keep the average
    bucket within ``bucket_bytes`` and ``bucket_rows``. ``keys`` are the columns to hash, by default all. The order
    depends only on the seed and the rows, unless key skew would produce an oversized bucket. In that case the hash
    is salted with each row's input position, which costs one extra pass.

    Every row is written exactly once and unchanged, regardless of nulls or length, and duplicates each get a slot.
    Input columns named ``shard`` or ``slot`` are replaced. Empty input produces an empty table.
    """
    if min(shards, bucket_bytes, bucket_rows) < 1:
        raise ValueError("the number of shards and the bucket sizes must be positive")
    df = df.drop("shard", "slot")
    size = F.octet_length(F.to_json(F.struct("*"))) if size is None else size
    n_rows, total_bytes = df.agg(F.count("*"), F.sum(size)).first()
    n_buckets = max(
        1, math.ceil(n_rows / bucket_rows), math.ceil((total_bytes or 0) / bucket_bytes)
    )

    def assign_bucket(*columns: Column) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(n_buckets))
            .cast("int")
            .alias("bucket")
        )

    with scratch_scope():
        bucketed = df.select(
            assign_bucket(F.struct(*(keys or "*"))), F.struct("*").alias("record")
        )
        extents = _compute_bucket_extents(bucketed)
        if not extents.filter(
            F.col("length") > _MAX_BUCKET_SKEW * (n_rows / n_buckets + 16)
        ).isEmpty():
            # Salt by position to separate duplicates. Positions can change between reads, so materialise the result.
            bucketed = save(
                bucketed.select(
                    assign_bucket(F.col("bucket"), F.monotonically_increasing_id()),
                    "record",
                )
            )
            extents = _compute_bucket_extents(bucketed)

        # Co-partition both sides of the join so that the records are shuffled over the network only once.
        n_partitions = shuffle_partitions(df.sparkSession)
        permutations = _with_shuffled_positions(
            extents.repartitionById(n_partitions, "bucket"), seed
        )
        row_index = (
            F.row_number().over(
                Window.partitionBy("bucket").orderBy(F.xxhash64("record"))
            )
            - 1
        )
        indexed = bucketed.repartitionById(n_partitions, "bucket").withColumn(
            "arrival", row_index
        )
        position = F.col("start") + F.get("places", F.col("arrival"))
        positioned = indexed.join(permutations.hint("merge"), "bucket").select(
            "record", position.alias("position")
        )

        with_shard = positioned.withColumn(
            "shard", F.expr(f"position * {shards} div {max(n_rows, 1)}")
        )
        slot = F.expr(f"position - (shard * {n_rows} + {shards - 1}) div {shards}")
        sharded = with_shard.select(
            "record.*", slot.alias("slot"), F.col("shard").cast("int")
        )
        return save(
            sharded.sortWithinPartitions("shard", "slot"), path, ["shard"], ZSTD
        )


def _compute_bucket_extents(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's row count (``length``) and offset (``start``) in the global permutation."""
    lengths = bucketed.groupBy("bucket").agg(
        F.count("*").cast("int").alias("length"), F.lit(0).alias("everything")
    )
    return scan(
        save(lengths), ["everything"], ["bucket"], start=total_before(F.col("length"))
    )


def _with_shuffled_positions(buckets: DataFrame, seed: int) -> DataFrame:
    def draw_swap_index(step: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1).cast("int")

    with_draws = buckets.withColumn(
        "draws", F.transform(F.sequence(F.lit(0), F.col("length") - 1), draw_swap_index)
    )
    return fisher_yates(with_draws).select("bucket", "start", "places")


def fisher_yates(buckets: DataFrame) -> DataFrame:
    """Add ``places``: each element's final index after step ``i`` = 0, 1, ... swaps ``i`` and ``draws[i] <= i``.

    Spark arrays are immutable, so applying the swaps one at a time would be quadratic. Instead, each element's
    moves are traced. Step ``i`` creates two placements (``stays``): placement ``i`` puts element ``i`` at index
    ``draws[i]``, and placement ``n + i`` puts the displaced element at index ``i``. Sorting by index and step shows
    which step overwrites each placement, and hence its successor. Pointer doubling then finds each element's
    final placement.
    """
    n = F.size("draws")

    def get_index(placement_id: Column) -> Column:
        return F.when(placement_id < n, F.get("draws", placement_id)).otherwise(
            placement_id - n
        )

    def get_successor(current: Column, following: Column) -> Column:
        is_displaced = following["place"] == current["place"]
        return build_struct(
            stay=current["stay"],
            next=F.when(is_displaced, n + following["step"]).otherwise(current["stay"]),
        )

    placements = F.transform(
        F.sequence(F.lit(0), 2 * n - 1),
        lambda i: build_struct(place=get_index(i), step=i % n, stay=i),
    )
    successors = F.sort_array(
        F.zip_with("stays", F.slice("stays", 2, 2 * n), get_successor)
    )["next"]
    doubling_rounds = F.sequence(F.lit(0), F.ceil(F.log2(n)))
    final_placements = F.aggregate(
        doubling_rounds,
        successors,
        lambda acc, _: F.transform(acc, lambda i: F.get(acc, i)),
    )
    final_indices = F.transform(F.slice(final_placements, 1, n), get_index)
    return (
        buckets.withColumn("stays", F.sort_array(placements))
        .withColumn("places", final_indices)
        .drop("stays")
    )
