from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from scorewright.llm.sharding import fisher_yates, write_shards
from tests.llm.support import documents, table
from tests.support import sorted_tuples


def test_fisher_yates_matches_sequential_swaps(spark):
    rng = random.Random(1)
    short_cases = [
        list(draws)
        for size in range(1, 6)
        for draws in product(*(range(step + 1) for step in range(size)))
    ]
    longest_chains = [
        [max(step - 1, 0) for step in range(size)] for size in (63, 64, 65)
    ]
    cases = [
        *short_cases,
        *longest_chains,
        [rng.randint(0, step) for step in range(3000)],
    ]

    for draws, positions in fisher_yates(
        table(spark, "draws array<int>", zip(cases))
    ).collect():
        elements = list(range(len(draws)))
        for step, draw in enumerate(draws):
            elements[step], elements[draw] = elements[draw], elements[step]
        assert [elements[pos] for pos in positions] == sorted(elements)


@pytest.mark.parametrize("count", [0, 3, 103])
def test_edge_case_rows_get_unique_slots_in_balanced_shards(spark, tmp_path, count):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (None, "é" * 300_000),
        *((index, "same") for index in range(99)),
    ][:count]
    docs_df = documents(spark, rows, "bucket record position places")
    shards_df = write_shards(
        docs_df.withColumn("slot", docs_df.bucket), f"{tmp_path}/out", 5, bucket_rows=9
    )

    assert sorted_tuples(shards_df, *docs_df.columns) == sorted_tuples(docs_df)
    sizes = Counter(shard for shard, in sorted_tuples(shards_df, "shard"))
    assert {sizes[shard] for shard in range(5)} <= {count // 5, count // 5 + 1}
    assert sorted_tuples(shards_df, "shard", "slot") == [
        (shard, slot) for shard in range(5) for slot in range(sizes[shard])
    ]
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_row_order_is_shuffled_and_depends_only_on_seed(spark, tmp_path):
    def get_shuffled_ids(name, n_partitions, seed):
        shards_df = write_shards(
            spark.range(0, 4000, 1, n_partitions),
            f"{tmp_path}/{name}",
            4,
            seed,
            bucket_bytes=4000,
        )
        return np.array(sorted_tuples(shards_df, "shard", "slot", "id"))[:, 2]

    shuffled_ids = get_shuffled_ids("first", 1, 7)
    assert np.array_equal(shuffled_ids, get_shuffled_ids("again", 5, 7))
    for other_ids in (
        np.arange(4000),
        np.roll(shuffled_ids, 1),
        get_shuffled_ids("other", 1, 8),
    ):
        assert abs(np.corrcoef(shuffled_ids, other_ids)[0, 1]) < 0.06


def test_heavily_duplicated_rows_are_balanced_across_shards(spark, tmp_path):
    skewed_df = spark.range(6000).selectExpr("IF(id % 3 = 0, NULL, id) AS id")
    shards_df = write_shards(skewed_df, f"{tmp_path}/out", 4, bucket_rows=100)
    assert sorted_tuples(shards_df, "shard", "slot") == list(
        product(range(4), range(1500))
    )
    assert all(
        400 < count < 600
        for count in Counter(
            sorted_tuples(shards_df.filter("id IS NULL"), "shard")
        ).values()
    )
