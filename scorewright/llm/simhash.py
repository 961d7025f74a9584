"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

A covering family of bit masks (Pagh, "Locality-sensitive hashing without false negatives", 2016) contains, for any
``radius`` bit positions, a mask that excludes all of them. Two fingerprints within that Hamming distance therefore
collide under at least one mask, so comparing fingerprints within each bucket finds every matching pair.
"""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.literals import translate
from scorewright.llm.arrays import label_components
from scorewright.llm.components import connected_components
from scorewright.llm.tables import limit_arrow_batches, save, scratch_path
from scorewright.operators.joins import lookup, union_all
from scorewright.storage import scratch_scope

SEED = 42
# The number of masks doubles with each bit of radius.
MAX_RADIUS = 6

_SHINGLES_PER_BATCH = 1 << 15


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and each component is identified by
    its smallest id. Fingerprints are deduplicated before the search. Buckets larger than ``bucket_size`` are split
    with additional masks, which bounds the work per task without affecting the result.

    Null and blank texts have fingerprint zero and are matched like any other. Text is never truncated. Matching
    uses only the text, so duplicate rows and rows with a null id are all returned; a component with only null ids
    has a null ``component_id``. Extra columns are ignored, and empty input produces no rows.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_size < 2**radius:
        raise ValueError(
            f"the radius must be from 0 to {MAX_RADIUS}, and the bucket size at least 2 ** radius"
        )
    limit_arrow_batches(documents.sparkSession)
    output_path = scratch_path(documents.sparkSession)
    with scratch_scope():
        fingerprints = save(
            documents.select(
                "doc_id", fingerprint(F.col("text"), shingle_words).alias("node")
            )
        )
        nodes = save(
            fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
        )
        components = connected_components(
            find_hamming_edges(nodes.select("node"), radius, bucket_size)
        )
        connected_nodes = nodes.join(components, "node")
        component_ids = connected_nodes.groupBy("component").agg(
            F.min("first_id").alias("linked_id")
        )
        nodes_with_ids = nodes.join(
            lookup(components, component_ids, "component"), "node", "left"
        )
        labels = nodes_with_ids.select(
            "node", F.coalesce("linked_id", "first_id").alias("component_id")
        )
        labelled = lookup(fingerprints, labels, "node")
        return save(
            labelled.select(
                "doc_id", F.col("node").alias("fingerprint"), "component_id"
            ),
            output_path,
        )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its word shingles' XXH64 hashes.

    Only A to Z are lower-cased, and words are split only on ASCII whitespace. Every occurrence of a shingle is
    counted, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return extensions of ``base_mask`` such that any ``radius`` of its free (unset) bits stay free in at least one.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``, and each such vector selects the
    bits that are not orthogonal to it. Any ``radius`` vectors share an orthogonal vector. Masks are signed longs.
    """
    # Unit vectors come first, so every extension adds a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not base_mask & bit
    ]
    bit_vectors = {
        bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)
    }
    return sorted(
        {
            base_mask
            | sum(
                bit for bit in free_bits if (bit_vectors[bit] & vector).bit_count() % 2
            )
            for vector in vectors
        }
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges (``node``, ``other``) that give the same connected components as all pairs within ``radius``.

    The input ``node`` column holds distinct fingerprints. Members of a bucket differ only in the bits that its mask
    leaves free, so oversized buckets are split again with covering masks over those bits. Each level roughly halves
    the free bits, and a bucket with ``f`` free bits has at most ``2 ** f`` members.
    """
    pending, masks, buckets = (
        fingerprints.withColumn("fixed", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        mask_family = translate(
            F.col("fixed"), {mask: build_covering_masks(radius, mask) for mask in masks}
        )
        members = pending.select(
            "node", F.explode(mask_family).alias("mask")
        ).withColumn("key", F.expr("node & mask"))
        sizes = (
            members.groupBy("mask", "key")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        members = save(lookup(members, sizes, ["mask", "key"]))

        is_within_limit = F.col("size") <= bucket_size
        buckets.append(members.filter(is_within_limit))
        pending = members.filter(~is_within_limit).select(
            "node", F.col("mask").alias("fixed")
        )
        # Safe to collect: the number of masks is bounded by a function of the radius, regardless of data size.
        masks = [row.fixed for row in pending.select("fixed").distinct().collect()]

    @F.arrow_udf("array<long>")
    def find_bucket_roots(node_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_component_roots(nodes.values.to_numpy(), radius)
                for nodes in node_lists
            ],
            pa.list_(pa.int64()),
        )

    grouped = (
        union_all(buckets)
        .groupBy("mask", "key")
        .agg(F.sort_array(F.collect_set("node")).alias("node"))
    )
    return grouped.withColumn("other", find_bucket_roots("node")).select(
        F.inline(F.arrays_zip("node", "other"))
    )


def _find_component_roots(members: np.ndarray, radius: int) -> np.ndarray:
    """Map each bucket member to the first member of its component, giving one edge per member instead of per pair."""
    bits = members.view(np.uint64)
    left, right = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= radius)
    return members[label_components(len(members), left, right)]
