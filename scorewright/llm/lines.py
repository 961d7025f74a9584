"""Exact and near-duplicate line removal using only Spark SQL functions.

Lines are compared as sequences of words. Two lines within ``max_edits`` insertions, deletions or substitutions
can be made equal by deleting at most that many words from each, so joining their deletion neighbourhoods finds them
(Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007):

1. Deduplicate identical lines, keeping the earliest occurrence.
2. Filter out lines that share no segment with another line, since they cannot have a near duplicate.
3. Generate all deletion variants of the remaining lines as hashed join keys.
4. Join each variant to the earliest line with the same key, which avoids an all-pairs join on hot keys.
5. Verify each candidate pair by computing the edit distance on the actual words.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.literals import build_struct
from scorewright.functions.numeric import zero_if_null
from scorewright.llm.bloom import apply_bloom_filter
from scorewright.llm.tables import row_key, save, scratch_path
from scorewright.storage import scratch_scope

# Two independent hashes of a line's words.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SPACE = r"[ \t\x0B\f\r]"


def deduplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Remove the lines found by ``duplicate_lines``, returning one row per input row.

    ``text`` is replaced, and ``n_exact_removed`` and ``n_near_removed`` are added or replaced. All other columns
    pass through. Blank lines and null texts are preserved. If all of its lines are removed, a text becomes empty.
    """
    duplicates = duplicate_lines(documents, max_edits, min_words)
    line_no = F.col("place.line_no")
    is_exact = F.col("distance") == 0
    # Put the hash first in the key: Spark sorts by a leading long much faster than by a struct.
    removals = duplicates.groupBy(
        F.col("place.document.text_hash").alias("hash"),
        F.col("place.document").alias("key"),
    ).agg(
        F.collect_set(F.when(is_exact, line_no)).alias("exact"),
        F.collect_set(F.when(~is_exact, line_no)).alias("near"),
    )
    keyed_rows = documents.select(
        row_key()["text_hash"].alias("hash"),
        row_key().alias("key"),
        F.struct("*").alias("row"),
    )
    joined = keyed_rows.join(removals.hint("merge"), ["hash", "key"], "left")

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.concat("exact", "near")
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    row = F.col("row").withField("text", F.nvl2("lines", deduplicated_text, "row.text"))
    for match_type in ("exact", "near"):
        row = row.withField(
            f"n_{match_type}_removed", zero_if_null(F.array_size(match_type))
        )
    with_lines = joined.withColumn(
        "lines", F.when(F.col("exact").isNotNull(), F.split("row.text", "\n"))
    )
    return with_lines.select(row.alias("row")).select("row.*")


def duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Return each duplicate line's location (``place``), its ``earlier`` match and their word edit ``distance``.

    A location contains ``document.doc_id`` and a zero-based ``line_no``. Locations are ordered by id (nulls first),
    text hash and line number. The earlier line may itself be a duplicate. Lines with fewer than ``min_words`` words
    only match exactly, because a single edit makes them a different line. Whitespace is normalised before comparison,
    and blank lines and null or empty texts are never duplicates.

    Lines and texts are never truncated; a line of ``n`` words has about ``n ** max_edits`` variants. Rows with the
    same id and text are treated as one document, whose exact duplicates are listed once per row. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and below min_words")
    exact_path, near_path = (scratch_path(documents.sparkSession) for _ in range(2))
    texts = documents.select(row_key().alias("document"), "text")
    with scratch_scope():
        digests = (
            F.xxhash64(F.lit(name), "line").alias(name) for name in _DIGEST_COLUMNS
        )
        n_spaces = F.octet_length("line") - F.octet_length(
            F.replace("line", F.lit(" "))
        )
        segments = F.when(F.col("length") >= min_words, _segment_keys(max_edits)).alias(
            "segments"
        )
        hashed_lines = save(
            _explode_lines(texts)
            .withColumn("length", n_spaces + 1)
            .select("place", *digests, segments)
        )
        agg_exprs = (
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("segments").alias("segments"),
        )
        distinct_lines = save(hashed_lines.groupBy(*_DIGEST_COLUMNS).agg(*agg_exprs))

        repeated_lines = distinct_lines.filter("copies > 1").select(
            *_DIGEST_COLUMNS, F.col("place").alias("earlier")
        )
        exact_duplicates = hashed_lines.join(repeated_lines, _DIGEST_COLUMNS).filter(
            "earlier < place"
        )
        # Run this join as its own stage, so that AQE can split partitions skewed by a very frequent line.
        duplicates = save(
            exact_duplicates.select("place", "earlier", F.lit(0).alias("distance")),
            exact_path,
        )
        if max_edits:
            duplicates = duplicates.unionByName(
                save(
                    _find_near_duplicates(
                        _find_candidate_lines(texts, distinct_lines), max_edits
                    ),
                    near_path,
                )
            )
        return duplicates


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per non-blank ``line`` with its ``place``, collapsing whitespace to single spaces."""
    normalised_text = F.regexp_replace("text", f"{_SPACE}(?:{_SPACE}+|(?<! ))", " ")
    lines = texts.select(
        "document",
        F.posexplode(F.split(normalised_text, "\n")).alias("line_no", "line"),
    )
    return lines.selectExpr(
        "struct(document, line_no) AS place", "trim(line) AS line"
    ).filter("line != ''")


def _segment_keys(max_edits: int) -> Column:
    """Hash segments of a ``line`` of ``length`` words into blocking keys.

    Lines within ``max_edits`` share a key, because at least one of ``max_edits + 1`` disjoint segments is unedited.
    An unedited first segment is a common prefix, a last one is a common suffix, and an inner one is shifted by at
    most ``max_edits`` words. The shorter line determines the segment width, which is rounded down so that lines of
    similar length usually use the same width.
    """

    def hash_segments(width: Column) -> Column:
        def take_words(text: Column, count: Column) -> Column:
            return F.call_function("substring_index", text, F.lit(" "), count)

        line = F.col("line")
        shifts = product(range(1, max_edits), range(-max_edits, max_edits + 1))
        inner_segments = [
            (index, take_words(take_words(line, (index + 1) * width + shift), -width))
            for index, shift in shifts
        ]
        segments = [
            (0, take_words(line, width)),
            *inner_segments,
            (max_edits, take_words(line, -width)),
        ]
        return F.array(
            *(F.xxhash64(F.lit(index), segment) for index, segment in segments)
        )

    raw_widths = (
        ((F.col("length") - n_deleted) / (max_edits + 1)).cast("int")
        for n_deleted in (0, max_edits)
    )
    widths = F.array(
        *(F.when(width < 8, width).otherwise(width - width % 4) for width in raw_widths)
    )
    return F.flatten(F.transform(F.array_distinct(widths), hash_segments))


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the ``place`` and ``words`` of the distinct lines that share a segment with another line."""
    segments = distinct_lines.select("place", F.explode("segments").alias("segment"))
    place_hash = F.xxhash64("place").alias("place_hash")
    candidate_keys = save(
        _filter_duplicate_keys(segments, "segment").select(
            place_hash, "place", "place.document"
        )
    )
    lines = _explode_lines(
        apply_bloom_filter(texts, candidate_keys, "document.text_hash")
    ).select(place_hash, "place", "line")
    candidates = apply_bloom_filter(lines, candidate_keys, "place_hash").join(
        candidate_keys, ["place_hash", "place"], "left_semi"
    )
    return save(
        candidates.dropDuplicates(["place_hash", "place"]).select(
            "place", F.split("line", " ").alias("words")
        )
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose hash ``key`` is not unique. Expects a materialised table with few such rows."""
    duplicate_keys = save(df.groupBy(key).count().filter("count > 1").select(key))
    return apply_bloom_filter(df, duplicate_keys, key).join(
        duplicate_keys, key, "left_semi"
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Match each distinct line (``place``, ``words``) to the earliest preceding line within ``max_edits``."""
    variants = save(
        _with_gap_keys(
            _filter_duplicate_keys(
                save(_generate_deletion_variants(lines, max_edits)), "variant"
            ),
            max_edits,
        )
    )
    earliest = variants.groupBy("key", "unshared").agg(F.min("place").alias("earlier"))
    matches = variants.drop("unshared").join(earliest, "key")
    is_candidate = (F.col("earlier") < F.col("place")) & (
        F.col("deleted") + F.col("unshared") <= max_edits
    )
    candidate_pairs = matches.filter(is_candidate).select("place", "earlier").distinct()

    pairs_with_words = candidate_pairs.join(
        lines.toDF("earlier", "earlier_words"), "earlier"
    ).join(lines, "place")
    distance = edit_distance(F.col("words"), F.col("earlier_words"), max_edits).alias(
        "distance"
    )
    earliest_match = F.min(
        F.when(F.col("distance") <= max_edits, F.struct("earlier", "distance"))
    ).alias("match")
    verified = (
        pairs_with_words.select("place", "earlier", distance)
        .groupBy("place")
        .agg(earliest_match)
    )
    return verified.filter("match IS NOT NULL").select("place", "match.*")


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate the ``variant`` hash and ``gaps`` for every way to delete up to ``max_edits`` words from each line.

    A sequence's hash is the XOR of its (word, position) hashes, so each variant takes constant time regardless of
    line length. ``shifted[d]`` is the hash of the whole line shifted left by ``d`` positions. ``changes[d]`` holds,
    for each word, the XOR delta that removes it after ``d`` earlier deletions and shifts the preceding words back
    by one.
    """

    def hash_words(shift: Column) -> Column:
        return F.transform(
            "words", lambda word, position: F.xxhash64(word, position - shift)
        )

    def compute_deltas(n_deleted: int) -> Column:
        old = F.col("terms")[n_deleted]
        new = F.col("terms")[n_deleted + 1]
        return F.zip_with(
            _prefix_xor(F.zip_with(old, new, _xor), F.size(old)), old, _xor
        )

    variants = lines.withColumn(
        "terms", F.transform(F.sequence(F.lit(0), F.lit(max_edits)), hash_words)
    ).select(
        "place",
        F.transform(
            "terms", lambda hashes: F.aggregate(hashes, F.lit(0).cast("long"), _xor)
        ).alias("shifted"),
        F.array(*map(compute_deltas, range(max_edits))).alias("changes"),
        F.size("words").alias("length"),
    )
    # Explode each deletion over the positions after the previous one. The position past the end means no deletion.
    variant, position, length, gaps = (
        F.col("shifted")[0],
        F.lit(-1),
        F.col("length"),
        [],
    )
    for n_deleted in range(max_edits):
        next_positions = F.explode(F.sequence(F.least(position + 1, length), length))
        variants, position = variants.withColumn(
            f"position_{n_deleted}", next_positions
        ), F.col(f"position_{n_deleted}")
        shift_delta = _xor(F.col("shifted")[n_deleted], F.col("shifted")[n_deleted + 1])
        variant = _xor(
            variant,
            zero_if_null(
                _xor(F.get(F.col("changes")[n_deleted], position), shift_delta)
            ),
        )
        gaps.append(
            F.when(position < length, position - n_deleted).alias(f"gap_{n_deleted}")
        )
    return variants.select(
        "place", variant.alias("variant"), F.struct(*gaps).alias("gaps")
    )


def _with_gap_keys(variants: DataFrame, max_edits: int) -> DataFrame:
    """Explode each variant into one join ``key`` per subset of its gaps.

    Deletions at the same gap in both lines count as one substitution; any other deletion is a separate edit. The
    distance between two lines with the same key is therefore at most the number of words ``deleted`` from one plus
    the other's ``unshared`` gaps.
    """
    gaps = [F.col(f"gaps.gap_{index}") for index in range(max_edits)]
    key_arrays = []
    for n_deleted in range(max_edits + 1):
        subsets = (
            subset
            for size in range(n_deleted + 1)
            for subset in combinations(gaps[:n_deleted], size)
        )
        keys = (
            build_struct(
                key=F.xxhash64("variant", *subset), unshared=n_deleted - len(subset)
            )
            for subset in subsets
        )
        key_arrays.append(F.array(*keys))
    with_counts = variants.withColumn(
        "deleted", F.size(F.array_compact(F.array(*gaps)))
    )
    return with_counts.select(
        "place", "deleted", F.inline(F.get(F.array(*key_arrays), F.col("deleted")))
    )


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _prefix_xor(values: Column, length: Column) -> Column:
    """Compute the inclusive prefix XOR of an array, doubling the stride on each pass (Hillis-Steele scan)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, index: F.coalesce(
                _xor(value, F.get(acc, index - stride)), value
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(length).cast("int")), values, scan_step
    )


def edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Compute the Levenshtein distance between two non-empty arrays, capped at ``max_distance + 1``."""
    diagonals = range(-max_distance, max_distance + 1)
    cap = F.lit(max_distance + 1)

    def get_cell(band: Column, diagonal: Column | int) -> Column:
        return F.coalesce(F.get(band, diagonal + max_distance), cap)

    def advance_band(band: Column, row: Column) -> Column:
        cells = []
        for diagonal in diagonals:
            is_mismatch = ~F.get(left, row).eqNullSafe(F.get(right, row + diagonal))
            insertion_cost = cells[-1] + 1 if cells else cap
            cells.append(
                F.least(
                    get_cell(band, diagonal) + is_mismatch.cast("int"),
                    get_cell(band, diagonal + 1) + 1,
                    insertion_cost,
                )
            )
        return F.array(*cells)

    initial_band = F.array(
        *(F.lit(diagonal) if diagonal >= 0 else cap for diagonal in diagonals)
    )
    final_band = F.aggregate(
        F.sequence(F.lit(0), F.size(left) - 1), initial_band, advance_band
    )
    return F.least(get_cell(final_band, F.size(right) - F.size(left)), cap)
