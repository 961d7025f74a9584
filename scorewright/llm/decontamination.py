"""Detect benchmark items in documents, even with changed numbers, names and units. Uses only Spark SQL functions.

Every text is tokenised in two ways. In its *template* form, each number, unit and name is one typed placeholder
regardless of word count, so "Ann pays $3" equals "Mary Jane pays twenty-five euros". Its *literal* form has no
placeholders, and catches copies whose case was changed. Both ignore punctuation, spacing and the case of fixed words.

Sliding windows of both forms are hash-joined with the benchmark's. Matches at the same offset between a document and
an item form an alignment, which is reported as a leak if it is long enough and its slot values map consistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.literals import build_struct
from scorewright.llm.bloom import apply_bloom_filter
from scorewright.llm.tables import save
from scorewright.operators.joins import join_null_safe

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# English numbers that are written as one word.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Patterns for units of length, mass, volume, time, money and others. They match only directly after a number.
UNIT_WORDS = """
[kcm]?m (?:kilo|centi|milli)?met(?:er|re)s? inch(?:es)? foot feet ft yards? miles?
[km]?g (?:kilo|milli)?grams? kilos? tons? tonnes? pounds? lbs? ounces? oz
m?l (?:milli)?lit(?:er|re)s? gallons? pints? cups?
seconds? secs? minutes? mins? hours? hrs? days? weeks? months? years?
dollars? euros? cents? yen rupees? usd eur gbp
percent degrees? mph kph acres? hectares? watts? volts? joules? calories? [kmgt]b
""".split()
# Common English sentence openers, which are not treated as a name or part of one despite being capitalised.
SENTENCE_START_WORDS = """
The An This That These Those Each Every All Some He She It We They You His Her Their There
How What When Where Which Who Why Is Are Was Were Do Does Did Can Has Have Had
If And But Or So Then Now Since Because While After Before At In On For From To With By Of
Find Calculate Compute Solve Suppose Let Given Today Yesterday
""".split()

_UNIT_SYMBOL = r"[\p{Sc}%°]"
_LETTER = r"[a-z\p{L}\p{M}]"
# A prefix lookahead rejects most words before they are compared with every number word.
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted(set(letters)))}]" for letters in zip(*NUMBER_WORDS)
)
_NUMBER_WORD = (
    rf"(?i:(?={_NUMBER_WORD_PREFIX})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER})"
)
_CAPITALISED_WORD = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(SENTENCE_START_WORDS)})(?!{_LETTER})){_LETTER}++"
_NUMBER_TOKEN = rf"(?:\p{{N}}++(?:[.,/]\p{{N}}++)*+|{_NUMBER_WORD})(?:(?:[ -]|(?<=hundred) and ){_NUMBER_WORD})*+"
_NAME_TOKEN = rf"(?:(?:Mrs?|Ms|Dr|Prof)\. )?{_CAPITALISED_WORD}(?:[ -](?!{_NUMBER_WORD}){_CAPITALISED_WORD})*+"
_PLAIN_WORD = rf"(?!(?i:{_NUMBER_WORD_PREFIX}))[a-z]++{_LETTER}*+"
_TOKEN = rf" ?+({_PLAIN_WORD}|{_NUMBER_TOKEN}|{_NAME_TOKEN}|\p{{L}}{_LETTER}*+|{_UNIT_SYMBOL})"
_INTRA_TOKEN_SEPARATORS = (". ", " ", "-")
# These patterns expect tab-prefixed tokens. The slot patterns are applied in this order.
_CURRENCY_BEFORE_AMOUNT = r"\t(\p{Sc})(?<!\p{N}\t.)\t(\p{N}[^\t]*)"
_SLOT_PATTERNS = {
    NUMBER: rf"\t(?:\p{{N}}|{_NUMBER_WORD})[^\t]*",
    UNIT: rf"\t(?:{_UNIT_SYMBOL}|(?<={NUMBER}\t)(?i:{'|'.join(UNIT_WORDS)})(?![^\t]))",
    NAME: rf"\t{_CAPITALISED_WORD}[^\t]*",
}


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_fixed_words: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``reparameterised`` and the smallest matching ``item_id`` per document.

    See ``find_leaks`` for the matching rules. ``reparameterised`` marks documents matched only by template. Rows with
    the same id, including null, get the same result. If the benchmark is empty, no document is contaminated.
    """
    leaks = find_leaks(documents, benchmark, window, min_tokens, min_fixed_words)
    doc_flags = leaks.groupBy("doc_id").agg(
        F.every("is_template").alias("changed"), F.min("item_id").alias("item_id")
    )
    return join_null_safe(
        documents.select("doc_id"), doc_flags, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.col("changed").isNotNull().alias("contaminated"),
        F.coalesce("changed", F.lit(False)).alias("reparameterised"),
        "item_id",
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_fixed_words: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``is_template``, the zero-based ``first_token`` and ``n_tokens`` per alignment.

    Matching windows of ``window`` tokens must cover ``min_tokens`` of the item, or all of a shorter item. A template
    match also needs ``min_fixed_words`` fixed words and a consistent slot mapping: wherever the item repeats a value
    the document repeats its own, and distinct names stay distinct. In a template, a slot counts as one token.

    A text shorter than a window matches only an equal text. Null and empty texts match nothing, and long texts are
    not truncated. Items with equivalent tokens are reported under their smallest id. Null ids are reported as null,
    duplicate rows are reported once, and other columns are ignored. If either input is empty, so is the result.
    """
    if not 1 <= window <= min_tokens:
        raise ValueError("the window must be from 1 to min_tokens")
    item_windows = save(_build_benchmark_windows(benchmark, window))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    doc_windows = _find_candidate_windows(
        _tokenise_with_templates(texts), item_windows, window
    ).drop("template")
    matches = apply_bloom_filter(doc_windows, item_windows, "key").join(
        item_windows, ["key", "is_template"]
    )

    def align_token(symbol: Column, index: Column) -> Column:
        values = {
            name: F.lower(F.get(f"{name}s", index)) for name in ("item_value", "value")
        }
        return build_struct(position=F.col("start") + index, symbol=symbol, **values)

    alignment_keys = [
        "doc_id",
        "text_hash",
        "item_id",
        "item_hash",
        "item_length",
        "is_template",
        "offset",
    ]
    alignments = (
        matches.withColumn("offset", F.col("start") - F.col("item_start"))
        .select(
            *alignment_keys,
            F.explode(F.transform("template", align_token)).alias("token"),
        )
        .groupBy(*alignment_keys)
        .agg(F.collect_set("token").alias("tokens"))
    )
    tokens = F.col("tokens")
    slots = F.filter(tokens, lambda token: _is_slot(token["symbol"]))
    is_valid_template = (
        F.size(tokens) - F.size(slots) >= min_fixed_words
    ) & _has_consistent_slot_mapping(slots)
    is_leak = (F.size(tokens) >= F.least(F.lit(min_tokens), "item_length")) & (
        ~F.col("is_template") | is_valid_template
    )
    span_columns = F.array_min(tokens["position"]).alias("first_token"), F.size(
        tokens
    ).alias("n_tokens")
    return alignments.filter(is_leak).select(
        "doc_id", "item_id", "is_template", *span_columns
    )


def _tokenise_with_templates(df: DataFrame) -> DataFrame:
    """Tokenise ``text`` into a template row and a literal row, with ``values`` and lower-case ``template`` symbols."""
    tab = F.lit("\t")
    templated = F.col("ordered")
    words = F.col("text")
    for placeholder, pattern in _SLOT_PATTERNS.items():
        templated = F.regexp_replace(templated, pattern, f"\t{placeholder}")
    for separator in _INTRA_TOKEN_SEPARATORS:
        words = F.replace(words, F.lit(separator), tab)
    token_strings = {
        "symbols": F.lower(templated),
        "fillings": F.col("ordered"),
        "words": F.lower(words),
    }
    tokenised = (
        df.withColumn(
            "text",
            F.concat(
                tab, F.array_join(F.regexp_extract_all("text", F.lit(_TOKEN), 1), "\t")
            ),
        )
        .withColumn(
            "ordered", F.regexp_replace("text", _CURRENCY_BEFORE_AMOUNT, "\t$2\t$1")
        )
        .withColumns(
            {
                name: F.split(F.ltrim(column, tab), "\t")
                for name, column in token_strings.items()
            }
        )
    )
    template = build_struct(
        is_template=True, template=F.col("symbols"), values=F.col("fillings")
    )
    literal = build_struct(
        is_template=False, template=F.col("words"), values=F.col("words")
    )
    return tokenised.select("*", F.inline(F.array(template, literal))).drop(
        "text", "ordered", *token_strings
    )


def _last_window_start(window: int) -> Column:
    return F.greatest(F.size("template") - window, F.lit(0))


def _explode_windows(
    tokenised: DataFrame, window: int, first_start: Column, last_start: Column
) -> DataFrame:
    """Slice ``template`` and ``values`` into one window per ``start`` in the inclusive range, with a hash ``key``."""
    slices = {
        name: F.slice(name, F.col("start") + 1, window)
        for name in ("template", "values")
    }
    exploded = tokenised.withColumn(
        "start", F.explode(F.sequence(first_start, last_start))
    )
    return exploded.withColumns(slices).withColumn("key", F.xxhash64("template"))


def _find_candidate_windows(
    tokenised: DataFrame, item_windows: DataFrame, window: int
) -> DataFrame:
    """Return a superset of the windows that match a benchmark window, without hashing a window at every token.

    Probes of just over half a window are sampled at a stride such that each window fully contains exactly one.
    A window can match a benchmark window only if its probe also occurs in a benchmark item.
    """
    stride = max(window // 2, 1)

    def explode_probes(df: DataFrame, positions: Column) -> DataFrame:
        probe = F.xxhash64(
            *(
                F.get("template", F.col("at") + offset)
                for offset in range(window - stride + 1)
            )
        )
        return df.withColumn("at", F.explode(positions)).withColumn("probe", probe)

    item_probes = explode_probes(item_windows, F.sequence(F.lit(0), F.lit(stride - 1)))
    doc_probes = explode_probes(
        tokenised,
        F.sequence(F.lit(0), _last_window_start(window) + stride - 1, F.lit(stride)),
    )
    first_start = F.greatest(F.col("at") - stride + 1, F.lit(0))
    last_start = F.least("at", _last_window_start(window))
    return _explode_windows(
        apply_bloom_filter(doc_probes, item_probes, "probe"),
        window,
        first_start,
        last_start,
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build the benchmark items' windows. Items that are re-parameterisations of each other share one template."""
    tokenised = _tokenise_with_templates(
        benchmark.select("item_id", "text").filter(F.col("text").rlike(_TOKEN))
    )
    tagged_tokens = F.zip_with(
        "template", "values", lambda symbol, value: F.concat(symbol, F.lower(value))
    )
    first_positions = F.transform(
        "filled",
        lambda token: F.when(_is_slot(token), F.array_position("filled", token)),
    )
    deduplicated = (
        tokenised.withColumn("filled", tagged_tokens)
        .groupBy(
            "is_template",
            "template",
            first_positions.alias("first_uses"),
            F.size("filled").alias("item_length"),
        )
        .agg(F.min("item_id").alias("item_id"), F.min("values").alias("values"))
        .withColumn("item_hash", F.xxhash64("template", "values"))
        .drop("first_uses")
    )
    # Drop placeholder-only windows, such as a table of numbers, because they cannot identify a text's source.
    windows = _explode_windows(
        deduplicated, window, F.lit(0), _last_window_start(window)
    ).filter(~F.forall("template", _is_slot))
    return windows.withColumnsRenamed({"start": "item_start", "values": "item_values"})


def _is_slot(symbol: Column) -> Column:
    return symbol.startswith("<")


def _has_consistent_slot_mapping(slots: Column) -> Column:
    """Check that each item value maps to one document value, and each document name to one item name."""

    def maps_uniquely(tokens: Column, source_field: str, target_field: str) -> Column:
        def build_pair(token: Column) -> Column:
            # A title or heading may be tokenised as part of a name, so names also match on a whole-word suffix.
            reversed_target = F.concat(
                F.reverse(token[target_field]),
                F.when(token["symbol"] == NAME, " ").otherwise("\t"),
            )
            return build_struct(
                given=F.concat(token["symbol"], token[source_field]),
                ending=reversed_target,
            )

        def check_pair(prev: Column, curr: Column) -> Column:
            return F.when(
                (prev["given"] != curr["given"])
                | curr["ending"].startswith(prev["ending"]),
                curr,
            )

        return F.aggregate(
            F.sort_array(F.transform(tokens, build_pair)),
            build_struct(given="", ending=""),
            check_pair,
        ).isNotNull()

    name_slots = F.filter(slots, lambda token: token["symbol"] == NAME)
    return maps_uniquely(slots, "item_value", "value") & maps_uniquely(
        name_slots, "value", "item_value"
    )
