"""Detect benchmark items in documents, including variants with different numbers, names or units.

Documents and items are normalised to templates: numbers, capitalised words and units become typed
placeholders, and other words are lower-cased. Sliding token windows are hashed and joined. Matches
at the same offset between document and item form an alignment, which is kept only if its
substitutions are consistent: a value repeated in the item is repeated in the document, and distinct
names in the item map to distinct names in the document.

Only built-in expressions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.llm.frames import texts_of, sanitize_text, exclude_documents
from firmweave.operators.skew import broadcast_if_small
from firmweave.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words. "One" is left out, since it is more often a pronoun.
NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
    ml liter liters litre litres gallon gallons cup cups pint pints quart quarts
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots
    $ € £ ¥ dollar dollars euro euros cent cents yen rupee rupees
    % percent degree degrees
""".split()

_TOKEN = r"[a-zA-Z\p{L}\p{M}]++|\d++(?:[.,]\d++)*+|[$€£¥%]"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for matching a document to a benchmark item.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_words: Minimum non-placeholder tokens for a window to match as a template. A window with
            fewer is too generic, and matches only with the item's original values.
        min_coverage: Fraction of an item's tokens that a document's windows must cover to match.
        min_tokens: Number of covered tokens that counts as a match regardless of ``min_coverage``.
    """

    window: int = 8
    min_words: int = 4
    min_coverage: float = 0.6
    min_tokens: int = 24

    def __post_init__(self) -> None:
        if self.window < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError("window must be positive and min_coverage lie in (0, 1]")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Match documents (``doc_id``, ``text``) to the items (``item_id``, ``text``) they contain.

    ``coverage`` is the fraction of the item's tokens that matched, and ``reparameterised`` is true
    if some matched only with substituted values. Whitespace and punctuation are ignored, and an
    item also matches when written entirely in lower or upper case.

    Null or empty texts, rows with a null id and items with fewer than ``min_words`` tokens never
    match. Rows that share an id produce one pair. Texts are never truncated, and the result is
    empty if either input is empty.
    """
    index = materialize(_item_windows(benchmark, config), "windows")
    width_counts = dict(index.groupBy("width").count().collect())
    index = broadcast_if_small(
        index.drop("width"), sum(width_counts.values()) * config.window
    )
    hits = _document_windows(docs, sorted(width_counts) or [config.window]).join(
        index, "hash"
    )

    def align_slot(slot: Column, offset: Column) -> Column:
        positioned_slot = slot.withField("place", F.col("item_place") + offset)
        return positioned_slot.withField("found", F.lower(F.get("found", offset)))

    hits = hits.withColumn("slots", F.transform("slots", align_slot))
    hits = hits.filter(F.expr("is_template OR forall(slots, s -> s.found = s.value)"))
    pair_keys = ["doc_id", "item_id", "wording", "size"]
    # An alignment has at most one window per token of its item.
    alignments = hits.groupBy(
        *pair_keys, "text_hash", F.expr("place - item_place")
    ).agg(F.expr("array_distinct(flatten(collect_set(slots))) AS slots"))
    matched_tokens = (
        alignments.filter(_is_consistent_substitution(F.col("slots")))
        .select(*pair_keys, F.inline("slots"))
        .groupBy(*pair_keys, "place")
        .agg(F.expr("every(found != value) AS changed"))
    )
    pairs = matched_tokens.groupBy(*pair_keys).agg(
        F.expr("count(*) AS covered"), F.expr("any(changed) AS changed")
    )
    coverage = F.col("covered") / F.col("size")
    return (
        pairs.filter(
            (coverage >= config.min_coverage) | (F.col("covered") >= config.min_tokens)
        )
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(coverage).alias("coverage"),
            F.every("changed").alias("reparameterised"),
        )
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Summarise the results of :func:`find_benchmark_matches` for each input row's ``doc_id``.

    The columns are ``contaminated``, the sorted ``item_ids``, the maximum ``coverage`` (0 if
    clean) and whether any item is ``reparameterised``.
    """
    matches_by_doc = find_benchmark_matches(docs, benchmark, config).groupBy("doc_id")
    match_summary = matches_by_doc.agg(
        F.expr("sort_array(collect_list(item_id)) AS item_ids"),
        F.expr("max(coverage) AS coverage"),
        F.expr("any(reparameterised) AS reparameterised"),
    )
    doc_ids = docs.select(F.col("doc_id").cast("long"))
    return doc_ids.join(match_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop all rows whose ``doc_id`` has a benchmark match."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, config))


def tokenize(text: Column) -> Column:
    """Extract the words, numbers, currency symbols and percent signs from ``text``."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def normalize_token(token: Column) -> Column:
    """Replace a number, name or unit with its placeholder, and lower-case any other token."""
    lowercase = F.lower(token)
    placeholder = F.when(lowercase.isin(NUMBER_WORDS), NUMBER).otherwise(UNIT)
    return (
        F.when(lowercase.isin(NUMBER_WORDS + UNITS), placeholder)
        .when(token.between("0", ":"), NUMBER)
        .when(token == lowercase, token)
        .when(token == F.upper(token), lowercase)
        .otherwise(NAME)
    )


def _with_token_hashes(texts: DataFrame) -> DataFrame:
    """Add a ``tokens`` column and the ``hashes`` of the normalised tokens."""
    tokenized = texts.withColumn("tokens", tokenize(F.col("text")))
    return tokenized.withColumn(
        "hashes", F.transform("tokens", lambda t: F.xxhash64(normalize_token(t)))
    )


def _window_hash(width: int | Column, max_width: int) -> Column:
    """Hash the window of ``width`` normalised tokens starting at position ``place``."""
    width = F.lit(width)
    hashes = [
        F.when(width > i, F.get("hashes", F.col("place") + i)) for i in range(max_width)
    ]
    return F.xxhash64(width, *hashes)


def _item_windows(benchmark: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Build windows for each item, both as written and lower-cased (without name placeholders)."""
    items = (
        benchmark.select("item_id", sanitize_text("text"))
        .filter("item_id IS NOT NULL")
        .distinct()
    )
    items = items.selectExpr(
        "item_id",
        "xxhash64(text) AS wording",
        "explode(array(text, lower(text))) AS text",
    )

    def to_slot(token: Column) -> Column:
        kind = F.when(
            normalize_token(token).isin(NUMBER, NAME, UNIT), normalize_token(token)
        )
        return F.struct(kind.alias("kind"), F.lower(token).alias("value"))

    windows = (
        _with_token_hashes(items)
        .withColumns(
            {"size": F.size("tokens"), "slots": F.transform("tokens", to_slot)}
        )
        .filter(F.col("size") >= max(config.min_words, 1))
        .withColumn("width", F.least("size", F.lit(config.window)))
        .withColumn("place", F.expr("explode(sequence(0, size - width))"))
        .withColumn("slots", F.expr("slice(slots, place + 1, width)"))
    )
    word_count = F.size(F.filter("slots", lambda slot: F.isnull(slot.kind)))
    return windows.select(
        _window_hash(F.col("width"), config.window).alias("hash"),
        F.col("place").alias("item_place"),
        (word_count >= config.min_words).alias("is_template"),
        *["item_id", "wording", "size", "width", "slots"],
    ).distinct()


def _document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Hash each window of the given widths. ``found`` holds the tokens starting at its position."""
    texts = _with_token_hashes(texts_of(docs).filter("doc_id IS NOT NULL"))
    positions = texts.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "tokens", "hashes"
    )
    positions = positions.withColumn(
        "place",
        F.expr(f"explode(sequence(0, greatest(size(tokens) - {widths[0]}, 0)))"),
    )
    hashes = [_window_hash(width, width) for width in widths]
    return positions.select(
        (hashes[0] if len(hashes) == 1 else F.explode(F.array(hashes))).alias("hash"),
        F.expr(f"slice(tokens, place + 1, {widths[-1]}) AS found"),
        *["doc_id", "text_hash", "place"],
    )


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that each placeholder value has a single substitute and that names map one-to-one."""
    placeholders = F.filter(slots, lambda slot: F.isnotnull(slot.kind))
    names = F.filter(slots, lambda slot: slot.kind == NAME)

    def count_distinct(slots: Column, *fields: str) -> Column:
        values = F.transform(
            slots, lambda slot: F.concat_ws(" ", *(slot[f] for f in fields))
        )
        return F.size(F.array_distinct(values))

    is_single_valued = count_distinct(placeholders, "value") == count_distinct(
        placeholders, "value", "found"
    )
    return is_single_valued & (
        count_distinct(names, "found") == count_distinct(names, "value", "found")
    )
