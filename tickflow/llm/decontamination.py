"""Detect benchmark items in documents using only Spark's built-in functions.

1. **Windows.** An item of ``n`` shingles is compared with each window of ``n`` consecutive shingles in a document.
   Almost all windows share too few shingles with the benchmark as a whole to match any item. They are filtered out
   before fingerprinting, using a bound that has no false negatives and does not identify which item a window is near.
2. **Candidates.** Windows and items get SimHash fingerprints. Two fingerprints within ``radius`` bits differ by at most
   ``radius // blocks`` bits in some block. Items are indexed under all such variants of each block, so an equi-join
   finds every item within the radius (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
3. **Verification.** Candidates are verified by the exact weighted Jaccard similarity of the two shingle multisets. An
   item's shingles are down-weighted by the number of items that contain them, so shared instructions contribute
   little. Shingles absent from the item get full weight.

Consecutive windows form a span (a *stretch* in column names), in which each step adds one shingle and removes another.
Fingerprints and similarities are running sums of these deltas, so the cost is linear even for long items.

An item with fewer words than a shingle is treated as a single shorter shingle and compared with windows of that many
words. Two single shingles are either equal or disjoint, so a join on their hashes replaces all three steps.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tickflow.llm.hamming import (
    FINGERPRINT_BITS,
    mask_to_bits,
    bits_to_mask,
    split_mask,
)
from tickflow.llm.joins import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key,
    join_few,
    to_keyed_rows,
    without_few,
)
from tickflow.session import materialise

BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"

# Weights are integers so that their sums do not depend on row order.
FULL_WEIGHT = 1024

STRETCH = [*DOCUMENT_KEY, "size", "first_start"]


@dataclass(frozen=True)
class MatchSettings:
    """A window matches an item if it is within ``radius`` bits of it and has at least ``min_similarity``.

    A verbatim copy has Hamming distance 0. At a similarity of 0.8, about 10 bits differ, and more than 17 differ in
    under 1% of cases. ``blocks`` trades index size against the number of candidates and never affects the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must lie in (0, 1]"
            )
        if self.radius < 0 or not 1 <= self.blocks <= FINGERPRINT_BITS:
            raise ValueError("the radius cannot be negative, and a block needs a bit")


def _count_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    df = materialise(df)
    return broadcast_if_small(df, df.count())


def _words() -> Column:
    return array_remove(split(lower("text"), BETWEEN_WORDS), "").alias("words")


def _shingle_count(settings: MatchSettings) -> Column:
    return size("words") - settings.shingle_words + 1


def _explode_positions(settings: MatchSettings) -> Column:
    positions = when(
        _shingle_count(settings) > 0, sequence(lit(0), _shingle_count(settings) - 1)
    )
    return explode(positions).alias("position")


def _shingle_hash(settings: MatchSettings) -> Column:
    words = (
        col("words")[col("position") + offset]
        for offset in range(settings.shingle_words)
    )
    return xxhash64(*words).alias("shingle")


def _bit_vote_expressions(count: str) -> list[str]:
    """Return one SQL aggregate per bit: shingles with the bit set minus those without, weighted by ``count``."""
    return [
        f"sum({count} * (2 * bit_get(shingle, {bit}) - 1))"
        for bit in range(FINGERPRINT_BITS)
    ]


def _fingerprint_from_votes(votes: Iterable[str]) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(bigint({vote} > 0), {bit})" for bit, vote in enumerate(votes)
        )
    )


def _weighted_item_shingles(items: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return a row per ``item`` and ``shingle`` with the item's ``size``, the count ``in_item`` and the ``weight``."""
    counts = (
        items.select("item", "words", _explode_positions(settings))
        .groupBy(
            "item", _shingle_count(settings).alias("size"), _shingle_hash(settings)
        )
        .agg(F.count("*").alias("in_item"))
    )
    weights = counts.groupBy("shingle").agg(
        ceil(FULL_WEIGHT / (1 + log(F.count("*")))).alias("weight")
    )
    return counts.join(materialise(weights), "shingle")


def _candidate_spans(
    documents: DataFrame, item_shingles: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the spans of windows that could reach ``min_similarity``, as ``stretches``, per document that has any.

    Similarity is bounded above by the fraction of a window's shingles that occur in the item, so at least that
    fraction must occur in some item of the window's size.
    """
    benchmark_shingles = materialise(item_shingles.select("shingle", "size").distinct())
    hits = (
        documents.select(*document_key(), _words())
        .select(*DOCUMENT_KEY, "words", _explode_positions(settings))
        .select(
            *DOCUMENT_KEY,
            "position",
            _shingle_hash(settings),
            _shingle_count(settings).alias("available"),
        )
        .transform(join_few, benchmark_shingles, ["shingle"])
        .groupBy(*DOCUMENT_KEY, "available", "size")
        .agg(sort_array(collect_set("position")).alias("hits"))
        .select("*", posexplode("hits").alias("number", "hit"))
    )
    # For each hit, find the windows that have it as their first hit and contain the required number of hits.
    width = least("size", "available")
    min_hits = greatest(ceil(width * settings.min_similarity - 1e-9), lit(1)).cast(
        "int"
    )
    last_required_hit = get("hits", col("number") + min_hits - 1)
    min_start = greatest(
        last_required_hit - width + 1, get("hits", col("number") - 1) + 1, lit(0)
    )
    max_start = least("hit", col("available") - width)
    starts = when(
        last_required_hit.isNotNull() & (min_start <= max_start),
        sequence(min_start, max_start),
    )
    island_id = col("start") - row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("size", "start")
    )
    return (
        hits.select(
            *DOCUMENT_KEY, "size", width.alias("width"), explode(starts).alias("start")
        )
        .withColumn("skipped", island_id)
        .groupBy(*DOCUMENT_KEY, "size", "width", "skipped")
        .agg(F.min("start").alias("first_start"), F.max("start").alias("last_start"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_list(struct("size", "width", "first_start", "last_start")).alias(
                "stretches"
            )
        )
    )


def _shingle_deltas(
    documents: DataFrame, spans: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return each ``shingle`` that enters (``change`` 1) or leaves (-1) as a span's window slides to ``start``.

    Only documents with a candidate span are shuffled and split into words again.
    """
    positions = explode(expr("sequence(first_start, last_start + width - 1)")).alias(
        "position"
    )
    deltas_sql = "stack(2, greatest(position - width + 1, first_start), 1, position + 1, -1) AS (start, change)"
    return (
        documents.select(*document_key(), "doc_id", "text")
        .transform(join_few, spans.select(*DOCUMENT_KEY), DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .join(spans, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, "doc_id", "stretches", _words())
        .select("*", inline("stretches"))
        .select("*", positions)
        .select(
            *STRETCH,
            "doc_id",
            "last_start",
            "width",
            _shingle_hash(settings),
            expr(deltas_sql),
        )
        .where(col("start") <= col("last_start"))
    )


def _fingerprint_windows(deltas: DataFrame) -> DataFrame:
    votes = {
        f"votes_{bit}": vote for bit, vote in enumerate(_bit_vote_expressions("change"))
    }
    over_clause = f"OVER (PARTITION BY {', '.join(STRETCH)} ORDER BY start ROWS UNBOUNDED PRECEDING)"
    return (
        deltas.repartition(*STRETCH)
        .groupBy(*STRETCH, "doc_id", "width", "start")
        .agg(*(expr(f"{vote} AS {name}") for name, vote in votes.items()))
        .withColumn(
            "fingerprint",
            _fingerprint_from_votes(f"sum({name}) {over_clause}" for name in votes),
        )
        .drop(*votes)
    )


def join_within_radius(
    windows: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join windows to items of equal ``size`` whose fingerprints are within ``radius`` bits, adding ``distance``."""
    masks = split_mask(-1, blocks)
    block_radius = radius // blocks
    flip_masks = [
        [
            bits_to_mask(bits)
            for count in range(block_radius + 1)
            for bits in combinations(mask_to_bits(mask), count)
        ]
        for mask in masks
    ]

    def to_long_array(values: list[int]) -> Column:
        return split(lit(",".join(map(str, values))), ",").cast("array<long>")

    exploded_blocks = posexplode(to_long_array(masks)).alias("block", "mask")
    index = (
        items.select("*", exploded_blocks)
        .withColumn(
            "flip", explode(array(*map(to_long_array, flip_masks))[col("block")])
        )
        .withColumn(
            "bits",
            col("item_fingerprint").bitwiseAND(col("mask")).bitwiseXOR(col("flip")),
        )
        .drop("mask", "flip")
    )
    probes = windows.select("*", exploded_blocks).withColumn(
        "bits", col("fingerprint").bitwiseAND(col("mask"))
    )
    joined = probes.join(
        broadcast_if_small(index, items.count() * sum(map(len, flip_masks))),
        ["size", "block", "bits"],
    )
    # A pair can match in several blocks, so deduplicate by keeping only its first matching block.
    diff = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_matches = [
        when(bit_count(diff.bitwiseAND(mask)) <= block_radius, i)
        for i, mask in enumerate(masks)
    ]
    pairs = joined.where(col("block") == coalesce(*block_matches)).withColumn(
        "distance", bit_count(diff)
    )
    return pairs.where(col("distance") <= radius).drop("block", "mask", "bits")


def _with_similarity(
    candidates: DataFrame, deltas: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    pair_key = [*STRETCH, "item"]
    change = col("change")
    weight = coalesce("weight", lit(FULL_WEIGHT))
    in_item = coalesce("in_item", lit(0))
    by_shingle = (
        Window.partitionBy(*pair_key, "shingle")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    intersection_delta = least("in_window", in_item) - least(
        col("in_window") - change, in_item
    )
    by_pair = Window.partitionBy(*pair_key).orderBy("start")
    overlaps = (
        deltas.join(candidates.select(*pair_key).distinct(), STRETCH)
        .join(
            broadcast_if_small(item_shingles.drop("size"), item_shingles.count()),
            ["item", "shingle"],
            "left",
        )
        .repartition(*pair_key)
        .withColumn("in_window", F.sum(change).over(by_shingle))
        .groupBy(*pair_key, "start")
        .agg(
            F.sum(weight * change).alias("window_weight"),
            F.sum(weight * intersection_delta).alias("shared"),
        )
        .withColumns(
            {name: F.sum(name).over(by_pair) for name in ("window_weight", "shared")}
        )
    )
    similarity = col("shared") / (
        col("window_weight") + col("item_weight") - col("shared")
    )
    return candidates.join(overlaps, [*pair_key, "start"]).withColumn(
        "similarity", similarity
    )


def _match_short_items(
    documents: DataFrame, items: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the first exact match in each document of each ``item`` whose ``n_words`` is in ``lengths``."""
    start, n_words = col("start"), col("n_words")
    starts = when(size("words") >= n_words, sequence(lit(0), size("words") - n_words))
    window_hash = xxhash64(F.slice("words", start + 1, n_words)).alias("item")
    return (
        documents.select(*document_key(), "doc_id", _words())
        .select("*", explode(lit(lengths)).alias("n_words"))
        .select("*", explode(starts).alias("start"))
        .select(*DOCUMENT_KEY, "doc_id", start, n_words, window_hash)
        .transform(join_few, items, ["n_words", "item"])
        .groupBy(*DOCUMENT_KEY, "doc_id", "item", n_words)
        .agg(F.min(start).alias("start"))
        .withColumns({"similarity": lit(1.0), "distance": lit(0)})
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the matching windows for each distinct ``item``, and the mapping from ``item`` to ``item_id``."""
    hashed_items = benchmark.select("item_id", _words()).withColumn(
        "item", xxhash64("words")
    )
    shingles = materialise(
        _weighted_item_shingles(hashed_items.dropDuplicates(["item"]), settings)
    )
    fingerprint = _fingerprint_from_votes(_bit_vote_expressions("in_item")).alias(
        "item_fingerprint"
    )
    items = materialise(
        shingles.groupBy("item", "size").agg(
            fingerprint, expr("sum(weight * in_item) AS item_weight")
        )
    )

    deltas = materialise(
        _shingle_deltas(
            documents,
            materialise(_candidate_spans(documents, shingles, settings)),
            settings,
        )
    )
    windows = _fingerprint_windows(deltas)
    candidates = materialise(
        join_within_radius(windows, items, settings.radius, settings.blocks)
    )
    matches = _with_similarity(candidates, deltas, shingles).where(
        col("similarity") >= settings.min_similarity
    )
    n_words = (col("width") + settings.shingle_words - 1).alias("n_words")
    matches = matches.select(
        *DOCUMENT_KEY, "doc_id", "item", n_words, "start", "similarity", "distance"
    )

    short_items = hashed_items.select(size("words").alias("n_words"), "item")
    short_items = short_items.where(
        col("n_words").between(1, settings.shingle_words - 1)
    )
    if lengths := short_items.agg(collect_set("n_words")).first()[0]:
        matches = matches.unionByName(
            _match_short_items(documents, materialise(short_items.distinct()), lengths)
        )
    return matches, hashed_items.select("item", "item_id").distinct()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return the best-matching window for each document and each benchmark item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``item_id``, ``similarity``, ``distance`` in bits, ``first_word`` and ``n_words``. Words
    are lowercased runs of letters and digits, so matching ignores punctuation and formatting. Ties in similarity go to
    the earliest window, and a document shorter than an item is treated as a single window.

    An item with fewer words than a shingle matches wherever its exact word sequence occurs, however common it is.
    Documents that short can only match such items. Text that is null or has no words matches nothing. Null ids are
    preserved. Duplicate rows are reported once, and items with identical words are each reported under their own id.
    """
    matches, item_ids = _find_matches(documents, benchmark, settings)
    window = struct(
        "similarity", "distance", col("start").alias("first_word"), "n_words"
    )
    best_window = max_by(window, struct("similarity", -col("start"))).alias("best")
    best_matches = matches.groupBy(*DOCUMENT_KEY, "doc_id", "item").agg(best_window)
    return best_matches.join(_count_and_maybe_broadcast(item_ids), "item").select(
        "doc_id", "item_id", "best.*"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return the documents for which :func:`find_contamination` finds no match, keeping all columns."""
    matches, _ = _find_matches(documents, benchmark, settings)
    contaminated = materialise(matches.select(*DOCUMENT_KEY).distinct())
    return without_few(to_keyed_rows(documents), contaminated).select("row.*")
