import math
import random
import re
from collections import Counter

import pytest

from tests.llm import plain
from tests.llm.building import documents, generate_text
from tickflow.llm import joins, queries
from tickflow.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
    join_within_radius,
)
from tickflow.llm.hamming import bits_to_mask
from tickflow.llm.tables import read_corpus_table
from tickflow.session import create_local_dataframe


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def brute_force_max_similarities(rows, items):
    """Return the maximum weighted Jaccard similarity over all item-sized windows for each (document, item) pair."""

    def build_shingles(text):
        return plain.sliding_windows(re.findall(r"[^\W_]+", text.lower()), 5)

    bags = {item_id: Counter(build_shingles(text)) for item_id, text in items}
    item_freq = Counter(shingle for bag in bags.values() for shingle in bag)

    def sum_weights(counts, bag):
        return sum(
            n * math.ceil(1024 / (1 + math.log(item_freq[key] if key in bag else 1)))
            for key, n in counts.items()
        )

    similarities = {}
    for doc_id, text in rows:
        doc_shingles = build_shingles(text)
        for item_id, bag in bags.items():
            windows = map(
                Counter,
                plain.sliding_windows(
                    doc_shingles, min(bag.total(), len(doc_shingles))
                ),
            )
            similarities[doc_id, item_id] = max(
                sum_weights(window & bag, bag) / sum_weights(window | bag, bag)
                for window in windows
            )
    return similarities


def test_edited_and_partial_copies_match_brute_force(spark):
    rng = random.Random(7)
    instruction = generate_text(rng, 12)
    items = [
        (
            item_id,
            f"{instruction * (item_id % 2)} {generate_text(rng, 10 + 14 * item_id)}",
        )
        for item_id in range(9)
    ]
    rows = []
    for doc_id in range(90):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 1, 3, 8]) :]
        for _ in range(doc_id % 3):
            words[rng.randrange(len(words))] = rng.choice(["changed", "", "two more"])
        padding = generate_text(rng, 20 * (doc_id % 2))
        rows.append((doc_id, f"{padding} {' '.join(words)} {padding}"))
    expected = {
        pair: value
        for pair, value in brute_force_max_similarities(rows, items).items()
        if value >= 0.8
    }
    assert 20 < len(expected) < 80

    # A radius of 64 covers every fingerprint, so only the prefilter could drop a match.
    input_dfs = documents(spark, rows), benchmark(spark, items)
    exhaustive_matches = find_contamination(
        *input_dfs, MatchSettings(radius=64, blocks=16)
    ).collect()
    assert {
        (row.doc_id, row.item_id): row.similarity for row in exhaustive_matches
    } == pytest.approx(expected)
    assert set(find_contamination(*input_dfs).collect()) >= {
        row for row in exhaustive_matches if row.distance <= 17
    }


def test_radius_join_returns_each_matching_pair_once(spark):
    rng = random.Random(8)
    items = [bits_to_mask(rng.sample(range(64), 32)) for _ in range(20)]
    windows = [
        rng.choice(items) ^ bits_to_mask(rng.sample(range(64), rng.randint(12, 20)))
        for _ in range(400)
    ]
    pairs_df = join_within_radius(
        create_local_dataframe(
            spark, [(1, value) for value in windows], "size int, fingerprint long"
        ),
        create_local_dataframe(
            spark, [(1, value) for value in items], "size int, item_fingerprint long"
        ),
        radius=17,
        blocks=6,
    )
    expected = [
        (window, item)
        for window in windows
        for item in items
        if ((window ^ item) % 2**64).bit_count() <= 17
    ]
    assert sorted(
        (row.fingerprint, row.item_fingerprint) for row in pairs_df.collect()
    ) == sorted(expected)


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_handles_edge_case_documents_and_items(
    spark, odd_rows, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    words_by_id = {doc_id: text.split() for doc_id, text in odd_rows if text}
    suffix = "! ".join(words_by_id[7][-30:]).upper()
    items = [
        (1, suffix),
        (1, suffix),
        (2, suffix),
        (None, " ".join(words_by_id[8][:9])),
        (4, " ".join(words_by_id[None][3:30])),
    ]
    items = benchmark(spark, items + [(5, None), (6, ""), (7, "Two words")])
    docs_df = documents(spark, odd_rows, "words", "size", "item", "row")
    matches_df = find_contamination(docs_df, items).select(
        "doc_id", "item_id", "first_word", "n_words", "similarity"
    )
    expected = [
        (7, 1, 29_970, 30, 1.0),
        (7, 2, 29_970, 30, 1.0),
        (8, None, 0, 9, 1.0),
        (None, 4, 3, 27, 1.0),
    ]
    assert Counter(map(tuple, matches_df.collect())) == Counter(
        [*expected, (5, 7, 0, 2, 1.0)]
    )
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        [1, 2, 3, 4, 6, 9, 9, None, -5, 2**62]
    )


def test_items_shorter_than_a_shingle_match_as_whole_word_sequences(spark):
    items = [
        "Zebra",
        "red fox",
        "one two three",
        "who wrote this book?",
        "a b c d e",
        "?!",
    ]
    contaminated = [
        "zebra",
        "The RED, fox and a red fox",
        "so who wrote this book",
        "a b c d e one two three",
    ]
    clean = ["zebras", "fox red", "redfox", "one two and three", "who wrote this", "?!"]
    input_dfs = documents(spark, list(enumerate(contaminated + clean))), benchmark(
        spark, list(enumerate(items))
    )
    spans = [(0, 0, 0, 1), (1, 1, 1, 2), (2, 3, 1, 4), (3, 2, 5, 3), (3, 4, 0, 5)]
    expected = [
        (doc_id, item_id, 1.0, 0, first_word, n_words)
        for doc_id, item_id, first_word, n_words in spans
    ]
    assert sorted(find_contamination(*input_dfs).collect()) == expected
    assert sorted(
        row.text for row in drop_contaminated(*input_dfs).collect()
    ) == sorted(clean)


def test_long_and_repetitive_items_match_at_distance_zero(spark, odd_rows):
    words = dict(odd_rows)[7].split()
    items_df = benchmark(spark, [(1, " ".join(words[5_000:25_000])), (2, "la " * 40)])
    matches = find_contamination(documents(spark, odd_rows), items_df).collect()
    assert sorted(matches) == [(7, 1, 1.0, 0, 5_000, 20_000), (2**62, 2, 1.0, 0, 0, 40)]


def test_empty_inputs_produce_no_matches(spark):
    rows = [(1, "one two three four five six")]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).count() == 0


def test_query_finds_verbatim_items(spark, tables):
    docs, items = (
        read_corpus_table(spark, tables, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_pairs = {
        (row.doc_id, item.item_id)
        for row in docs
        for item in items
        if item.text in row.text
    }
    assert (
        verbatim_pairs
        and {row[:2] for row in queries.benchmark_leaks(spark, tables).collect()}
        == verbatim_pairs
    )
