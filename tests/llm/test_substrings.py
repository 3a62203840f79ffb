import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.llm import plain
from tests.llm.building import documents, generate_text
from tickflow.llm import queries, queries_sql
from tickflow.llm.substrings import remove_repeated_passages


def assert_matches_brute_force(actual_rows, input_rows, width):
    kept_words = plain.remove_repeated_windows([text for _, text in input_rows], width)
    expected = [
        (doc_id, len(plain.split_words(text)), *words)
        for (doc_id, text), words in zip(input_rows, kept_words)
    ]
    assert Counter(
        (row.doc_id, row.n_words, *plain.split_words(row.text)) for row in actual_rows
    ) == Counter(expected)
    for row in actual_rows:
        assert row.n_removed == row.n_words - len(plain.split_words(row.text))
        assert row.n_removed == sum(span.end - span.start for span in row.removed_spans)


def test_removes_all_occurrences_and_preserves_remaining_whitespace(spark):
    rows = [(1, " x\ty a b\nc  z\n"), (2, "a  b c"), (3, "a b C\n"), (4, None)]
    result = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [" x\ty z\n", "", "a b C\n", None]
    assert [list(map(tuple, row.removed_spans)) for row in result] == [
        [(2, 5)],
        [(0, 3)],
        [],
        [],
    ]


@pytest.mark.parametrize("width, letters", [(1, 4_000), (2, 90), (7, 4), (14, 2)])
def test_densely_branching_graph_matches_brute_force(spark, width, letters):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(map(str, rng.choices(range(letters), k=rng.randint(0, 90)))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows), width).collect(), rows, width
    )


def test_overlapping_excerpts_near_window_length_match_brute_force(spark):
    rng = random.Random(6)
    source_words = generate_text(rng, 4_000).split()
    rows = []
    for doc_id in range(150):
        start = rng.randrange(len(source_words))
        excerpt = source_words[
            start : start + rng.choice([18, 34, 35, 36, 37, 120])
        ] * rng.choice([1, 1, 3])
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randint(0, 20))} {' '.join(excerpt)} {generate_text(rng, doc_id % 3)}",
            )
        )
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows)).collect(), rows, 35
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_rows):
    result_df = remove_repeated_passages(
        documents(spark, odd_rows, "n_words", "starts", "row", "id_key")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "starts",
        "row",
        "id_key",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert_matches_brute_force(result_df.collect(), odd_rows, 35)
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_repeated_passages_query_hashes_kept_words(spark, small_tables, corpus_rows):
    expected = []
    for (doc_id, text), kept_words in zip(
        corpus_rows,
        plain.remove_repeated_windows([text for _, text in corpus_rows], 35),
    ):
        n_words = len(plain.split_words(text))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(kept_words),
                hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
            )
        )
    result_df = queries.repeated_passages(spark, small_tables)
    assert result_df.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    docs_table = pq.read_table(f"{small_tables}/documents.parquet")
    assert_same_rows(
        result_df.toArrow(),
        run_sql(queries_sql.REPEATED_PASSAGES, small_tables, documents=docs_table),
    )
