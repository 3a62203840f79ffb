import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.building import documents
from tests.llm.plain import assert_gradients_match_finite_differences
from tickflow.llm import byte_network, queries
from tickflow.llm.arrays import Ragged
from tickflow.llm.byte_network import CHUNK_BYTES, PADDING, split_into_chunks
from tickflow.llm.quality import QualityClassifier, QualitySettings
from tickflow.llm.tables import read_corpus_table
from tickflow.session import create_local_dataframe


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_chunks_overlap_and_cover_whole_texts():
    text = bytes(np.random.default_rng(0).integers(0, 200, 700, np.uint8))
    chunks, counts = split_into_chunks(Ragged.of_bytes(pa.array([b"ab", None, text])))
    assert counts.tolist() == [1, 1, 3]
    padded = [prefix.ljust(CHUNK_BYTES, bytes([PADDING])) for prefix in (b"ab", b"")]
    assert list(map(bytes, chunks)) == [*padded, text[:256], text[248:504], text[-256:]]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    chunks = rng.integers(0, 30, (5, CHUNK_BYTES))
    counts = np.array([2, 3])
    targets = np.array([1.0, 0.0])

    def loss(weights):
        return -np.log(
            np.abs(1 - targets - byte_network.probabilities(weights, chunks, counts))
        ).mean()

    assert_gradients_match_finite_differences(
        byte_network.init_weights(rng),
        loss,
        lambda weights: byte_network.gradients(weights, chunks, counts, targets),
    )


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, tables):
    scored_df = queries.quality_scores(spark, tables)
    rows = scored_df.join(
        read_corpus_table(spark, tables, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )


def test_classifier_handles_edge_case_rows_and_labels(spark, odd_rows):
    docs_df = documents(spark, odd_rows, "score", "label", "row")
    labels_df = labels(
        spark,
        [
            (1, 0),
            (7, 1),
            (7, 1),
            (8, 1),
            (9, None),
            (None, 0),
            (99, 1),
            (4, 7),
            (-5, 0),
            (2**62, 0),
        ],
    )
    classifier = QualityClassifier.fit(docs_df, labels_df, QualitySettings(steps=60))
    scored_rows = classifier.score(docs_df).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(odd_rows)
    scores = {row.doc_id: row.score for row in scored_rows}
    assert 0 <= scores[-5] < 0.3 < scores[7] <= 1 and np.isclose(scores[1], scores[2])
    filtered_rows = classifier.keep_good(docs_df, 0.3).collect()
    assert Counter(row.doc_id for row in filtered_rows) == Counter(
        row.doc_id for row in scored_rows if row.score >= 0.3
    )
    assert {row[2:] for row in filtered_rows} == {("score", "label", "row")}

    refitted = QualityClassifier.fit(
        docs_df.repartition(3), labels_df, QualitySettings(steps=60)
    )
    assert all(
        np.array_equal(value, refitted.weights[name])
        for name, value in classifier.weights.items()
    )


def test_score_defaults_to_one_half_without_labels(spark):
    classifier = QualityClassifier.fit(documents(spark, []), labels(spark, []))
    assert classifier.score(documents(spark, [(1, "text")])).first().score == 0.5
    assert classifier.score(documents(spark, [])).count() == 0
