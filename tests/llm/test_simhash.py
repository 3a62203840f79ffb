import random
from collections import Counter

import pytest

from tests.llm import plain
from tests.llm.building import documents
from tickflow.llm import queries
from tickflow.llm.components import connected_components
from tickflow.llm.hamming import bits_to_mask
from tickflow.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from tickflow.session import create_local_dataframe


def expected_groups(rows):
    fingerprints = [plain.simhash(text) for _, text in rows]
    labels = plain.component_labels(fingerprints, 3)
    component_ids = {
        label: min(
            (
                doc_id
                for (doc_id, _), doc_label in zip(rows, labels)
                if doc_label == label and doc_id is not None
            ),
            default=None,
        )
        for label in labels
    }
    return Counter(
        (doc_id, fingerprint, component_ids[label])
        for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels)
    )


def test_near_duplicates_query_matches_all_pairs_comparison(
    spark, small_tables, corpus_rows
):
    rows = queries.near_duplicates(spark, small_tables).collect()
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows)
    actual = Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows
    )
    assert actual == expected_groups(corpus_rows)


def test_every_edge_case_row_is_assigned_a_component(spark, odd_rows):
    rows = near_duplicate_groups(
        documents(spark, odd_rows, "fingerprint", "family", "id_key")
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == expected_groups(odd_rows)
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_deduplication_keeps_one_row_per_component(spark, odd_rows):
    deduplicated_df = drop_near_duplicates(
        documents(spark, odd_rows, "row", "text_key")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row", "text_key"]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 8, 9, 9, None, -5, 2**62]
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(4)
    base_fingerprint = bits_to_mask(rng.sample(range(64), 32))
    values = sorted(
        {
            base_fingerprint
            ^ bits_to_mask(rng.sample(range(1, 64, 2), rng.randint(3, 6)))
            for _ in range(500)
        }
    )
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    clusters_df = cluster_fingerprints(fingerprints_df, SimHashSettings(bucket_size=16))
    assert dict(clusters_df.collect()) == {
        value: values[label]
        for value, label in zip(values, plain.component_labels(values, 3))
    }


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(5).sample(range(60), 60)
    edges_df = create_local_dataframe(
        spark, [*zip(nodes, nodes[1:]), (70, 70), (81, 80), (80, 81)], "a long, b long"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | {81: 80}


def test_settings_reject_too_few_blocks():
    with pytest.raises(ValueError):
        SimHashSettings(max_distance=6, blocks=6)
