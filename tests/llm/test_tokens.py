"""Tests for BPE parity with the tokenizers library and for token store round trips."""

import hashlib
import json
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import reverse

from tests.llm.building import documents
from tickflow.llm import bpe, queries, rans, token_store
from tickflow.llm.token_store import read_token_store, write_token_store
from tickflow.llm.vocabulary import Vocabulary, encode_by_distinct_words, read_tokenizer
from tickflow.session import create_local_dataframe

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2028\u3000'.!=-a0é漢🙂\u088f",
    *("  ", "'s", "'ll", "the", "<|endoftext|>", "<|", "aaa", ", ", "s. "),
]


@pytest.fixture(scope="module")
def word_encoder():
    return bpe.WordEncoder(Vocabulary.parse(read_tokenizer()))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_pair_index_merges_match_reference_tokenizer(word_encoder, tokenizer, texts):
    ((_, ids),) = encode_by_distinct_words(
        [pa.record_batch({"text": texts})], word_encoder, 1 << 20
    )
    assert ids.to_lists().to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_concatenating_words_for_tokenizer_preserves_token_ids(tokenizer):
    rng, spec = random.Random(4), read_tokenizer()
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(10_000)
    ]
    encoder = token_store._build_word_encoder(
        spec, Vocabulary.parse(spec).tokens.lengths
    )
    ((_, ids),) = encode_by_distinct_words(
        [pa.record_batch({"text": texts})], encoder, 1 << 20
    )
    assert ids.to_lists().to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_bpe_round_trips_edge_case_rows(spark, odd_rows, tokenizer):
    result_df = bpe.decode(
        bpe.encode(
            documents(spark, odd_rows, "IDS", "decoded", "row"), index_bytes=1000
        )
    )
    assert result_df.columns == ["doc_id", "text", "row", "ids", "decoded"]
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(odd_rows)
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(94, 256), 50256, 60000], k=12) for _ in range(200)]
    rows = [(ids,) for ids in [*id_lists, None, [], [None, 64, -1]]]
    decoded = [
        row.decoded
        for row in bpe.decode(
            create_local_dataframe(spark, rows, "ids array<int>")
        ).collect()
    ]
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "", "a"]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(
            json.dumps(json.loads(read_tokenizer()) | {"normalizer": {"type": "NFC"}})
        )


def test_bpe_round_trip_query_hashes_every_document(
    spark, small_tables, corpus_rows, tokenizer
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in corpus_rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        )
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, small_tables).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    "count", [1, rans.NUM_LANES + 1, rans.IDS_PER_BLOCK, 2 * rans.IDS_PER_BLOCK + 7]
)
@pytest.mark.parametrize("vocabulary", [1, 70_000])
def test_rans_blocks_decode_individually_and_in_batch(count, vocabulary):
    ids = np.random.default_rng(count).zipf(1.2, count) % vocabulary
    frequency_table = rans.build_frequency_table(ids)
    blocks = rans.encode_blocks(ids, frequency_table)
    assert rans.decode_blocks(blocks, frequency_table).tolist() == ids.tolist()
    assert (
        np.concatenate(
            [rans.decode_blocks([block], frequency_table) for block in blocks]
        ).tolist()
        == ids.tolist()
    )


def test_rans_compresses_near_entropy_and_detects_corruption():
    ids = np.random.default_rng(3).zipf(1.3, 200_000) % 5_000
    frequency_table = rans.build_frequency_table(ids)
    blocks = rans.encode_blocks(ids, frequency_table)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert (
        sum(len(block.words) + len(block.checkpoint) for block in blocks)
        < 1.02 * entropy_bytes
    )
    # Deliberately corrupt the first block.
    corrupt_block = blocks[0]._replace(words=b"\xff\xff\xff\xff" + blocks[0].words[4:])
    with pytest.raises(rans.CorruptDataError):
        rans.decode_blocks([corrupt_block], frequency_table)


def test_token_store_round_trips_edge_case_rows_in_doc_id_order(
    spark, odd_rows, tokenizer, folder, monkeypatch
):
    monkeypatch.setattr(token_store, "FRAME_IDS", 100)
    write_token_store(
        documents(spark, odd_rows, "start", "origin", "part"),
        f"{folder}/ids",
        end_id=70_000,
    )
    rows = sorted(
        read_token_store(spark, f"{folder}/ids").collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in odd_rows if doc_id),
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows[:-1]]
    ).tolist()
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000)
        for doc_id, text in odd_rows
    ]
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == Counter(expected)


def test_read_fails_on_corrupt_document_lengths(spark, folder):
    write_token_store(
        documents(spark, [(1, "one"), (2, "two more")]).coalesce(1),
        f"{folder}/good",
        end_id=2,
    )
    # Deliberately corrupt the store by reversing the document lengths.
    spark.read.parquet(f"{folder}/good").withColumn(
        "lengths", reverse("lengths")
    ).write.parquet(f"{folder}/bad")
    shutil.copy(f"{folder}/good/{token_store.TOTALS_FILE}", f"{folder}/bad")
    with pytest.raises(PythonException, match="damaged"):
        read_token_store(spark, f"{folder}/bad").collect()


def test_read_rejects_store_with_missing_file(spark, folder):
    write_token_store(
        documents(spark, [(1, "one"), (2, "two more")]), f"{folder}/whole", end_id=2
    )
    for index, missing_pattern in enumerate(
        ["part-00000-*", "part-00001-*", token_store.TOTALS_FILE]
    ):
        shutil.copytree(
            f"{folder}/whole",
            f"{folder}/{index}",
            ignore=shutil.ignore_patterns(missing_pattern),
        )
        with pytest.raises(rans.CorruptDataError, match="finished store"):
            read_token_store(spark, f"{folder}/{index}")


def test_empty_input_produces_no_token_ids(spark, folder):
    write_token_store(documents(spark, []), f"{folder}/ids", end_id=2)
    assert read_token_store(spark, f"{folder}/ids").count() == 0
    assert bpe.decode(bpe.encode(documents(spark, []))).count() == 0


def test_stored_tokens_query_reports_offsets_and_checksums(
    spark, small_tables, corpus_rows, tokenizer
):
    expected, offset = [], 0
    for doc_id, text in sorted(corpus_rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, small_tables).collect()))
        == expected
    )
