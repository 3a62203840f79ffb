"""Compressed storage for token ids, sorted by ``doc_id``.

A store is a Parquet directory, so Spark commits it atomically on any file system. Each row is a *frame* of whole
documents containing a few million token ids:

- ``part`` and ``part_start``: the range partition that one task wrote, and the frame's token offset within it;
- ``doc_ids`` and ``lengths``: the document ids and the token count of each document;
- ``frequencies``: the zlib-compressed table of little-endian 32-bit frequencies shared by all blocks of the frame;
- ``checksum``: a CRC-32 of the document list and the frequency table;
- ``blocks``: independent rANS blocks, each with its checkpoint and checksum (see :mod:`tickflow.llm.rans`).

Each frame has its own frequency table, so writing takes one pass over the texts and any task can decode any frame.
The ``_totals.json`` manifest is written last. It records each partition's token count, to detect missing files.
"""

import json
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from tickflow import filesystem
from tickflow.llm import rans
from tickflow.llm.arrays import Ragged, lengths_to_offsets, slice_by_budget, run_starts
from tickflow.llm.batches import Batches, group_by_budget, map_batches
from tickflow.llm.vocabulary import (
    Vocabulary,
    encode_by_distinct_words,
    read_tokenizer,
    find_safe_split_points,
)
from tickflow.session import create_local_dataframe

FRAME_SCHEMA = (
    "part int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, frequencies binary, "
    "checksum long, blocks array<struct<n_ids: int, checkpoint: binary, checksum: long, words: binary>>"
)
FRAME_IDS = 2 << 20
TOTALS_FILE = "_totals.json"

# Frames are large and already compressed. Small row groups let many tasks read one file in parallel.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

# The tokenizer is the bottleneck. Words are deduplicated per span of this size and encoded about 512 bytes per call.
DISTINCT_WORD_SPAN_BYTES = 32 << 20
CALL_BYTES = 512


def _build_word_encoder(
    tokenizer_json: str, token_lengths: np.ndarray
) -> Callable[[pa.Array], Ragged]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Without special tokens, the post-processor would only adjust offsets.
    tokenizer.post_processor = None

    def encode_words(words: pa.Array) -> Ragged:
        # The tokenizer is faster on continuous text than on single words, so concatenate words wherever it is safe.
        word_bytes, ids = Ragged.of_bytes(words), []
        is_chunk_start = ~find_safe_split_points(word_bytes.values)[word_bytes.offsets]
        is_chunk_start[run_starts(word_bytes.offsets // CALL_BYTES)] = True
        chunks = word_bytes.merge_rows(np.flatnonzero(is_chunk_start))
        strings = chunks.to_binary().cast(pa.string()).to_pylist()
        for rows in slice_by_budget(chunks.lengths, CALL_BYTES):
            ids += tokenizer.encode_batch_fast(
                [strings[rows]], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), word_bytes.offsets),
        )

    return encode_words


def _frame_checksum(doc_ids: list, lengths: list, frequencies: bytes) -> int:
    return zlib.crc32(json.dumps([doc_ids, lengths]).encode() + frequencies)


def _encode_frame(doc_ids: list, doc_tokens: Ragged, end_id: int) -> tuple:
    ids = np.insert(doc_tokens.values, doc_tokens.offsets[1:], end_id)
    lengths = (doc_tokens.lengths + 1).tolist()
    frequency_table = rans.build_frequency_table(ids)
    frequencies = zlib.compress(frequency_table)
    checksum = _frame_checksum(doc_ids, lengths, frequencies)
    return (
        len(ids),
        doc_ids,
        lengths,
        frequencies,
        checksum,
        rans.encode_blocks(ids, frequency_table),
    )


def _read_token_frames(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, list[list[int]]]:
    """Return the frames in ``folder`` and a sorted list of ``[part, token count]`` pairs."""
    frames_df = spark.read.schema(FRAME_SCHEMA).parquet(folder)
    return frames_df, sorted(
        map(list, frames_df.groupBy("part").agg(F.sum("n_ids")).collect())
    )


def write_token_store(
    documents: DataFrame, folder: str, end_id: int, tokenizer_file: str | None = None
) -> None:
    """Tokenize each text without truncation, append ``end_id`` and write the ids to ``folder``, which must not exist.

    A null or empty text is stored as just ``end_id``. Every row is stored: null ``doc_id`` values sort first, and
    duplicates are ordered by text hash. Other columns are ignored. Empty input produces an empty store.
    """
    if end_id < 0:
        raise ValueError("ids are unsigned")
    tokenizer_json = read_tokenizer(tokenizer_file)
    token_lengths = Vocabulary.parse(tokenizer_json).tokens.lengths
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, token_lengths)
    )

    def encode_partition(batches: Batches):
        partition_id, offset = TaskContext.get().partitionId(), 0
        encoded = encode_by_distinct_words(
            batches,
            _build_word_encoder(*tokenizer_broadcast.value),
            DISTINCT_WORD_SPAN_BYTES,
        )
        chunks = ((batch["doc_id"].to_pylist(), ids) for batch, ids in encoded)
        for frame_chunks in group_by_budget(
            chunks, lambda chunk: len(chunk[0]) + len(chunk[1].values), FRAME_IDS
        ):
            doc_ids = [
                doc_id for chunk_doc_ids, _ in frame_chunks for doc_id in chunk_doc_ids
            ]
            n_ids, *payload = _encode_frame(
                doc_ids, Ragged.concatenate([ids for _, ids in frame_chunks]), end_id
            )
            yield [[value] for value in (partition_id, offset, n_ids, *payload)]
            offset += n_ids

    # Break ties by input partition id, so a heavily duplicated row spreads over several tasks instead of causing skew.
    sort_keys = {
        "doc_id": col("doc_id").cast("long"),
        "text_key": xxhash64("text"),
        "origin": spark_partition_id(),
    }
    keyed_df = documents.select("doc_id", "text").withColumns(sort_keys)
    # Keep the input partition count, so each range partition has enough text for word deduplication to pay off.
    sorted_df = keyed_df.repartitionByRange(
        max(keyed_df.rdd.getNumPartitions(), 1), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    map_batches(
        sorted_df.select("doc_id", "text"), encode_partition, FRAME_SCHEMA
    ).write.options(**PARQUET_OPTIONS).parquet(folder)
    _, totals = _read_token_frames(documents.sparkSession, folder)
    filesystem.create_file(
        documents.sparkSession, f"{folder}/{TOTALS_FILE}", json.dumps(totals).encode()
    )


def _decode_frames(batches: Batches):
    for batch in batches:
        for row_index in range(len(batch)):
            (frame,) = batch.slice(row_index, 1).to_pylist()
            doc_ids = frame["doc_ids"]
            lengths = frame["lengths"]
            frequencies = frame["frequencies"]
            if _frame_checksum(doc_ids, lengths, frequencies) != frame["checksum"]:
                raise rans.CorruptDataError(
                    f"the frame at id {frame['start']} is damaged"
                )
            frequency_table = np.frombuffer(zlib.decompress(frequencies), "<u4")
            ids = rans.decode_blocks(
                [rans.Block(**block) for block in frame["blocks"]], frequency_table
            )
            if not len(ids) == sum(lengths) == frame["n_ids"]:
                raise rans.CorruptDataError(
                    f"the frame at id {frame['start']} has lost or gained blocks"
                )
            doc_tokens = Ragged(ids, lengths_to_offsets(lengths))
            yield doc_ids, frame["start"] + doc_tokens.offsets[
                :-1
            ], lengths, doc_tokens.to_binary()


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end id. Corrupt frames fail the job. A store
    that is incomplete, or has missing or extra files, raises :class:`tickflow.llm.rans.CorruptDataError` immediately.
    """
    (frames_df, totals), manifest_path = (
        _read_token_frames(spark, folder),
        f"{folder}/{TOTALS_FILE}",
    )
    if not filesystem.exists(spark, manifest_path) or totals != json.loads(
        filesystem.read_file(spark, manifest_path)
    ):
        raise rans.CorruptDataError(
            f"{folder} does not hold exactly the frames of one finished store"
        )
    base_offsets = zip(
        [part for part, _ in totals],
        lengths_to_offsets([total for _, total in totals]).tolist(),
    )
    joined_df = frames_df.join(
        broadcast(
            create_local_dataframe(spark, list(base_offsets), "part int, base long")
        ),
        "part",
    )
    joined_df = joined_df.withColumn("start", col("base") + col("part_start"))
    return map_batches(
        joined_df, _decode_frames, "doc_id long, start long, n_tokens long, ids binary"
    )
