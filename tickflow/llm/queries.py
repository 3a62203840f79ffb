"""Queries that run each operator on a full table of a corpus directory, replacing long outputs with digests."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from tickflow.llm import bpe
from tickflow.llm.batches import annotate
from tickflow.llm.decontamination import find_contamination
from tickflow.llm.extraction import TextExtractor
from tickflow.llm.language_model import LanguageModel
from tickflow.llm.neighbours import VectorIndex
from tickflow.llm.quality import QualityClassifier
from tickflow.llm.sharding import assign_shards, stored_size
from tickflow.llm.simhash import near_duplicate_groups
from tickflow.llm.substrings import remove_repeated_passages
from tickflow.llm.tables import read_corpus_table
from tickflow.llm.token_store import read_token_store, write_token_store
from tickflow.llm.words import Words
from tickflow.session import new_scratch_path

QUALITY_THRESHOLD = 0.3
EOS_TOKEN_ID = 2
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
NUM_SHARDS = 24


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def _quality_held_out() -> Column:
    return _in_fold(0, folds=5).alias("held_out")


def fit_quality_classifier(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityClassifier:
    """Fit the classifier on the labels in ``data_dir``, holding out one fifth for evaluation."""
    return QualityClassifier.fit(
        documents,
        read_corpus_table(spark, data_dir, "labels").where(~_quality_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether its true label was held out."""
    texts = _read_texts(spark, data_dir)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = fit_quality_classifier(spark, texts, data_dir).score(texts)
    return scored.select("doc_id", _quality_held_out(), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item found in a document, with its position. Uncontaminated documents are omitted."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its connected component of near-duplicates."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's offset and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(_read_texts(spark, data_dir), store_path, EOS_TOKEN_ID)
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector, with the recall measured on a sample of the queries."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(vectors)
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    ratio, recall = index.calibrate(queries, NUM_NEIGHBOURS)
    return index.search(queries, NUM_NEIGHBOURS, ratio).withColumn(
        "sample_recall", lit(recall)
    )


def _word_digests(texts: pa.Array) -> list:
    words = Words.of(texts)
    return [
        [
            hashlib.sha256(text).hexdigest()
            for text in words.phrases(words.offsets[:-1], words.offsets[1:])
        ]
    ]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words removed as repeated passages, and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir)).drop(
        "removed_spans"
    )
    return annotate(
        deduplicated, "text", _word_digests, "text string"
    ).withColumnRenamed("text", "kept_sha256")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, with boilerplate removed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = TextExtractor.fit(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under suffix tree and unigram models trained on six of seven folds."""
    texts = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(2, folds=7))
    model = LanguageModel.fit(texts.where(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(texts).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts adjacent. Texts are not shuffled."""
    metadata = _read_texts(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        xxhash64(_text_bytes()).alias("text_key"),
    )
    assigned = assign_shards(
        metadata, NUM_SHARDS, size=col("size"), group=col("text_key")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    decoded = bpe.decode(bpe.encode(_read_texts(spark, data_dir)).drop("text"))
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
