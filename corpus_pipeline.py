"""Turn raw documents into token ids: quality filtering, deduplication, decontamination and BPE tokenization.

Run it with ``spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tickflow.llm import bpe
from tickflow.llm.decontamination import drop_contaminated
from tickflow.llm.queries import QUALITY_THRESHOLD, fit_quality_classifier
from tickflow.llm.simhash import drop_near_duplicates
from tickflow.llm.stages import StageStore
from tickflow.llm.substrings import remove_repeated_passages
from tickflow.llm.tables import configure_for_texts, read_corpus_table
from tickflow.session import build_session, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null text is treated as empty."""
    return fit_quality_classifier(spark, docs, sf_dir).keep_good(
        docs, QUALITY_THRESHOLD
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    configure_for_texts(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and update ``n_chars``. Drop a document only if this removes all of its words."""
    configure_for_texts(spark)
    # Pack the other columns into a struct so that the operator's output columns cannot overwrite them.
    passthrough = struct("*").dropFields("text").alias("others")
    deduplicated_df = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough)
    )
    is_modified = col("n_removed") > 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    retained_df = deduplicated_df.where(
        ~is_modified | (col("n_removed") < col("n_words"))
    )
    return retained_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the token ids decode to the original text. Null text is treated as empty.
    """
    configure_for_texts(spark)
    texts_df = docs.select(
        "doc_id", "text", xxhash64(coalesce("text", lit(""))).alias("text_hash")
    )
    decoded_df = bpe.decode(bpe.encode(texts_df).drop("text"))
    round_trips = (xxhash64("decoded") == col("text_hash")).alias("round_trips")
    return decoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), round_trips
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Outputs are written to ``work_folder``, or by default to a new scratch path in the shared folder. Rerunning with
    the same ``work_folder`` resumes after the last completed stage; the input tables must not change between runs.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    store = StageStore(
        spark, work_folder or new_scratch_path(spark, "corpus"), source=sf_dir
    )
    for name, stage in STAGES:
        docs = store.result(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of raw documents into token ids."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results; name it again to resume a stopped run",
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus pipeline"), arguments.tables, arguments.work
    ).write.parquet(arguments.output)
