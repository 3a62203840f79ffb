"""Read a corpus stored as a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import configure
from tickflow.sources.tables import table_path

# Spark's default batch of 10,000 rows is too large for long texts, which are copied several times in transfer to Python.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and cap the Arrow batch size in bytes, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return configure(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the library's settings to the session and read one of the following tables.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality (0 or 1)
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    """
    return configure_for_texts(spark).read.parquet(table_path(data_dir, name))
