"""Read captured feed frames from Parquet (with IDs and arrival times) or text files (one raw JSON frame per line)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickflow.schemas import FEED_FRAME_SCHEMA
from tickflow.sources.files import WatchOptions, line_text, read_files


def read_frames(
    spark: SparkSession,
    folder: str,
    watch: WatchOptions | None = None,
    text: bool = False,
) -> DataFrame:
    """Read the feed frames in ``folder``.

    Text frames have a ``file_path`` but no ID, and use the file's modification time as ``received_at``.
    """
    if not text:
        return read_files(spark, folder, FEED_FRAME_SCHEMA, watch=watch)
    lines_df = read_files(spark, folder, "value string", "text", watch, lineSep="\n")
    received_at = col("_metadata.file_modification_time").alias("received_at")
    return lines_df.select(
        "_metadata.file_path", received_at, line_text().alias("payload")
    )
