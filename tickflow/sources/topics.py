"""The topic between the producer and ingest, backed by either Kafka or a Parquet table that emulates it.

Both implementations read and write rows that match :data:`tickflow.schemas.TOPIC_RECORD_SCHEMA`.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickflow import filesystem
from tickflow.schemas import TOPIC_RECORD_SCHEMA
from tickflow.session import create_local_dataframe
from tickflow.sinks.batches import write_batch
from tickflow.sources.files import WATCH_OWN_OUTPUT, read_files

MARKET_TOPIC = "market"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str = MARKET_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read_options(self, from_newest: bool) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_newest else "earliest",
            "failOnDataLoss": "false",
            # Cap the micro-batch size, and split a skewed Kafka partition across several tasks.
            "maxOffsetsPerTrigger": "100000000",
            "maxRecordsPerPartition": "100000",
            **self.options,
        }

    def publish(self, records: DataFrame, batch_name: str) -> None:
        """Publish records without keys. The broker assigns offsets, so retrying a batch produces duplicates."""
        values = records.select(col("record_value").alias("value"))
        values.write.format("kafka").options(**self.write_options()).save()

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        transform: Transform,
        from_newest: bool = False,
    ) -> DataFrame:
        """Stream the records through ``transform``. ``from_newest`` only applies when ``checkpoint`` is new."""
        return transform(
            kafka_to_topic_records(
                spark.readStream.format("kafka")
                .options(**self.read_options(from_newest))
                .load()
            )
        )


def kafka_to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.selectExpr(
        "offset AS record_offset",
        "topic",
        "CAST(partition AS bigint) AS partition_no",
        "key AS record_key",
        "value AS record_value",
        "timestamp AS record_timestamp",
        "timestampType AS timestamp_type",
    )


@dataclass(frozen=True)
class TableTopic:
    """A topic stored in a folder of Parquet files, which may be shared with other topics."""

    folder: str
    name: str = MARKET_TOPIC

    def publish(self, records: DataFrame, batch_name: str) -> None:
        """Append records with their existing partitions and offsets. Retrying a batch is idempotent."""
        write_batch(records, self.folder, batch_name)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_files(spark, self.folder, TOPIC_RECORD_SCHEMA).where(
            col("topic") == self.name
        )

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        transform: Transform,
        from_newest: bool = False,
    ) -> DataFrame:
        """Stream the records through ``transform``, which must include every stateful operator using ``checkpoint``.

        ``from_newest`` skips the existing records, unless ``checkpoint`` already has a committed batch.
        """
        filesystem.make_folder(spark, self.folder)
        if from_newest and not any(
            map(
                str.isdigit, filesystem.list_child_names(spark, f"{checkpoint}/commits")
            )
        ):
            self._skip_backlog(spark, checkpoint, transform)
        records = read_files(
            spark, self.folder, TOPIC_RECORD_SCHEMA, watch=WATCH_OWN_OUTPUT
        )
        return transform(records.where(col("topic") == self.name))

    def _skip_backlog(
        self, spark: SparkSession, checkpoint: str, transform: Transform
    ) -> None:
        """Commit all existing files to ``checkpoint`` in one batch, without adding their rows to state or output.

        ``transform`` is still applied, because Spark only resumes a query with the same stateful operators.
        """
        if not self.read(spark).inputFiles():
            # With no files no batch is committed, so the next start would skip any records that arrived in between.
            self.publish(
                create_local_dataframe(spark, [], TOPIC_RECORD_SCHEMA), "empty"
            )
        backlog = read_files(
            spark,
            self.folder,
            TOPIC_RECORD_SCHEMA,
            watch=replace(WATCH_OWN_OUTPUT, max_bytes=None),
        )
        writer = (
            transform(backlog.where(lit(False)))
            .writeStream.format("noop")
            .option("checkpointLocation", checkpoint)
        )
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


Topic = KafkaTopic | TableTopic
