"""Reader for a data directory with one Parquet table per entry in :data:`tickflow.schemas.TABLE_SCHEMAS`."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.schemas import TABLE_SCHEMAS
from tickflow.session import configure


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, after applying the library's settings to the session."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )
