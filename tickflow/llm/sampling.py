"""Bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)


def draw_sample(df: DataFrame, size: int, seed: int, *key_columns: str) -> DataFrame:
    """Return up to ``size`` rows with distinct ``key_columns``, selected and sorted by a hash of those columns.

    A plain top-k would send ``size`` rows from every partition to a single task. To avoid that, the distinct count is
    estimated first and used to prefilter to rows whose hashes are low enough to plausibly be in the top-k.
    """
    hashed = df.withColumn(
        "lot", shiftrightunsigned(xxhash64(lit(seed), *key_columns), 1)
    )
    (n_distinct,) = hashed.agg(approx_count_distinct("lot")).first()
    candidates = hashed.where(
        col("lot") < 2.0**63 * (1.5 * size + 100) / max(n_distinct, 1)
    )
    return candidates.dropDuplicates(["lot"]).orderBy("lot").limit(size).drop("lot")
