"""Size-bounded sampling for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest hashes, a deterministic sample independent of partitioning.

    A pre-filter passes only about twice that many rows to the final sort. Without it, every partition would
    contribute ``limit`` rows.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash <= fraction * 2**63)
        .orderBy(row_hash, *df.columns)
        .limit(limit)
    )
