"""Broadcast helpers for joining large tables to the vocabulary, dimensions and other lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session config: the maximum size of a broadcast lookup, in bytes on disk.
BROADCAST_THRESHOLD_CONF = "spark.tidygrid.broadcastLookupBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 8 * 2**20


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is within the threshold; otherwise return it unchanged.

    Lookups have low-cardinality keys (three grids, for example), so a shuffle join would be heavily
    skewed. This does not rely on the cluster's auto-broadcast threshold because that is often
    disabled.
    """
    return F.broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the source files fit the threshold. An unknown size counts as too large."""
    threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )
    return (
        int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())) <= threshold
    )
