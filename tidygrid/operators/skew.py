"""Skew detection and salted joins for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.operators.lookups import broadcast_if_small, is_broadcastable

# Session config: groups with at most this many rows are never considered skewed.
MAX_GROUP_ROWS_CONF = "spark.tidygrid.unsplitGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

_BUCKETS_PER_TASK = 16
_SALT_COL = "_salt"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def detect_skewed_groups(
    df: DataFrame, keys: Sequence[str], num_partitions: int = 1
) -> Column | None:
    """Return a predicate matching groups above one partition's share of rows, or None if no skew.

    Rows are counted per hash bucket rather than per group, so the shuffle is negligible and the
    result size depends only on the partition count. Small groups in a skewed bucket also match.
    Pass `num_partitions` when using more partitions than `spark.sql.shuffle.partitions`.
    """
    num_partitions = max(num_partitions, get_shuffle_partitions(df))
    max_group_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    skew_threshold = max(sum(bucket_counts.values()) / num_partitions, max_group_rows)
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where `left_df` may have hot keys.

    `right_df` is broadcast if it is small. Otherwise, skewed keys are salted: their rows stay as
    distributed as the input partitions, and only their matches are replicated to every task. The
    join keys must have the same types on both sides.

    When chaining joins, pass the first DataFrame of the chain as `base_df`. Skew is then detected
    on it, which avoids recomputing the earlier joins.
    """
    base_df = left_df if base_df is None else base_df
    is_skewed = (
        None
        if is_broadcastable(right_df) or is_broadcastable(base_df)
        else detect_skewed_groups(base_df, keys)
    )
    if is_skewed is None:
        return left_df.join(broadcast_if_small(right_df), list(keys), how)
    num_salts = F.when(is_skewed, get_shuffle_partitions(left_df)).otherwise(1)
    salted_df = left_df.withColumn(_SALT_COL, F.pmod(F.spark_partition_id(), num_salts))
    replicated_df = right_df.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COL], how).drop(_SALT_COL)
