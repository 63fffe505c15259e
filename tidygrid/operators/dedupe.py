"""Last-write-wins deduplication: a restated measure replaces the earlier one, never adds to it."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.functions import ColumnOrName
from tidygrid.functions.text import folded
from tidygrid.model import terms
from tidygrid.model.inputs import GRAIN_KEYS
from tidygrid.operators.sizing import estimate_num_partitions
from tidygrid.operators.skew import detect_skewed_groups, skew_aware_join

CHANGE_TYPES = {
    "added": "old IS NULL",
    "removed": "new IS NULL",
    "changed": "old <> new",
    "unchanged": "old = new",
}

# Estimated memory per staged row across a task's aggregation hash tables (up to four).
_HASH_AGG_ROW_BYTES = 900


def deduplicate_latest(
    rows: DataFrame,
    order: ColumnOrName = "row_seq",
    keys: Sequence[str] = GRAIN_KEYS,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the latest `medida` and level per key, plus `first_seq`, `last_seq` and `extra_aggs`.

    Uses an aggregation instead of a window so that a heavily revised key is reduced to one row per
    task before the shuffle. The level is aggregated as a boolean because a string in the
    aggregation buffer would make Spark fall back from hash to sort aggregation.
    """
    is_region_level = F.max_by(F.col("nivel_geografico") == terms.REGION_LEVEL, order)
    level = F.when(is_region_level, terms.REGION_LEVEL).when(
        ~is_region_level, terms.SYSTEM_LEVEL
    )
    return rows.groupBy(*keys).agg(
        level.alias("nivel_geografico"),
        F.max_by("medida", order).alias("medida"),
        F.min(order).alias("first_seq"),
        F.max(order).alias("last_seq"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def deduplicate_with_version_count(rows: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Apply `deduplicate_latest` by grain and add the distinct row_seq count as `versions`.

    Each row_seq maps to one bit in a 64-bit bitmap block, so duplicate rows are counted once. The
    blocks of a skewed grain are distributed across tasks. See `aggregate_by_grain` for `scan_df`.
    """

    def deduplicate_and_count(df: DataFrame) -> DataFrame:
        with_block_df = df.withColumn("block", F.shiftright("row_seq", 6))
        seq_bitmap = F.bit_or(F.expr("shiftleft(1L, int(row_seq & 63))"))
        per_block_df = deduplicate_latest(
            with_block_df, keys=[*GRAIN_KEYS, "block"], seen=seq_bitmap
        )
        grain_aggs = {
            "earliest": F.min("first_seq"),
            "versions": F.sum(F.bit_count("seen")),
        }
        per_grain_df = deduplicate_latest(per_block_df, "last_seq", **grain_aggs)
        return per_grain_df.withColumn("first_seq", F.col("earliest")).drop("earliest")

    rows = rows.select(*GRAIN_KEYS, "row_seq", "nivel_geografico", "medida")
    return aggregate_by_grain(rows, scan_df, deduplicate_and_count)


def aggregate_by_grain(
    rows: DataFrame, scan_df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate by grain with bounded partition sizes. `scan_df` is the scan `rows` derives from.

    Most rows are shuffled once, by source and date, because map-side aggregation would hold a whole
    input split in memory. Only skewed groups are partially aggregated before the shuffle.
    """
    partition_keys = ["source_id", "fecha"]
    num_partitions = estimate_num_partitions(
        rows.sparkSession, scan_df.count(), _HASH_AGG_ROW_BYTES
    )
    is_skewed = detect_skewed_groups(scan_df, partition_keys, num_partitions)
    if is_skewed is None:
        return aggregate_fn(rows.repartition(num_partitions, *partition_keys))
    non_skewed_df = rows.where(~is_skewed).repartition(num_partitions, *partition_keys)
    return aggregate_fn(non_skewed_df).union(aggregate_fn(rows.where(is_skewed)))


def apply_updates(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Overwrite `value_cols` in stored rows from the incoming row with equal keys, nulls included.

    Adds an `action` column: 'updated' if any value changed, otherwise 'unchanged'.
    """
    updates_df = incoming_df.select(*keys, F.struct(*value_cols).alias("new"))
    unchanged_sql = " AND ".join(f"new.{name} <=> {name}" for name in value_cols)
    return skew_aware_join(stored_df, updates_df, keys, "left").selectExpr(
        *(
            f"if(new IS NULL, {c}, new.{c}) AS {c}" if c in value_cols else c
            for c in stored_df.columns
        ),
        f"if(new IS NULL OR ({unchanged_sql}), 'unchanged', 'updated') AS action",
    )


def colliding_grains(deduplicated_df: DataFrame) -> DataFrame:
    """Find groups of `deduplicate_latest` rows whose keys differ only in region spelling.

    Deduplication compares names exactly, but the warehouse would give such rows the same ids.
    """
    return (
        deduplicated_df.where(F.col("subject") == terms.CAPACITY)
        .withColumn("region_key", folded("region"))
        .groupBy("source_id", "fecha", "sistema", "item", "region_key")
        .agg(
            F.count("*").cast("int").alias("spellings"),
            F.min("region").alias("first_spelling"),
            F.max("region").alias("last_spelling"),
            F.min("medida").alias("min_medida"),
            F.max("medida").alias("max_medida"),
        )
        .where("spellings > 1")
    )


def pair_old_and_new_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest `medida` by `seq`, split on `is_new` into `old` and `new` columns.

    One aggregation deduplicates both sides and pairs them, where a join would need three shuffles.
    """
    return rows.groupBy(*keys).agg(
        F.expr("max_by(medida, if(is_new, NULL, seq)) AS old"),
        F.expr("max_by(medida, if(is_new, seq, NULL)) AS new"),
    )


def change_count_aggs() -> list[Column]:
    """Return a count aggregate for each of `CHANGE_TYPES`, based on the `old` and `new` columns."""
    return [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in CHANGE_TYPES.items()
    ]
