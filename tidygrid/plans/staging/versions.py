"""Latest values and revision history of staged records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.numbers import as_total, total
from tidygrid.functions.periods import quarter_end
from tidygrid.model import terms
from tidygrid.model.inputs import GRAIN_KEYS, MEASURE_TYPE
from tidygrid.model.star import DIMENSIONS
from tidygrid.operators import windows
from tidygrid.operators.dedupe import deduplicate_latest, deduplicate_with_version_count
from tidygrid.operators.members import explode_member_references
from tidygrid.operators.numbering import assign_row_numbers
from tidygrid.operators.validation import filter_valid_rows
from tidygrid.plans.staging import read_valid_rows
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.staged import read_staged
from tidygrid.sources.tables import DataSource, open_tables, read_vocabulary


def dedup_last_wins(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the latest value, first sequence number and version count for each grain key."""
    tables = open_tables(spark, data)
    staged_df = read_staged(tables)
    return deduplicate_with_version_count(
        filter_valid_rows(staged_df, read_vocabulary(spark, tables)), staged_df
    )


def conformed_dimension_members(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return referenced dimension members, numbered in sort order, with row counts per subject."""
    subject_counts = {
        f"{subject}_rows": F.count_if(F.col("subject") == subject)
        for subject in terms.SUBJECTS
    }
    grain_keys_df = read_valid_rows(spark, data).select(*GRAIN_KEYS).distinct()
    usage_df = (
        explode_member_references(grain_keys_df, "subject", "source_id")
        .groupBy("dimension", "member")
        .agg(
            *(count.alias(name) for name, count in subject_counts.items()),
            F.count_distinct("source_id").alias("sources"),
        )
    )
    numbered_df = assign_row_numbers(
        usage_df,
        "sort_no",
        series="dimension",
        order=["member"],
        after={dimension.topic: 0 for dimension in DIMENSIONS},
        scratch=Scratch(spark),
    )
    return numbered_df.select(
        "dimension", "member", "sort_no", *subject_counts, "sources"
    )


def revision_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the value history of each grain key, with a `row_seq` validity range per version."""
    valid_df = read_valid_rows(spark, data).select(*GRAIN_KEYS, "row_seq", "medida")
    return windows.apply_over_groups(
        valid_df, GRAIN_KEYS, ["row_seq"], _value_versions, distinct=True
    ).selectExpr(
        *GRAIN_KEYS,
        "CAST(version_no AS INT) AS version_no",
        "medida",
        "row_seq AS from_seq",
        "to_seq",
        "coalesce(next_place, reports + 1) - place AS confirmations",
        f"CAST(medida - earlier AS {MEASURE_TYPE.simpleString()}) AS delta",
    )


def _value_versions(rows: DataFrame, grains: windows.WindowGroups) -> DataFrame:
    """Return the rows where a grain key's value changes, with the position of the next change."""
    numbered_df = grains.add(
        rows,
        earlier=windows.lag("medida"),
        place=windows.row_number(),
        reports=windows.group_size(),
    )
    return grains.add(
        numbered_df.where("medida IS DISTINCT FROM earlier"),
        version_no=windows.row_number(),
        to_seq=windows.lead("row_seq"),
        next_place=windows.lead("place"),
    )


def point_in_time_sales(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return annual sales as of the end of each quarter in which sales were staged.

    To avoid replicating every grain key for each cutoff date, deltas are aggregated by year and
    quarter, and only their running totals are forward-filled.
    """
    sales_df = (
        read_valid_rows(spark, data)
        .where(F.col("subject") == terms.SALES)
        .withColumn("quarter", quarter_end("staged_at"))
    )
    cumulative_window = Window.partitionBy("anio").orderBy("quarter")
    running_totals_df = _quarterly_changes(sales_df).select(
        "anio",
        "quarter",
        F.lead("quarter").over(cumulative_window).alias("until"),
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("grains", "sources", "gwh")
        ),
    )
    cutoff_dates = (
        sales_df.select("quarter").distinct().agg(F.collect_list("quarter")).scalar()
    )
    return (
        running_totals_df.withColumn("cut_offs", cutoff_dates)
        .withColumn("known_on", F.explode("cut_offs"))
        .where("known_on >= quarter AND (until IS NULL OR known_on < until)")
        .select("known_on", "anio", "grains", "sources", as_total("gwh").alias("gwh"))
    )


def _quarterly_changes(sales_df: DataFrame) -> DataFrame:
    """Count new grain keys and sources and sum GWh deltas per sales year and staging quarter."""
    grain_window = Window.partitionBy(*GRAIN_KEYS).orderBy("quarter")
    source_window = Window.partitionBy("source_id", "anio").orderBy("quarter")
    return (
        deduplicate_latest(sales_df, keys=[*GRAIN_KEYS, "quarter"])
        .withColumn("known", F.max_by("medida", "last_seq").over(grain_window))
        .withColumn("before", F.lag("known").over(grain_window))
        .groupBy("source_id", F.year("fecha").alias("anio"), "quarter")
        .agg(
            F.count_if(F.isnull("before")).alias("grains"),
            total(F.expr("known - coalesce(before, 0)")).alias("gwh"),
        )
        .withColumn("first", F.row_number().over(source_window) == 1)
        .groupBy("anio", "quarter")
        .agg(
            F.sum("grains").alias("grains"),
            F.count_if("first").alias("sources"),
            total("gwh").alias("gwh"),
        )
    )
