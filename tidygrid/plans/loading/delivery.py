"""Build the input to a load and determine which sources it must refuse."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidygrid.functions.text import folded
from tidygrid.model import terms
from tidygrid.model.inputs import GRAIN_KEYS
from tidygrid.operators import union_all, validation
from tidygrid.operators.dedupe import (
    colliding_grains,
    deduplicate_latest,
    aggregate_by_grain,
)
from tidygrid.operators.layouts import missing_layouts_agg
from tidygrid.operators.readings import extract_readings, extraction_order, is_receipt
from tidygrid.operators.skew import skew_aware_join
from tidygrid.sources.scratch import Scratch

MISSING_INPUT = "missing_input"
UNREADABLE = "unreadable"
REJECTED = "rejected"
INVALID = "invalid"
CONFLICT = "conflict"

# Reasons for refusing a source, highest priority first.
REFUSAL_REASONS = (MISSING_INPUT, UNREADABLE, REJECTED, INVALID, CONFLICT)

_DELIVERY_COLUMNS = (
    *GRAIN_KEYS,
    "nivel_geografico",
    "medida",
    "first_seq",
    "reason",
    "detail",
    "received",
)


@dataclass(frozen=True)
class Delivery:
    """Load input from any format, represented as one table of measure rows and receipt rows.

    A measure row holds the latest value and the `first_seq` for a grain key. Invalid values get
    separate rows with a `reason` and `detail`, so a later correction cannot mask them. A receipt
    row records a delivered file's layout in `received`, and has a `reason` if the file is unusable.
    """

    rows: DataFrame
    needs_all_layouts: bool

    @classmethod
    def of_sheets(cls, cells: DataFrame, vocabulary: DataFrame) -> "Delivery":
        """Extract all four layouts and record which ones each source delivered, in one scan."""
        readings = extract_readings(cells, vocabulary, receipts=True).withColumns(
            {
                "rejection": F.col("reason"),
                "received": F.when(is_receipt(), _layout_or_unknown()),
            }
        )
        keys = [*GRAIN_KEYS, "rejection", "received"]
        deduped = deduplicate_latest(
            readings, extraction_order(), keys, readings=F.count("col_no")
        )
        detail = F.when(
            F.isnull("received"),
            F.coalesce("rejection", validation.first_failed_rule()),
        )
        reason = (
            F.when(F.isnotnull("rejection"), REJECTED)
            .when(F.col("detail") == validation.REGION_RULE.name, CONFLICT)
            .when(F.isnotnull("detail"), INVALID)
        )
        validated = (
            validation.with_known_name_flags(deduped, vocabulary)
            .withColumn("detail", detail)
            .withColumn("reason", reason)
        )
        return cls(
            validated.select(*_DELIVERY_COLUMNS, "readings"), needs_all_layouts=True
        )

    @classmethod
    def of_staged_rows(cls, staged: DataFrame, vocabulary: DataFrame) -> "Delivery":
        """Validate and deduplicate rows that have already been extracted."""
        prepared = validation.clear_non_capacity_regions(
            validation.with_validation_columns(staged, vocabulary)
        )
        deduped = aggregate_by_grain(
            prepared.withColumn("detail", validation.first_failed_rule()),
            staged,
            lambda df: deduplicate_latest(df, keys=[*GRAIN_KEYS, "detail"]),
        )
        reason = F.when(F.isnotnull("detail"), INVALID)
        null_string = F.lit(None).cast("string")
        validated = deduped.withColumns({"reason": reason, "received": null_string})
        return cls(validated.select(*_DELIVERY_COLUMNS), needs_all_layouts=False)

    @property
    def figures(self) -> DataFrame:
        return self.rows.where("received IS NULL").drop("received")

    @property
    def sources(self) -> DataFrame:
        return self.rows.select("source_id").distinct()

    def with_files(self, files: DataFrame) -> "Delivery":
        """Add receipt rows for files that may have no cells. Sources with a `problem` are refused."""
        receipts = files.select(
            "source_id",
            _layout_or_unknown().alias("received"),
            F.when(F.isnotnull("problem"), UNREADABLE).alias("reason"),
            F.col("problem").alias("detail"),
        )
        return replace(
            self, rows=self.rows.unionByName(receipts, allowMissingColumns=True)
        )

    def kept(self, scratch: Scratch) -> "Delivery":
        """Return a materialized copy so that downstream steps do not recompute the rows."""
        return replace(self, rows=scratch.keep(self.rows))

    def without(self, refused: DataFrame) -> "Delivery":
        """Return a copy that excludes rows whose source_id appears in `refused`."""
        refused_ids = refused.select("source_id")
        return replace(
            self, rows=skew_aware_join(self.rows, refused_ids, ["source_id"], "anti")
        )

    def refusals(self, scratch: Scratch) -> DataFrame:
        """Return (source_id, reason, detail, cases) for each error that blocks a source's load."""
        candidates = _filter_spelling_variants(
            self.figures.where("reason IS NULL"), scratch
        )
        collisions = colliding_grains(candidates).withColumns(
            {"reason": F.lit(CONFLICT), "detail": F.lit("colliding_grains")}
        )
        check_results = [self.rows, collisions]
        error_keys = ("source_id", "reason", "detail")
        if self.needs_all_layouts:
            check_results.append(
                self.rows.where("received IS NOT NULL")
                .groupBy("source_id")
                .agg(F.explode(missing_layouts_agg("received")).alias("detail"))
                .withColumn("reason", F.lit(MISSING_INPUT))
            )
        return (
            union_all(df.select(*error_keys) for df in check_results)
            .where("reason IS NOT NULL")
            .groupBy(*error_keys)
            .agg(F.count("*").alias("cases"))
        )


def _filter_spelling_variants(measures: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep capacity rows whose source spells the region in several ways. Only these can collide."""
    join_keys = ["source_id", "region"]
    capacity = measures.where(F.col("subject") == terms.CAPACITY)
    variants = (
        capacity.select(*join_keys)
        .distinct()
        .withColumn(
            "ways", F.count("*").over(Window.partitionBy("source_id", folded("region")))
        )
        .where("ways > 1")
    )
    return skew_aware_join(
        capacity, scratch.keep(variants.select(*join_keys)), join_keys, "semi"
    )


def _layout_or_unknown() -> Column:
    return F.coalesce("layout", F.lit("unknown"))


def first_reason() -> Column:
    """Return an aggregate for a source's highest-priority refusal reason, or null if it has none."""
    reasons = F.lit(list(REFUSAL_REASONS))
    return F.try_element_at(
        reasons, F.min(F.array_position(reasons, F.col("reason"))).cast("int")
    )


def summarize_sheets(delivery: Delivery) -> DataFrame:
    """Return each source's status and the number of rows it would load into each fact table.

    Region name conflicts are a warehouse concern, left for an actual load to check.
    """
    is_accepted = f"received IS NULL AND reason IS DISTINCT FROM '{REJECTED}'"
    accepted_level = f"{is_accepted} AND nivel_geografico"
    counts = {
        "readings": "sum(coalesce(readings, 0))",
        "rejected": f"sum(if(reason = '{REJECTED}', readings, 0))",
        **{
            f"{s}_rows": f"count_if({is_accepted} AND subject = '{s}')"
            for s in terms.SUBJECTS
        },
        "capacity_region_rows": f"count_if({accepted_level} = '{terms.REGION_LEVEL}')",
        "capacity_system_rows": f"count_if({accepted_level} = '{terms.SYSTEM_LEVEL}')",
    }
    status = (
        F.when(F.col("missing_layouts") > 0, MISSING_INPUT)
        .when(F.col("first_reason") != CONFLICT, F.col("first_reason"))
        .otherwise("ok")
    )
    return (
        delivery.rows.groupBy("source_id")
        .agg(
            F.size(missing_layouts_agg("received")).alias("missing_layouts"),
            first_reason().alias("first_reason"),
            *(F.expr(f"{count} AS {name}") for name, count in counts.items()),
        )
        .select("source_id", status.alias("status"), "missing_layouts", *counts)
    )
