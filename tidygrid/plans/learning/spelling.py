"""Group misspelled region names that would be loaded as separate dimension members."""

from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tidygrid.functions.text import folded
from tidygrid.operators import windows
from tidygrid.operators.components import connected_components
from tidygrid.operators.layouts import CAPACITY_BY_REGION_LAYOUT
from tidygrid.operators.readings import extract_numeric_cells
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import DataSource, open_tables, read_cells

# In shorter names, a one-character difference is not reliable evidence of a typo.
MIN_FUZZY_MATCH_LENGTH = 4


def region_spelling_groups(spark: SparkSession, data: DataSource) -> DataFrame:
    """Map each normalized region name to the most frequent name in its fuzzy-match component."""
    scratch = Scratch(spark)
    names = scratch.keep(
        extract_numeric_cells(
            read_cells(open_tables(spark, data)), [CAPACITY_BY_REGION_LAYOUT]
        )
        .groupBy("region")
        .count()
        .withColumn("region_key", folded("region"))
        .groupBy("region_key")
        .agg(F.sum("count").alias("readings"))
        .withColumn("node", F.unhex(F.sha2("region_key", 256)))
    )
    components = connected_components(build_one_edit_edges(names), scratch)
    grouped = windows.with_window_columns(
        names.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
        ["root"],
        ["node"],
        favourite=windows.group_aggregate(
            F.min, F.expr("struct(-readings, region_key)")
        ),
        group_size=windows.group_size(),
    )
    return grouped.selectExpr(
        "region_key", "readings", "favourite.region_key AS proposed_key", "group_size"
    )


def build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges (a, b) that connect all names within an edit distance of one.

    Two names are one edit apart exactly when they share a pattern: the same prefix and suffix
    around a single gap. Linking each name to the pattern's minimum node is therefore enough and
    avoids pairwise comparison. A pattern has at most one name per character that can fill its gap.
    """
    return (
        names.where(F.length("region_key") >= MIN_FUZZY_MATCH_LENGTH)
        .select("node", F.explode(_hash_gap_patterns("region_key")).alias("pattern"))
        .select(
            F.col("node").alias("a"),
            F.min("node").over(Window.partitionBy("pattern")).alias("b"),
        )
    )


@F.pandas_udf(ArrayType(BinaryType()))
def _hash_gap_patterns(names: pd.Series) -> pd.Series:
    """Hash every pattern formed by replacing one character with a gap or by inserting a gap.

    Incremental hashing keeps the cost linear in name length, which matters when a free-text note
    is parsed as a name. Built-in functions would rehash the whole name for every gap.
    """

    def hash_prefixes(text: str) -> list[bytes]:
        hasher = blake2b(digest_size=16)
        digests = [hasher.digest()]
        for character in text:
            hasher.update(character.encode())
            digests.append(hasher.digest())
        return digests

    def hash_patterns(name: str) -> list[bytes]:
        prefixes = hash_prefixes(name)
        suffixes = hash_prefixes(name[::-1])[::-1]
        return [
            prefix + suffix
            for gap in (0, 1)
            for prefix, suffix in zip(prefixes, suffixes[gap:])
        ]

    return names.map(hash_patterns)
