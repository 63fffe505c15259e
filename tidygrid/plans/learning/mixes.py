"""Cluster generation mixes to find similar sources and the years when a source's mix changed."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.numbers import total
from tidygrid.model.star import FACT_GENERATION
from tidygrid.operators.lookups import broadcast_if_small
from tidygrid.plans.reports import read_star, share_of_group_total
from tidygrid.session import map_concurrently
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import DataSource

MIX_CENTRES = "mix_centres"

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3, 4)
_MIXES_PER_TASK = 500_000
_MIN_PARTITIONS = 4
_SOURCE_YEAR_KEYS = ("source_id", "anio")


def generation_mix_clusters(
    spark: SparkSession, data: DataSource, output: str | None = None, clusters: int = 5
) -> DataFrame:
    """Assign each source and year to a k-means cluster based on its technology shares.

    The centroids are published as `mix_centres`, with one row per cluster and technology.
    """
    scratch = Scratch(spark)
    shares = scratch.keep(
        _compute_technology_shares(read_star(spark, data, FACT_GENERATION))
    )
    technologies = shares.drop(*_SOURCE_YEAR_KEYS, "gwh").columns
    mixes = shares.withColumn("mix", F.array(*technologies).cast("array<double>"))
    clustered = _assign_clusters(
        mixes.withColumn("features", array_to_vector("mix")), clusters
    )

    centroid = F.array(*map(F.avg, technologies)).cast("array<double>")
    centroids = scratch.keep(
        clustered.groupBy("cluster_no").agg(centroid.alias("centre"))
    )
    _publish_centres(
        centroids, [int(name) for name in technologies], TableStore(spark, output)
    )

    squared_diffs = F.zip_with(
        "mix", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = F.sqrt(F.reduce(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast_if_small(centroids), "cluster_no").select(
        *_SOURCE_YEAR_KEYS, "gwh", "cluster_no", distance.alias("distance")
    )


def _publish_centres(
    centroids: DataFrame, technology_ids: list[int], store: TableStore
) -> None:
    shares = F.map_from_arrays(F.lit(technology_ids).cast("array<bigint>"), "centre")
    rows = centroids.select(
        "cluster_no", F.explode(shares).alias("id_tecnologia", "share")
    )
    store.publish({MIX_CENTRES: store.write(MIX_CENTRES, rows)}, job="cluster mixes")


def _compute_technology_shares(generation: DataFrame) -> DataFrame:
    """Return total `gwh` per source and year, with one share column per technology id."""
    return (
        generation.where("medida > 0")
        .groupBy(*_SOURCE_YEAR_KEYS, "id_tecnologia")
        .agg(total("medida").alias("part"))
        .withColumn("share", share_of_group_total("part", *_SOURCE_YEAR_KEYS))
        .withColumn("gwh", F.expr("sum(part) OVER (PARTITION BY source_id, anio)"))
        .groupBy(*_SOURCE_YEAR_KEYS, "gwh")
        .pivot("id_tecnologia")
        .sum("share")
        .fillna(0.0)
    )


def _assign_clusters(mixes: DataFrame, num_clusters: int) -> DataFrame:
    """Fit k-means and add a `cluster_no` column.

    K-means samples its initial centroids per partition. The training data is partitioned and
    sorted deterministically so that the same input gives the same clusters in any environment.
    """
    row_count = mixes.count()
    if not row_count:
        return mixes.withColumn("cluster_no", F.lit(0))
    training = (
        mixes.repartition(
            max(row_count // _MIXES_PER_TASK, _MIN_PARTITIONS), *_SOURCE_YEAR_KEYS
        )
        .sortWithinPartitions(*_SOURCE_YEAR_KEYS)
        .select("features")
        .persist()
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=100, tol=1e-5
        )
        return kmeans.setPredictionCol("cluster_no").fit(training)

    try:
        models = map_concurrently(mixes.sparkSession, fit, _SEEDS)
    finally:
        training.unpersist()
    return min(models, key=_rounded_cost).transform(mixes)


def _rounded_cost(model: KMeansModel) -> float:
    """Round the training cost to 8 significant digits so that runs with the same clusters tie."""
    return float(f"{model.summary.trainingCost:.8g}")
