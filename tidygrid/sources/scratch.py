"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized results survive executor loss. They also have a known size, which lets Spark choose
between broadcast and shuffle joins.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidygrid.errors import MissingInputError
from tidygrid.session import is_local
from tidygrid.sources.files import resolve_hadoop_path


def get_scratch_root(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may do without that setting."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise MissingInputError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidygrid-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/tidygrid-{purpose}-{uuid4().hex}"


class Scratch:
    """A scratch directory for one job's intermediate results.

    When used as a context manager, it deletes the directory on exit. Omit `with` if a lazily
    evaluated result still reads from it; the directory then has the same lifetime as a checkpoint.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def new_path(self) -> str:
        """Return a unique path under this scratch directory."""
        return f"{self._folder}/{uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back, truncating its lineage."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize with `keep` and also return the row count observed during the write."""
        observation = Observation()
        return (
            self.keep(df.observe(observation, F.count(F.lit(1)).alias("rows"))),
            observation.get["rows"],
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)
