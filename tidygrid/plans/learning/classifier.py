"""Classify a workbook's layout from its cells so that unlabelled files can be routed."""

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.model.inputs import FILE_KEYS
from tidygrid.operators.layouts import LAYOUT_NAMES
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import DataSource, open_tables, scan_cells

DEFAULT_TRAINING_CUTOFF = "2025-10-01"

# Number of token hash buckets. Bounds the features per file regardless of file size.
_NUM_FEATURES = 2048

# Rows from this one onward are data rows and share a single row position in the features.
_BODY_ROW = 3


def layout_classifier(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    trained_before: str = DEFAULT_TRAINING_CUTOFF,
) -> DataFrame:
    """Train on labelled files landed before the cutoff and predict the layout of all other files.

    The model is saved under `output`, and its path is recorded as `model` in the snapshot
    metadata. Predictions use the saved model.
    """
    files = Scratch(spark).keep(
        extract_file_tokens(scan_cells(open_tables(spark, data)))
    )
    is_before_cutoff = F.col("landed_at") < F.lit(trained_before).cast("timestamp_ntz")
    is_training = (F.col("layout").isin(LAYOUT_NAMES) & is_before_cutoff).eqNullSafe(
        True
    )
    if files.where(is_training).isEmpty():
        return files.selectExpr(
            "source_id",
            "layout",
            "file_seq",
            "string(NULL) AS predicted_layout",
            "0D AS confidence",
        )
    store = TableStore(spark, output)
    path = f"{store.location}/models/layout/{uuid4().hex}"
    train_layout_model(files.where(is_training)).save(path)
    store.publish({}, job="train layout model", model=path)
    return predict_layouts(PipelineModel.load(path), files.where(~is_training))


def extract_file_tokens(cells: DataFrame) -> DataFrame:
    """Return each file's earliest landing time and the distinct `tokens` derived from its cells.

    Position tokens encode a cell's location and kind. Text tokens ignore location, so they remain
    informative when the grid is shifted.
    """
    position = F.hash("sheet_no", F.least("row_no", F.lit(_BODY_ROW)), "col_no", "kind")
    text = F.when(F.col("kind") == "text", F.hash(F.lower("cell_value")))
    positions, texts = (
        F.collect_set(F.pmod(token, F.lit(_NUM_FEATURES))) for token in (position, text)
    )
    return cells.groupBy(*FILE_KEYS).agg(
        F.min("landed_at").alias("landed_at"),
        F.concat(
            positions, F.transform(texts, lambda token: token + _NUM_FEATURES)
        ).alias("tokens"),
    )


def train_layout_model(files: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression that predicts `layout` from `tokens`."""
    stages = [
        StringIndexer(
            inputCol="given", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=4 * _NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=15),
    ]
    return Pipeline(stages=stages).fit(files.selectExpr("layout AS given", "tokens"))


def predict_layouts(model: PipelineModel, files: DataFrame) -> DataFrame:
    """Return the most likely layout for each file, with its probability as `confidence`."""
    layouts = F.lit(list(model.stages[0].labelsArray[0]))
    return model.transform(files).select(
        "source_id",
        "layout",
        "file_seq",
        layouts[F.col("prediction").cast("int")].alias("predicted_layout"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
