"""Load externally trained Spark ML pipelines. Their files are never modified."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml import classification as ml
from pyspark.ml.feature import StringIndexerModel, VectorAssembler

from ebbwatch.filesystem import has_unmanaged_data
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.operators.features import FeatureTable

FAMILIES = {
    ml.RandomForestClassificationModel: "forest",
    ml.LogisticRegressionModel: "logistic",
    ml.DecisionTreeClassificationModel: "tree",
    ml.GBTClassificationModel: "boosted",
}
STANDARD_COLUMNS = ("features", "rawPrediction", "probability", "prediction")


class IncompatibleModelError(ValueError):
    """Raised when a model path contains data that can be neither used nor overwritten."""


def find_model(path: str, table: FeatureTable) -> ChurnModel | None:
    """Load a complete native or external model, or return ``None`` if ``path`` is safe to write."""
    spark = table.rows.sparkSession
    if ChurnModel.is_saved(spark, path):
        return ChurnModel.load(spark, path)
    return (
        _load_external_model(path, table) if has_unmanaged_data(spark, path) else None
    )


def _load_external_model(path: str, table: FeatureTable) -> ChurnModel:
    """Load a pipeline using its assembler's input columns, or else the table's ordered features."""
    try:
        *prep_stages, fitted = PipelineModel.load(path).stages
    except (Py4JJavaError, PySparkException, ValueError) as error:
        raise IncompatibleModelError(f"{path} holds no complete pipeline") from error
    is_supported = all(
        isinstance(s, StringIndexerModel | VectorAssembler) for s in prep_stages
    )
    if type(fitted) not in FAMILIES or not is_supported:
        raise IncompatibleModelError(
            f"{path} is not just a label index, assembler and classifier"
        )

    assembler_inputs = [
        s.getInputCols() for s in prep_stages if isinstance(s, VectorAssembler)
    ]
    features = assembler_inputs[-1] if assembler_inputs else table.names
    if missing := sorted(set(features) - set(table.names)):
        raise IncompatibleModelError(
            f"{path} needs features that the table lacks: {missing}"
        )
    if fitted.numFeatures != len(features):
        raise IncompatibleModelError(
            f"{path} takes {fitted.numFeatures} features, not {len(features)}"
        )
    fitted = fitted.copy(
        {fitted.getParam(f"{name}Col"): name for name in STANDARD_COLUMNS}
    )
    churn_class = _churn_class_index(path, prep_stages)
    return ChurnModel(
        fitted, FAMILIES[type(fitted)], {}, features, table.pages, churn_class
    )


def _churn_class_index(path: str, stages: list[Transformer]) -> int:
    label_arrays = [
        s.labelsArray[0] for s in stages if isinstance(s, StringIndexerModel)
    ]
    labels = [
        label.removesuffix(".0") for array in label_arrays for label in array
    ] or ["0", "1"]
    if sorted(labels) != ["0", "1"]:
        raise IncompatibleModelError(
            f"{path} was fitted on the labels {labels}, not on 0 and 1"
        )
    return labels.index("1")
