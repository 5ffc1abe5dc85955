"""A fitted churn classifier bundled with its feature metadata."""

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, reverse

from ebbwatch.filesystem import Location, replacing
from ebbwatch.models.recipes import Settings
from ebbwatch.models.vectors import as_vector
from ebbwatch.operators.features import FeatureTable
from ebbwatch.schemas import Vocabulary

MODEL_CARD_FILE = "card.json"


@dataclass(frozen=True)
class ChurnModel:
    """A Spark ML model with its training hyperparameters, feature order and page vocabulary.

    Attributes:
        churn_class: Index of the churn class. It is 0 only for externally trained models.
    """

    fitted: Model
    family: str
    settings: Settings
    features: list[str]
    pages: Vocabulary
    churn_class: int = 1

    def score(self, table: FeatureTable) -> DataFrame:
        """Add ``raw_scores`` for both classes, the ``probability`` of churn and a ``prediction``.

        Features are selected by name. Features not seen in training are ignored and missing ones
        default to 0, so adding or removing pages does not shift the other feature indices.
        """
        vectors = table.rows.select("*", as_vector(table.values(self.features)))
        raw_scores = vector_to_array("rawPrediction")
        return self.fitted.transform(vectors).select(
            *table.rows.columns,
            (raw_scores if self.churn_class else reverse(raw_scores)).alias(
                "raw_scores"
            ),
            vector_to_array("probability")[self.churn_class].alias("probability"),
            (col("prediction") == self.churn_class).cast("int").alias("prediction"),
        )

    def as_pipeline(self) -> PipelineModel:
        """Export a standard Spark ML pipeline that scores feature columns without this library."""
        filled_cols = {name: f"filled_{name}" for name in self.features}
        fill_exprs = [
            f"coalesce(`{name}`, 0) AS `{alias}`" for name, alias in filled_cols.items()
        ]
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {', '.join(fill_exprs)} FROM __THIS__"
                ),
                VectorAssembler(
                    inputCols=list(filled_cols.values()), outputCol="features"
                ),
                self.fitted,
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the pipeline at ``path``, then write the model card as a completion marker."""
        with replacing(spark, path):
            self.as_pipeline().write().overwrite().save(path)
        card = {
            "family": self.family,
            "settings": dict(self.settings),
            "features": self.features,
            "pages": dict(self.pages),
            "churn_class": self.churn_class,
        }
        Location(spark, f"{path}/{MODEL_CARD_FILE}").create_json(card)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a complete model exists at ``path``. Interrupted saves do not count."""
        return Location(spark, f"{path}/{MODEL_CARD_FILE}").exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        card = Location(spark, f"{path}/{MODEL_CARD_FILE}").read_json()
        return cls(PipelineModel.load(path).stages[-1], **card)
