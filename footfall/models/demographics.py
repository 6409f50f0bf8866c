"""Predict gender and age band from the user feature table."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.arrays import literal_array
from footfall.functions.demographics import AGE_BANDS
from footfall.models.linear import as_presence_vector, as_vector, fit_logistic
from footfall.operators import matrix, pivots
from footfall.operators.features import HOUR_COLUMNS, hour_shares
from footfall.operators.filters import filter_not_null
from footfall.operators.joins import shuffle_join
from footfall.operators.mart import with_age_bands
from footfall.scratch import materialize

FEMALE, MALE = "F", "M"

# Maps each target column to its classes.
TARGETS = {"gender": (FEMALE, MALE), "age_cat": tuple(name for name, _ in AGE_BANDS)}

# The 24 hourly features are few and dense, so they need less regularization than the others.
_HOUR_SCALE = 2.0


def get_labeled_profiles(clients: DataFrame) -> DataFrame:
    """Return uid, gender and age_cat for clients whose gender and age are both valid labels."""
    valid_clients = filter_not_null(clients, "age").filter(
        F.col("gender").isin(FEMALE, MALE)
    )
    return with_age_bands(valid_clients).select("uid", *TARGETS)


@dataclass(frozen=True)
class DemographicModel:
    """One classifier per target, with the domain vocabulary and item columns used in training."""

    classifiers: dict[str, LogisticRegressionModel]
    vocabulary: DataFrame
    item_columns: list[str]

    @classmethod
    def fit(
        cls, feature_table: DataFrame, vocabulary: DataFrame, labels: DataFrame
    ) -> "DemographicModel":
        """Train on the users in `feature_table` that have a profile in `labels`."""
        item_columns = matrix.get_count_columns(feature_table)
        vectors, num_features = _build_feature_vectors(
            feature_table, vocabulary.count(), item_columns
        )
        training_data = materialize(shuffle_join(vectors, labels, "uid"), "examples")
        classifiers = {}
        for target, classes in TARGETS.items():
            label = (
                F.array_position(literal_array(classes, "string"), F.col(target)) - 1
            )
            labeled_data = training_data.withColumn("label", label)
            classifiers[target] = fit_logistic(labeled_data, num_features, len(classes))
        return cls(classifiers, vocabulary, item_columns)

    def predict(self, feature_table: DataFrame) -> DataFrame:
        """Return uid, predicted_gender and predicted_age_cat for each user.

        `feature_table` must be built with this model's vocabulary. Item columns not seen in
        training are ignored, and missing ones default to 0.
        """
        df, _ = _build_feature_vectors(
            feature_table, self.vocabulary.count(), self.item_columns
        )
        for target, classes in TARGETS.items():
            predicted_class = F.get(
                literal_array(classes, "string"), F.col("prediction").cast("int")
            )
            scored = self.classifiers[target].transform(df)
            df = scored.select(
                *df.columns, predicted_class.alias(f"predicted_{target}")
            )
        return df.drop("features")

    def save(self, path: str) -> None:
        """Save all model artifacts to `path`, which must not already contain a model."""
        for target, classifier in self.classifiers.items():
            classifier.save(f"{path}/{target}")
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        one_row = self.vocabulary.sparkSession.range(1, numPartitions=1)
        names = literal_array(self.item_columns, "string").alias("names")
        one_row.select(names).write.parquet(f"{path}/item_columns")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemographicModel":
        """Load a saved model."""
        return cls(
            {
                target: LogisticRegressionModel.load(f"{path}/{target}")
                for target in TARGETS
            },
            spark.read.parquet(f"{path}/vocabulary"),
            spark.read.parquet(f"{path}/item_columns").first()["names"],
        )


def _build_feature_vectors(
    feature_table: DataFrame, num_domains: int, item_columns: list[str]
) -> tuple[DataFrame, int]:
    """Return each uid's `features` vector (hourly activity, domains, items) and the vector size."""
    hours = F.transform(hour_shares(), lambda share: _HOUR_SCALE * F.sqrt(share)).alias(
        "hours"
    )
    df = pivots.pack_columns(feature_table, item_columns, "items")
    df = df.select("uid", "domain_features", "items", hours)
    df = as_vector(df, "hours", len(HOUR_COLUMNS))
    input_columns = ["hours"]
    for name, size in (("domain_features", num_domains), ("items", len(item_columns))):
        if size:
            df = as_presence_vector(df, name, size)
            input_columns.append(name)
    assembled = VectorAssembler(
        inputCols=input_columns, outputCol="features"
    ).transform(df)
    return assembled.select("uid", "features"), len(HOUR_COLUMNS) + num_domains + len(
        item_columns
    )
