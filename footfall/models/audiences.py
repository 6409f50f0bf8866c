"""Classify users into an audience, such as a segment or a gender, from their visited domains."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.urls import feature_domain
from footfall.models.demographics import FEMALE, MALE
from footfall.models.linear import fit_logistic, positive_chance
from footfall.operators.filters import filter_not_null
from footfall.operators.joins import shuffle_join
from footfall.scratch import materialize

DOMAIN_BUCKETS = 1 << 20


def build_domain_features(visits: DataFrame) -> DataFrame:
    """Return one row per uid with `domains`, the hash buckets of its visited domains.

    Rare domains are not filtered out. Hashing bounds the size of the model and of each user's list.
    """
    user_buckets = (
        filter_not_null(visits, "uid")
        .select("uid", _hash_bucket(F.col("domain")).alias("bucket"))
        .distinct()
    )
    domain_lists = user_buckets.groupBy("uid").agg(
        F.collect_list("bucket").alias("domains")
    )
    return materialize(domain_lists, "domain-lists")


def _hash_bucket(domain: Column) -> Column:
    return F.when(
        domain.isNotNull(), F.pmod(F.xxhash64(domain), DOMAIN_BUCKETS).cast("string")
    )


def build_gender_labels(clients: DataFrame) -> DataFrame:
    """Return uid and a boolean label (true for female) for clients with a known gender."""
    labeled_clients = clients.filter(F.col("gender").isin(FEMALE, MALE))
    return labeled_clients.select("uid", (F.col("gender") == FEMALE).alias("label"))


def train_and_save_audience_model(
    visits: DataFrame, labels: DataFrame, path: str
) -> None:
    """Train on the visits of the users in `labels` (uid, label) and save to a new directory."""
    fit_audience_model(shuffle_join(build_domain_features(visits), labels, "uid")).save(
        path
    )


def fit_audience_model(training_data: DataFrame) -> PipelineModel:
    """Fit a pipeline on `domains` and a boolean `label`. The model includes its vocabulary."""
    # A vector needs at least one dimension, even if the training data has no domains.
    placeholder = training_data.sparkSession.range(1, numPartitions=1).select(
        F.array(F.lit(""))
    )
    vectorizer = CountVectorizer(
        inputCol="domains",
        outputCol="visited",
        binary=True,
        vocabSize=DOMAIN_BUCKETS + 1,
    ).fit(training_data.select("domains").union(placeholder))
    feature_stages = [vectorizer, Normalizer(inputCol="visited", outputCol="features")]
    encoded = PipelineModel(feature_stages).transform(training_data)
    return PipelineModel(
        [*feature_stages, fit_logistic(encoded, len(vectorizer.vocabulary))]
    )


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace `domains` with `score`, the probability of belonging to the audience."""
    passthrough_columns = [name for name in df.columns if name != "domains"]
    return model.transform(df).select(
        *passthrough_columns, positive_chance().alias("score")
    )


def score_documents(model: PipelineModel, web_logs: DataFrame) -> DataFrame:
    """Score each web log document independently, without a shuffle. Return uid, visits and score."""
    hosts = F.transform("visits.url", lambda url: feature_domain(url))
    domains = F.array_compact(F.transform(hosts, _hash_bucket))
    documents = filter_not_null(web_logs, "uid").filter(F.size("visits") > 0)
    visit_count = F.size("visits").cast("long").alias("visits")
    return with_score(
        model, documents.select("uid", visit_count, domains.alias("domains"))
    )
