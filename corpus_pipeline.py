"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenise raw documents.

Each stage takes a SparkSession, the previous stage's output and the table directory. Its result is
written to the shared checkpoint directory, so losing an executor recomputes at most part of one
stage.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import lines, mixing, reports, simhash, toxicity
from footfall.llm.tables import read_corpus_table, read_training_labels
from footfall.scratch import IterationState


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the training labels and drop the documents it classifies as toxic."""
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each boilerplate template from all but one document and drop documents left empty."""
    return lines.drop_boilerplate(docs, lines.TemplateRules(keep_first=True))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mixing.mix_documents(docs, reports.default_mix_config())


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text."""
    return reports.tokenise_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState("corpus")
    for _, stage in STAGES:
        docs = state.save(stage(spark, docs, sf_dir))
    return docs
