"""Run each corpus operator on a directory of Parquet tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm import (
    bpe,
    embeddings,
    languages,
    lines,
    mixing,
    simhash,
    spotsigs,
    toxicity,
    warc_reader,
    warc_writer,
)
from footfall.llm.columns import word_count
from footfall.llm.tables import is_held_out, read_corpus_table, read_training_labels
from footfall.scratch import materialize, create_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; return doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return tokenise_documents(documents, tokenizer_dir).drop("token_ids")


def tokenise_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's token_ids, with SHA-256 digests of the ids and the decoded bytes.

    `tokenizer_dir` contains the rank file and defaults to the TOKENIZER_DIR environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    model = bpe.serialise_model(bpe.read_ranks(path))
    return bpe.encode_and_decode(documents, model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from every document; return doc_id, text and dropped_lines."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return lines.drop_recurring_lines(documents.select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard spans under the default mix."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    plan = mixing.plan_mix(sizes, default_mix_config(), F.col("size"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def default_mix_config() -> mixing.MixConfig:
    """Configure a corpus-sized mix, assigning SOURCE_WEIGHTS round-robin in source name order."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return mixing.MixConfig(
        weight=F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its near-duplicate component."""
    components = simhash.near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its component and its keep flag."""
    return embeddings.find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; return doc_id, held_out (label unused in training), score and predicted."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, read_training_labels(spark, data_dir))
    score = toxicity.toxicity_score(model)
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document with a text model trained on documents.lang.

    Each row has either a page_id or a doc_id. Documents have no markup, and their source is used as
    the host.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    doc_features = documents.select("doc_id", "text", F.col("source").alias("host"))
    features = (
        languages.extract_page_features(pages)
        .drop("url")
        .unionByName(doc_features, allowMissingColumns=True)
    )
    return languages.identify_language(
        features, languages.fit_text_model(documents)
    ).select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        "text_language",
        "declared",
        "host",
    )


def spot_signature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest doc_id in its component at SpotSigs similarity 0.8."""
    return spotsigs.near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back and return each payload's size and SHA-1.

    A revisit record reports the size and digest of the response it refers to. Without `folder`, the
    packages are written to a scratch path that lasts only until the application ends.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = warc_writer.write_packages(
        pages, folder or create_scratch_path(spark, "packages")
    )
    page_id = F.try_element_at("headers", F.lit(warc_writer.PAGE_ID_HEADER.lower()))
    payload = F.struct(
        F.length("payload").alias("bytes"), F.sha1("payload").alias("sha1")
    )
    records = warc_reader.read_records(warc_reader.read_index(packages)).select(
        page_id.cast("long").alias("page_id"),
        payload.alias("payload"),
        "record_type",
        "record_id",
        "refers_to",
    )
    resolved_payload = F.coalesce("original.payload", "payload")
    return warc_reader.with_originals(records, "page_id", "payload").select(
        "page_id",
        resolved_payload.bytes.cast("long").alias("payload_bytes"),
        _hex_to_base32(resolved_payload.sha1).alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, ten digits at a time."""
    parts = [
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    ]
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*parts), digits, alphabet)
