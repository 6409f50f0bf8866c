"""Toxicity scoring on deobfuscated text.

Markers are letter n-grams that are far more frequent in toxic examples than in clean ones. Each
word takes the score of its strongest marker. A logistic regression maps the highest passage scores
in a text to a probability, so that neither inflection nor a long clean context hides abuse.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import list_array, apply_text_kernel, slice_texts
from footfall.llm.columns import unique_column_name
from footfall.llm.deobfuscation import Deobfuscator, fit_deobfuscator, deobfuscate_text
from footfall.llm.words import (
    HASH_MULTIPLIER,
    hash_ngrams_with_counts,
    hash_ngrams,
    split_words,
    hash_words,
)
from footfall.scratch import materialize, scratch_scope

THRESHOLD = 0.7
EXAMPLES_PER_LABEL = 20_000

_NGRAM_LENGTHS = (4, 5, 6, 8)
# Priors: a marker is this many times more likely in toxic text, and few n-grams are markers.
_MARKER_LIFT = 30
_PRIOR_LOG_ODDS = -9.0
_MIN_LOG_ODDS = -4.0
_SMOOTHING_COUNT = 1
# Each feature is the mean of a passage's top-k word scores. Pairs are (min k, fraction of words).
_POOLING_PARAMS = ((1, 0.0), (2, 0.0), (4, 0.0), (2, 0.015))
_PASSAGE_WORDS = 512
_L2_PENALTY = 0.3
_NEWTON_STEPS = 30


class Markers(NamedTuple):
    """N-gram hashes, their counts in toxic and clean examples, and the overall toxic share."""

    ngrams: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float


class ToxicityModel(NamedTuple):
    """Model fitted by `fit_toxicity`. The last weight is the intercept."""

    restorer: Deobfuscator
    markers: Markers
    weights: np.ndarray


@scratch_scope()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
) -> ToxicityModel:
    """Fit the character model on all texts, and the classifier on labels (doc_id, toxic).

    The classifier trains on at most `examples_per_label` ids per label, sampled by hash, with
    near-duplicates removed. Its intercept is corrected for the sampling. Null labels are ignored,
    and an id with both labels is treated as toxic. With no examples every score is 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    label_counts = dict(valid_labels.groupBy("toxic").count().collect())
    sample_rates = [
        examples_per_label / max(label_counts.get(label, 0), examples_per_label)
        for label in (0, 1)
    ]
    deobfuscator = fit_deobfuscator(documents)
    examples = _build_examples(
        documents,
        _sample_labels(valid_labels, sample_rates, examples_per_label),
        deobfuscator,
    )
    markers = _find_markers(examples)
    feature_table = examples.mapInArrow(
        partial(_featurise_examples, markers), "row array<double>"
    ).toArrow()
    rows = (
        pc.list_flatten(feature_table["row"])
        .to_numpy()
        .reshape(-1, len(_POOLING_PARAMS) + 2)
    )
    rows = rows[np.lexsort(rows.T)]
    weights = _fit_logistic_regression(rows[:, :-1], rows[:, -1])
    weights[-1] += math.log(sample_rates[0] / sample_rates[1])
    return ToxicityModel(deobfuscator, markers, weights)


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is toxic. Null and empty texts score lowest."""
    return apply_text_kernel(partial(_score_texts, model), "double", text)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows that score below `threshold`, unchanged. Each is scored on its text alone."""
    score_col = unique_column_name(documents, "score")
    scored = documents.withColumn(score_col, toxicity_score(model))
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


def _sample_labels(
    labels: DataFrame, sample_rates: list[float], limit: int
) -> DataFrame:
    """Sample at most `limit` ids per label by hash, sorting only about twice that many."""
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    clean, toxic = (
        labels.filter((F.col("toxic") == label) & (sample_key < 2 * rate))
        .orderBy(sample_key)
        .limit(limit)
        for label, rate in enumerate(sample_rates)
    )
    return clean.union(toxic)


def _build_examples(
    documents: DataFrame, sampled_labels: DataFrame, deobfuscator: Deobfuscator
) -> DataFrame:
    """Return deduplicated, deobfuscated (text, toxic) examples for a bounded sample of labels."""
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.withColumn("family", apply_text_kernel(_min_shingle_hash, "long"))
    deduplicated = texts.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    return materialize(
        deduplicated.select(deobfuscate_text(deobfuscator).alias("text"), "toxic"),
        "examples",
    )


def _find_markers(examples: DataFrame) -> Markers:
    ngram_counts = examples.mapInArrow(
        _count_ngrams_by_label, "ngram long, toxic long, clean long"
    )
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ngram_counts = materialize(
        ngram_counts.groupBy("ngram").agg(*sum_exprs), "ngram-uses"
    )
    toxic_total, clean_total = (
        total or 0 for total in ngram_counts.agg(*sum_exprs).first()
    )
    toxic_share = (toxic_total + 1) / (toxic_total + clean_total + 2)
    # Leave-one-out features subtract a clean example's own count; this must not affect selection.
    log_odds = _marker_log_odds(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)), toxic_share
    )
    marker_table = ngram_counts.filter(log_odds > _MIN_LOG_ODDS).toArrow()
    return Markers(*(column.to_numpy() for column in marker_table.columns), toxic_share)


def _marker_log_odds(toxic_counts, clean_counts, toxic_share: float):
    """Return the log-odds that an n-gram is a marker. Counts may be arrays or columns."""
    occurrence_penalty = math.log(1 + (_MARKER_LIFT - 1) * toxic_share)
    return (
        _PRIOR_LOG_ODDS
        + toxic_counts * math.log(_MARKER_LIFT)
        - (toxic_counts + clean_counts) * occurrence_penalty
    )


def _marker_scores(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return each n-gram's log lift in toxic text, times the probability that it is a marker."""
    lift = (toxic_counts / toxic_share + _SMOOTHING_COUNT) / (
        clean_counts / (1 - toxic_share) + _SMOOTHING_COUNT
    )
    return np.log(lift) * _sigmoid(
        _marker_log_odds(toxic_counts, clean_counts, toxic_share)
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over five-word shingles, which near-duplicates likely share."""
    words = split_words(texts)
    hashes = shingles = hash_words(words.vocabulary)[words.codes]
    positions = np.arange(len(hashes)) - np.searchsorted(words.owners, words.owners)
    for lag in range(1, 5):
        shingles = shingles * HASH_MULTIPLIER + np.roll(hashes, lag) * (
            positions >= lag
        )
    is_complete = (positions >= 4) | (np.roll(positions, -1) == 0)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes, words.owners[is_complete], shingles[is_complete].view(np.int64)
    )
    return pa.array(min_hashes)


def _ngram_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes and their counts, counting each word once per text."""
    words = split_words(texts)
    word_codes = pc.unique(words.owners << 32 | words.codes).to_numpy() & 0xFFFFFFFF
    ngrams, counts = hash_ngrams_with_counts(
        words.vocabulary, np.bincount(word_codes), _NGRAM_LENGTHS
    )
    ngrams, inverse = np.unique(ngrams.view(np.int64), return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for texts in slice_texts(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                ngrams, counts = _ngram_frequencies(texts)
                columns = [ngrams, counts * label, counts * (1 - label)]
                yield pa.record_batch(columns, names=["ngram", "toxic", "clean"])


def _extract_features(
    markers: Markers, texts: pa.Array, training_label: int | None = None
) -> np.ndarray:
    """Return a row of pooled scores per deobfuscated text, ending in 1 for the intercept.

    If `training_label` is given, each text's own occurrences are subtracted from the marker counts
    (leave-one-out), so that training examples are featurised like unseen texts.
    """
    words = split_words(texts)
    hashes, starts = hash_ngrams(words.vocabulary, _NGRAM_LENGTHS)
    matches = pc.index_in(hashes.T.ravel().view(np.int64), pa.array(markers.ngrams))
    match_columns = np.flatnonzero(
        matches.is_valid().to_numpy(zero_copy_only=False)
    ) // len(hashes)
    bounds = np.searchsorted(match_columns, np.append(starts, hashes.shape[1]))
    markers_by_word = list_array(np.diff(bounds), matches.drop_null())

    text_word_pairs = pc.dictionary_encode(words.owners << 32 | words.codes)
    text_ids, word_codes = np.divmod(text_word_pairs.dictionary.to_numpy(), 1 << 32)
    hits = markers_by_word.take(word_codes)
    marker_ids = hits.flatten().to_numpy()
    pair_ids = pc.list_parent_indices(hits).to_numpy()
    toxic_counts = markers.toxic[marker_ids]
    clean_counts = markers.clean[marker_ids]
    if training_label is not None:
        _, inverse, own_counts = np.unique(
            text_ids[pair_ids] << 32 | marker_ids, False, True, True
        )
        toxic_counts = toxic_counts - own_counts[inverse] * training_label
        clean_counts = clean_counts - own_counts[inverse] * (1 - training_label)
    word_scores = np.zeros(len(word_codes))
    np.maximum.at(
        word_scores,
        pair_ids,
        _marker_scores(toxic_counts, clean_counts, markers.toxic_share),
    )
    return _pool_scores(
        word_scores[text_word_pairs.indices.to_numpy()], words.owners, len(texts)
    )


def _pool_scores(
    word_scores: np.ndarray, text_ids: np.ndarray, text_count: int
) -> np.ndarray:
    """Average the top-k word scores in each passage, then max-pool over each text's passages."""
    is_passage_start = (
        np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    ) % _PASSAGE_WORDS == 0
    passage_ids = np.cumsum(is_passage_start) - 1
    passage_text_ids = text_ids[is_passage_start]
    lengths = np.minimum(np.bincount(text_ids), _PASSAGE_WORDS)[passage_text_ids]
    nonzero_indices = np.flatnonzero(word_scores)
    nonzero_indices = nonzero_indices[
        np.lexsort((-word_scores[nonzero_indices], passage_ids[nonzero_indices]))
    ]
    word_scores = word_scores[nonzero_indices]
    passage_ids = passage_ids[nonzero_indices]
    ranks = np.arange(len(passage_ids)) - np.searchsorted(passage_ids, passage_ids)
    features = np.zeros((text_count, len(_POOLING_PARAMS)))
    for column, (min_k, fraction) in zip(features.T, _POOLING_PARAMS):
        top_k = np.maximum(min_k, np.round(fraction * lengths))
        sums = np.bincount(
            passage_ids,
            word_scores * (ranks < top_k[passage_ids]),
            len(passage_text_ids),
        )
        np.maximum.at(column, passage_text_ids, sums / top_k)
    return np.column_stack([features, np.ones(text_count)])


def _featurise_examples(
    markers: Markers, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches in which each row holds an example's features followed by its label."""
    for batch in batches:
        for label in (0, 1):
            for texts in slice_texts(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                rows = np.column_stack(
                    [_extract_features(markers, texts, label), [label] * len(texts)]
                )
                widths = np.full(len(rows), rows.shape[1])
                yield pa.record_batch([list_array(widths, rows.ravel())], names=["row"])


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method.

    Feature weights are kept non-negative so that more evidence of toxicity never lowers a score.
    """
    is_active = np.ones(features.shape[1], bool)
    penalties = np.append(np.full(len(_POOLING_PARAMS), _L2_PENALTY), _L2_PENALTY / 100)
    while True:
        inputs = features * is_active
        weights = np.zeros(len(is_active))
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(inputs @ weights)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + np.diag(penalties)
            weights += np.linalg.solve(
                hessian, inputs.T @ (labels - probs) - penalties * weights
            )
        if weights[:-1].min() >= 0:
            return weights
        is_active[weights[:-1].argmin()] = False


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    features = _extract_features(model.markers, model.restorer(texts))
    return pa.array(_sigmoid((features * model.weights).sum(axis=1)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
