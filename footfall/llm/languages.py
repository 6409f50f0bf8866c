"""Language identification by Bayesian fusion of a page's text, declared language and host.

    P(language | row) ∝ P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from letter n-grams. The other two terms are estimated from the input
rows, using each row's text-only language probabilities as soft votes. Priors are smoothed
hierarchically: a host towards its registered domain, the domain towards its top-level domain (TLD),
and the TLD towards the corpus distribution and its country's main language.
"""

import html
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    list_array,
    apply_text_kernel,
    slice_texts,
    configure_arrow_batch_size,
)
from footfall.llm.columns import let, sanitise_text
from footfall.llm.words import (
    NO_NGRAM,
    hash_ngrams_with_counts,
    hash_ngrams,
    split_words,
)
from footfall.operators.joins import lookup_join
from footfall.scratch import materialize

# Main language of selected country-code TLDs. Other TLDs are learned from their pages alone.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}
UNDETERMINED = "und"

_NGRAM_LENGTHS = (1, 2, 3, 4)
_BUCKET_BITS = 16
_UNSEEN_SHARE = 0.01
# Prior strength as a pseudo-count of pages, and the prior accuracy of a declared language.
_PRIOR_PAGES = 5.0
_MARKUP_ACCURACY = 0.9
_COUNTRY_SHARE = 0.7

# Boilerplate to strip: comments, code, menus and footers, then any remaining tag.
_NON_CONTENT_PATTERN = "(?is)<!--.*?-->|{}|<[a-z/!?][^>]*>".format(
    "|".join(
        rf"<{tag}\b.*?</{tag}\s*>"
        for tag in ("script", "style", "nav", "aside", "footer")
    )
)
_MAIN_CONTENT_PATTERN = r"(?is)(?P<main><(?:article|main)\b.*</(?:article|main)\s*>)"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*[^/?#:.])"
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]*(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]*)?$"
)


class TextModel(NamedTuple):
    """The log-probability of each n-gram bucket, with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_text_model(examples: DataFrame) -> TextModel:
    """Fit an n-gram model on texts with a lang label, using 2^16 hash buckets per language.

    Tags such as en-GB are normalised to en. With no labelled examples, the only language is
    UNDETERMINED.
    """
    configure_arrow_batch_size()
    labelled = examples.select(
        _primary_subtag(F.col("lang")).alias("lang"), sanitise_text().alias("text")
    )
    counts = labelled.dropna().mapInArrow(
        _count_buckets, "lang string, bucket long, count long"
    )
    totals = (
        counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist()) or [UNDETERMINED]
    table = np.zeros((len(languages), 1 << _BUCKET_BITS))
    rows = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    table[rows, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    probabilities = table / np.maximum(table.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _UNSEEN_SHARE) * probabilities + _UNSEEN_SHARE / table.shape[1]
    return TextModel(languages, np.log(smoothed).astype(np.float32))


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Replace html with the inputs to `identify_language`: text, declared and host (from url).

    Text comes from the article or main elements if present, otherwise from the whole page, with
    boilerplate removed.
    """
    declarations = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    features = {
        "text": apply_text_kernel(_extract_page_content, "string", "html"),
        "declared": F.coalesce(*declarations),
        "host": F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1),
    }
    return pages.withColumns(features).drop("html")


def identify_language(df: DataFrame, model: TextModel) -> DataFrame:
    """Replace text with language, confidence (posterior) and text_language (text-only prediction).

    `df` must have text, declared and host, any of which may be null. Other columns and duplicate
    rows are preserved. A text with no letters contributes no vote and is classified from the other
    features. Declared languages unknown to the model are ignored. Rows without a host are grouped
    as one host, and ties are broken alphabetically.
    """
    likelihoods = apply_text_kernel(partial(_log_likelihoods, model), "array<double>")
    scored = df.select(
        F.struct("*").dropFields("text").alias("row"),
        F.coalesce("host", F.lit("")).alias("host"),
        _primary_subtag(F.col("declared")).alias("declared"),
        likelihoods.alias("text"),
    )
    has_letters = F.array_min("text") < 0
    vote = _scale_array(_softmax(F.col("text")), has_letters.cast("double"))
    scored = materialize(scored.withColumn("votes", vote), "language-votes")

    enriched = lookup_join(
        scored, _host_counts(scored, model.languages), "host", stored=True
    )
    markup_lookup = F.broadcast(_markup_likelihoods(scored, model.languages))
    enriched = enriched.join(markup_lookup, "declared", "left")
    log_prior = F.transform(
        _subtract_counts("counts", "votes"), lambda count: F.log(count)
    )
    markup = F.coalesce("markup", F.array_repeat(F.lit(0.0), len(model.languages)))
    enriched = enriched.withColumn(
        "fused", _add_arrays(_add_arrays("text", markup), log_prior)
    )

    def argmax_language(scores: str) -> Column:
        return F.lit(model.languages)[
            F.array_position(scores, F.array_max(scores)).cast("int") - 1
        ]

    result = F.col("row").withField("language", argmax_language("fused"))
    result = result.withField("confidence", F.array_max(_softmax(F.col("fused"))))
    result = result.withField(
        "text_language", F.when(has_letters, argmax_language("text"))
    )
    return enriched.select(F.inline(F.array(result)))


def _host_counts(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Return (host, counts), where counts is the host's votes plus its prior pseudo-counts.

    Each prior excludes the child's own votes from its parent's counts to avoid double counting.
    """
    total_votes = _sum_votes(languages)
    domain = F.regexp_extract("host", _DOMAIN_PATTERN, 0).alias("domain")
    suffix = F.regexp_extract("domain", r"\.([^.]*)$", 1).alias("suffix")
    hosts = materialize(scored.groupBy("host").agg(total_votes, domain), "hosts")
    domains = materialize(hosts.groupBy("domain").agg(total_votes, suffix), "domains")

    corpus_counts = np.array(
        [(votes or 0) + 1 for votes in domains.agg(total_votes).first().votes]
    )
    suffix_map = F.create_map(
        *(F.lit(code) for pair in SUFFIX_LANGUAGES.items() for code in pair)
    )
    suffix_language = F.try_element_at(suffix_map, "suffix")
    suffix_prior = [
        (1 - _COUNTRY_SHARE) * share
        + F.when(suffix_language == language, _COUNTRY_SHARE).otherwise(0.0)
        for language, share in zip(
            languages, (corpus_counts / corpus_counts.sum()).tolist()
        )
    ]
    counts = _add_arrays("votes", _to_pseudo_counts(F.array(*suffix_prior))).alias(
        "counts"
    )
    level = domains.groupBy("suffix").agg(total_votes).select("suffix", counts)
    for children, key, parent_key in (
        (domains, "domain", "suffix"),
        (hosts, "host", "domain"),
    ):
        counts = _add_arrays(
            "votes", _to_pseudo_counts(_subtract_counts("counts", "votes"))
        ).alias("counts")
        level = lookup_join(children, level, parent_key, stored=True).select(
            key, counts
        )
        level = materialize(level, f"{key}-priors")
    return level


def _markup_likelihoods(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Estimate log P(declared | language) as the markup column, with one row per model language."""
    declared_df = scored.filter(F.col("declared").isin(languages))
    votes = dict(declared_df.groupBy("declared").agg(_sum_votes(languages)).collect())
    prior = _MARKUP_ACCURACY * np.eye(len(languages)) + (1 - _MARKUP_ACCURACY) / len(
        languages
    )
    counts = _PRIOR_PAGES * prior + [
        votes.get(tag, [0] * len(languages)) for tag in languages
    ]
    table = {
        "declared": languages,
        "markup": np.log(counts / counts.sum(axis=0)).tolist(),
    }
    return scored.sparkSession.createDataFrame(pa.table(table))


def _sum_votes(languages: list[str]) -> Column:
    sums = [F.sum(F.col("votes")[i]) for i in range(len(languages))]
    return F.array(*sums).alias("votes")


def _primary_subtag(tag: Column) -> Column:
    return F.regexp_substr(F.lower(F.trim(tag)), F.lit("^[a-z]{2,3}(?![a-z0-9])"))


def _add_arrays(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def _subtract_counts(counts: str, excluded: str) -> Column:
    """Subtract counts element-wise, clamping above zero to guard against rounding error."""
    return F.zip_with(counts, excluded, lambda x, y: F.greatest(x - y, F.lit(1e-6)))


def _scale_array(values: Column, factor: Column) -> Column:
    return let(factor, lambda scale: F.transform(values, lambda value: value * scale))


def _normalise(values: Column) -> Column:
    return let(
        values,
        lambda v: _scale_array(
            v, 1 / F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x)
        ),
    )


def _to_pseudo_counts(counts: Column) -> Column:
    return _scale_array(_normalise(counts), F.lit(_PRIOR_PAGES))


def _softmax(scores: Column) -> Column:
    exp_scores = let(
        F.array_max(scores),
        lambda max_score: F.transform(scores, lambda x: F.exp(x - max_score)),
    )
    return _normalise(exp_scores)


def _extract_page_content(pages: pa.Array) -> pa.Array:
    main = pc.struct_field(pc.extract_regex(pages, _MAIN_CONTENT_PATTERN), "main")
    stripped = pc.replace_substring_regex(
        pc.coalesce(main, pages), _NON_CONTENT_PATTERN, " "
    )
    return pa.array(map(html.unescape, stripped.to_pylist()), pa.string())


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in slice_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = split_words(pc.utf8_lower(texts))
                frequencies = np.bincount(words.codes)
                hashes, frequencies = hash_ngrams_with_counts(
                    words.vocabulary, frequencies, _NGRAM_LENGTHS
                )
                np.add.at(totals[language], _hashes_to_buckets(hashes), frequencies)
    for language, counts in totals.items():
        observed = np.flatnonzero(counts)
        columns = [pa.repeat(language, len(observed)), observed, counts[observed]]
        yield pa.record_batch(columns, names=["lang", "bucket", "count"])


def _log_likelihoods(model: TextModel, texts: pa.Array) -> pa.Array:
    """Return each text's log-likelihood per language.

    Scores are scaled so that each letter counts once across its overlapping n-grams.
    """
    words = split_words(pc.utf8_lower(texts))
    hashes, starts = hash_ngrams(words.vocabulary, _NGRAM_LENGTHS)
    buckets = np.where(hashes == NO_NGRAM, -1, _hashes_to_buckets(hashes))
    scores = np.zeros((len(texts), len(model.languages)))
    for i, log_probs in enumerate(model.log_probabilities):
        position_scores = np.append(log_probs, np.float32(0))[buckets].sum(
            axis=0, dtype=np.float64
        )
        word_scores = np.add.reduceat(position_scores, starts)
        scores[:, i] = np.bincount(words.owners, word_scores[words.codes], len(texts))
    lengths = np.full(len(texts), len(model.languages))
    return list_array(lengths, scores.ravel() / sum(_NGRAM_LENGTHS))
