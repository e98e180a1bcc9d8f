"""Language identification for web pages, combining three signals with Bayes' rule.

    P(language | page)  ~  P(text | language) P(declared | language) P(language | URL)

Text is scored with a character trigram model. The reliability of declared languages and the URL
priors are estimated from the input: each page votes with its normalised text likelihoods, and the
votes are summed by grouped aggregation. Votes are smoothed hierarchically: host towards domain,
domain towards suffix (TLD), and suffix towards the whole crawl. Each of the three URL levels
excludes the votes of the level below it, which avoids double counting and leaves out the page's own
vote. Text evidence dominates on long pages, while short pages rely more on the URL prior.

An additional hypothesis covers languages missing from the training data. It assumes the text fits
each trained language about as poorly as those languages fit one another. If this hypothesis is the
most probable, the language is taken from the markup or the suffix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.markup import strip_markup
from hamsift.functions.measures import sigmoid
from hamsift.llm.batches import (
    SPACE,
    fold_text,
    hash_char_ngrams,
    flat_map_rows,
    pieces,
    prepare_workers,
    sanitize_text,
)
from hamsift.operators.joins import row_count, salted_join
from hamsift.storage import stage, temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Primary language of selected country-code TLDs, used as a prior that page votes can override.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# ISO 639-1 codes accepted as a declared language even if the model was not trained on them.
LANGUAGE_CODES = """
    af am ar az be bg bn bs ca cs cy da de el en eo es et eu fa fi fr ga gl gu ha he hi hr hu hy id
    ig is it ja jv ka kk km kn ko ku ky la lb lo lt lv mg mk ml mn mr ms mt my nb ne nl nn no pa pl
    ps pt ro ru si sk sl so sq sr sv sw ta te tg th tk tl tr tt uk ur uz vi xh yi yo zh zu
""".split()

# Prior odds of an untrained language, which cannot be learned from the pages, and the odds
# multipliers for a declaration or suffix that indicates an (untrained, trained) language.
_UNTRAINED_ODDS = 0.05
_BY_DECLARATION = (200, 0.1)
_BY_SUFFIX = (40, 0.25)

_GRAM, _SLOT_BITS = 3, 15
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]{0,252}[^/?#:\s.])"
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.(?=..$))?[^.\d][^.]*)$"
_TLD = r"\.([^.\d][^.]*)$"
_DECLARED_LANGUAGE = (
    r"(?i)<(?:html\b[^<>]*?[\s:]lang|meta\b(?=[^<>]*content-language)[^<>]*?\scontent)"
    r"""\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)


def _hash_trigrams(text: str) -> np.ndarray:
    return hash_char_ngrams(
        np.insert(fold_text(f"{text} ")[0], 0, SPACE), _GRAM, _SLOT_BITS
    )


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of hashed trigrams (rows) for each language (columns).

    ``background`` is the mean log probability of a trigram drawn from a different language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    background: float

    def evidence(self, text: str) -> tuple[np.ndarray, float]:
        """Return the text's ``votes`` and the log ratio of its background to mean likelihood.

        Trigrams are highly correlated, so scores grow only with the square root of their count.
        """
        buckets, counts = np.unique(_hash_trigrams(text), return_counts=True)
        if not len(buckets):
            return np.zeros(len(self.languages)), 0.0
        log_ratios = (
            counts @ self.log_probabilities[buckets] - counts.sum() * self.background
        )
        scores = log_ratios / np.sqrt(_GRAM * counts.sum())
        likelihoods = np.exp(scores - scores.max())
        return likelihoods / likelihoods.sum(), -scores.max() - np.log(
            likelihoods.mean()
        )

    def votes(self, text: str) -> np.ndarray:
        """Return per-language likelihoods that sum to 1, or zeros if the text has no words."""
        return self.evidence(text)[0]


def fit_trigram_model(docs: DataFrame, smoothing: float = 0.05) -> TrigramModel:
    """Fit a trigram model on rows labelled with ``lang``, or on ``UNDETERMINED`` if there are none.

    Each language's distribution is interpolated with the mean distribution, which has weight
    ``smoothing``. This bounds the penalty for a foreign word and keeps unseen trigrams neutral. Null
    and empty texts contribute nothing, duplicate rows are each counted, long texts are not
    truncated, and other columns are ignored.
    """
    labelled = docs.select(F.lower("lang").alias("lang"), sanitize_text()).filter(
        "lang != ''"
    )
    language_rows = (
        labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(row.lang for row in language_rows)) or (UNDETERMINED,)
    shape = len(languages), 2**_SLOT_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for chunk in pieces(batches):
            for language, text in zip(
                chunk["lang"].to_pylist(), chunk["text"].to_pylist()
            ):
                np.add.at(counts[languages.index(language)], _hash_trigrams(text), 1)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    prepare_workers(docs.sparkSession)
    cells = (
        labelled.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    smoothed = (
        (1 - smoothing) * frequencies + smoothing * frequencies.mean(axis=0) + 1e-12
    )
    log_probabilities = np.log(smoothed).T
    has_text = counts.any(axis=1)
    cross_language_mask = np.outer(has_text, has_text) & ~np.eye(
        len(languages), dtype=bool
    )
    cross_scores = (frequencies @ log_probabilities)[cross_language_mask]
    background = cross_scores.mean() if len(cross_scores) else -np.log(shape[1])
    return TrigramModel(
        languages, log_probabilities.astype(np.float32, order="C"), background
    )


def _extract_page_evidence(pages: DataFrame, model: TrigramModel) -> DataFrame:
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    parsed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_extract(F.lower(sanitize_text("url")), _HOST, 1).alias("host"),
        F.lower(F.regexp_extract("html", _DECLARED_LANGUAGE, 1)).alias("declared"),
        sanitize_text("html"),
    )

    def score_page(
        page_id: int, host: str, declared: str | None, html: str
    ) -> Iterator[tuple]:
        text = strip_markup(html.replace("<", " <"))
        yield page_id, host, declared or None, *broadcast_model.value.evidence(text)

    schema = (
        "page_id long, host string, declared string, votes array<double>, misfit double"
    )
    return flat_map_rows(parsed_pages, score_page, schema)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _sum_votes(languages: Sequence[str], column: str = "votes") -> Column:
    return F.array(*(F.sum(F.col(column)[i]) for i in range(len(languages))))


def _aggregate_url_votes(evidence: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and suffix levels."""
    with temporary_tables(evidence.sparkSession) as persist:
        hosts = joined = persist(
            evidence.groupBy("host")
            .agg(_sum_votes(languages).alias("host_votes"), row_count())
            .withColumn("domain", F.regexp_extract("host", _DOMAIN, 1))
            .withColumn("suffix", F.regexp_extract("host", _TLD, 1))
        )
        for level in ("domain", "suffix"):
            votes = _sum_votes(languages, "host_votes").alias(f"{level}_votes")
            totals = persist(hosts.groupBy(level).agg(votes, row_count()))
            joined = salted_join(
                joined, totals.drop("n_rows"), [level], spread_by="host", sizes=totals
            )
        return stage(joined)


def _crawl_statistics(
    evidence: DataFrame, languages: Sequence[str], prior_strength: float
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Estimate the crawl-wide language distribution and P(declared | language)."""
    n_languages = len(languages)
    declared_index = F.coalesce(
        F.array_position(F.lit(list(languages)), F.col("declared")), F.lit(0)
    )
    votes = np.zeros((n_languages + 1, n_languages))
    for declared, totals in (
        evidence.groupBy(declared_index).agg(_sum_votes(languages)).collect()
    ):
        votes[declared] = totals
    # The prior assumes that 90% of declarations are accurate and the rest are uniformly random.
    declarations = votes[1:] + prior_strength * (
        0.9 * np.eye(n_languages) + 0.1 / n_languages
    )
    global_prior = (votes.sum(axis=0) + prior_strength / n_languages) / (
        votes.sum() + prior_strength
    )
    return global_prior, dict(zip(languages, declarations / declarations.sum(axis=0)))


def _lookup_vector(
    key: str, table: dict[str, np.ndarray], default: np.ndarray
) -> Column:
    keys = F.lit(list(table)).cast("array<string>")
    vectors = F.array(
        *(F.lit(vector.tolist()) for vector in (default, *table.values()))
    )
    return vectors[F.coalesce(F.array_position(keys, F.col(key)), F.lit(0))]


def _update_prior(
    prior: Column, level: str, child_votes: str, prior_strength: float
) -> Column:
    """Update the prior with this URL level's votes, excluding those from the level below."""
    sibling_votes = F.zip_with(
        f"{level}_votes", child_votes, lambda a, b: F.greatest(a - b, F.lit(0.0))
    )
    weight = _total(sibling_votes) + prior_strength
    smoothed = F.zip_with(
        sibling_votes, prior, lambda votes, p: (votes + prior_strength * p) / weight
    )
    return F.when(F.col(level) == "", prior).otherwise(smoothed)


def _estimate_unknown_language(
    languages: Sequence[str], has_words: Column
) -> tuple[Column, Column]:
    """Return the probability that a page is in an untrained language, and its fallback label."""
    suffix = F.regexp_extract("host", _TLD, 1)
    suffix_language = F.coalesce(
        *(F.when(suffix.isin(*tlds), code) for code, tlds in TLDS_BY_LANGUAGE.items())
    )
    untrained_codes = [code for code in LANGUAGE_CODES if code not in languages]
    odds, labels = F.lit(_UNTRAINED_ODDS), []
    for hint, (boost, penalty) in (
        (F.col("declared"), _BY_DECLARATION),
        (suffix_language, _BY_SUFFIX),
    ):
        odds *= (
            F.when(hint.isin(untrained_codes), boost)
            .when(hint.isin(*languages), penalty)
            .otherwise(1)
        )
        labels.append(F.when(hint.isin(untrained_codes), hint))
    probability = sigmoid(F.ln(odds) + F.col("misfit"))
    has_evidence = has_words | F.coalesce(*labels).isNotNull()
    return F.when(has_evidence, probability).otherwise(0.0), F.coalesce(
        *labels, F.lit(UNDETERMINED)
    )


def identify_languages(
    pages: DataFrame, model: TrigramModel, prior_strength: float = 5.0
) -> DataFrame:
    """Predict the most probable ``language`` for each row of ``page_id``, ``url`` and ``html``.

    The result also includes the posterior ``confidence``, the text-only prediction
    ``text_language``, the ``declared`` language and the ``host``. ``prior_strength`` is the number
    of pages a URL level needs to carry as much weight as its parent level.

    A page in an untrained language falls back to its declared language, then its suffix's language,
    then ``UNDETERMINED``. Null, empty or unrecognised signals are ignored; a page with no evidence
    gets the crawl's most common language. Ties between trained languages are broken alphabetically.
    Duplicate rows and rows with a null id vote and are classified like any other. Long texts are
    not truncated, other columns are ignored, and empty input produces empty output.
    """
    languages = model.languages
    evidence = stage(_extract_page_evidence(pages, model))
    global_prior, declarations = _crawl_statistics(evidence, languages, prior_strength)
    suffix_priors = {
        suffix: (global_prior + 3 * np.eye(len(languages))[i]) / 4
        for i, language in enumerate(languages)
        for suffix in TLDS_BY_LANGUAGE.get(language, ())
    }
    df = salted_join(
        evidence,
        _aggregate_url_votes(evidence, languages),
        ["host"],
        spread_by="page_id",
    )
    df = df.withColumn("prior", _lookup_vector("suffix", suffix_priors, global_prior))
    for level, child_votes in (
        ("suffix", "domain_votes"),
        ("domain", "host_votes"),
        ("host", "votes"),
    ):
        df = df.withColumn(
            "prior", _update_prior(F.col("prior"), level, child_votes, prior_strength)
        )

    has_words = F.array_max("votes") > 0
    declared_likelihoods = _lookup_vector(
        "declared", declarations, np.ones(len(languages))
    )
    context = F.zip_with("prior", declared_likelihoods, lambda a, b: a * b)
    joint_scores = F.when(
        has_words, F.zip_with(context, "votes", lambda a, b: a * b)
    ).otherwise(context)

    def get_top_language(scores: str) -> Column:
        return F.lit(list(languages))[F.array_position(scores, F.array_max(scores)) - 1]

    untrained_prob, fallback_label = _estimate_unknown_language(languages, has_words)
    top_trained_prob = (
        (1 - F.col("untrained")) * F.array_max("fused") / _total(F.col("fused"))
    )
    text_language = F.when(F.col("misfit") > 0, UNDETERMINED).otherwise(
        get_top_language("votes")
    )
    prediction = F.when(
        F.col("untrained") > top_trained_prob, fallback_label
    ).otherwise(get_top_language("fused"))
    return df.withColumns({"fused": joint_scores, "untrained": untrained_prob}).select(
        "page_id",
        prediction.alias("language"),
        F.greatest("untrained", top_trained_prob).alias("confidence"),
        F.when(has_words, text_language).alias("text_language"),
        "declared",
        F.nullif("host", F.lit("")).alias("host"),
    )
