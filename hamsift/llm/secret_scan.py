"""Secret detection using regex patterns and a battery of randomness tests.

Three patterns match assignments, access keys and long hexadecimal numbers. Every other long token
is a candidate: its encoding is inferred, and it is tested for symbol uniformity, runs and serial
correlation. Pattern matches are also tested, to distinguish keys from placeholders, but are
reported regardless of the result.

The tests have little power on short tokens and much more on long ones, so the p-value threshold is
calibrated per encoding and length band using the target-decoy approach (Elias and Gygi, 2007). For
each candidate, a non-secret decoy of the same length and encoding is built from the document's own
words and tested too. Passing decoys estimate the number of false positives, and each band uses the
lowest threshold that satisfies the false discovery rate. Counts are aggregated over the corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hamsift.llm.batches import select_id_and_text, flat_map_rows
from hamsift.llm.randomness import infer_encoding, randomness_p_value
from hamsift.storage import stage

Span = tuple[str, int, int, float | None]  # kind, start, end and p-value

# Maps each kind to its regex and the minimum length of the capture group holding the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"AKIA([A-Z0-9]+)", 14),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# Candidate thresholds for the combined p-value, tried for each band during calibration.
P_VALUE_THRESHOLDS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7)

_CANDIDATE = re.compile(r"([A-Za-z0-9+/_-]{20,})={0,2}")
_PATH_SEGMENT = re.compile(r"([A-Za-z0-9_-]{20,})")
_PLAIN_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_WORD = re.compile(r"\b[A-Za-z]{2,15}\b")
_FALLBACK_WORDS = (
    "get default user account service name from the request handler settings".split()
)

_SCAN_SCHEMA = (
    "doc_id long, matched array<struct<kind string, start long, end long, p double>>, "
    "tested array<struct<start long, end long, band string, token long, p double, decoy_p double>>"
)


def _p_value(secret: str) -> float | None:
    """Return the randomness p-value, ignoring padding and dots, or None for an unknown encoding."""
    token = re.sub("[.=]", "", secret)
    encoding = infer_encoding(token) if len(token) > 1 else None
    return encoding and randomness_p_value(token, encoding)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost matches whose secret meets the minimum length."""
    return [
        (kind, *match.span(), _p_value(match[1]))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]


def _find_candidates(text: str, pattern_spans: list[Span]) -> Iterator[re.Match[str]]:
    """Yield long tokens, skipping plain words, numbers and those fully inside pattern matches."""
    covered = bytearray(len(text))
    for _, start, end, _ in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE.finditer(text):
        if (
            not _PLAIN_TOKEN.fullmatch(match[1])
            and 0 in covered[match.start() : match.end(1)]
        ):
            parts = (
                [match]
                if infer_encoding(match[1])
                else _PATH_SEGMENT.finditer(text, *match.span())
            )
            yield from (part for part in parts if not _PLAIN_TOKEN.fullmatch(part[1]))


def _scan_document(doc_id: int, text: str) -> Iterator[tuple]:
    pattern_spans, candidates, words = find_pattern_spans(text), [], []
    for match in _find_candidates(text, pattern_spans):
        words = words or [
            *dict.fromkeys(_WORD.findall(_CANDIDATE.sub("", text))),
            *_FALLBACK_WORDS,
        ]
        token = match[1]
        encoding = infer_encoding(match[1])
        token_hash = xxh3_64_intdigest(token.encode()) >> 1
        decoy = encoding.decoy(
            (words[i % len(words)] for i in count(token_hash)), len(token)
        )
        band = f"{encoding.name}/{int(2 * math.log2(len(token)))}"
        p_values = randomness_p_value(token, encoding), randomness_p_value(
            decoy, encoding
        )
        candidates.append((*match.span(), band, token_hash, *p_values))
    yield doc_id, pattern_spans, candidates


def calibrate_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Return the lowest threshold per ``band`` that satisfies the false discovery rate.

    The rate is estimated from ``p`` and ``decoy_p``; bands with no valid threshold are omitted.
    Each distinct ``token`` counts once, and the results of its decoys are averaged. At most a few
    hundred bands are collected to the driver.
    """

    def compute_pass_rates(column: str) -> list[Column]:
        return [
            F.avg((F.col(column) >= threshold).cast("int"))
            for threshold in P_VALUE_THRESHOLDS
        ]

    def sum_elementwise(column: str) -> Column:
        return F.array(
            *(F.sum(F.col(column)[i]) for i in range(len(P_VALUE_THRESHOLDS)))
        )

    by_token = candidates.groupBy("band", "token").agg(
        F.array(*compute_pass_rates("p")).alias("found"),
        F.array(*compute_pass_rates("decoy_p")).alias("decoys"),
    )
    by_band = by_token.groupBy("band").agg(
        sum_elementwise("found"), sum_elementwise("decoys")
    )
    thresholds = {}
    for band, hit_counts, decoy_counts in by_band.collect():
        for threshold, n_hits, n_decoys in zip(
            P_VALUE_THRESHOLDS, hit_counts, decoy_counts
        ):
            if n_hits and round(n_decoys, 6) <= false_discovery_rate * n_hits:
                thresholds.setdefault(band, threshold)
    return thresholds


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``p``) for every row.

    ``p`` is the secret's combined p-value. It is roughly uniform for random keys, decreases with
    length for words and placeholders, and is null if the secret's encoding is unknown.

    Spans use zero-based, end-exclusive code point offsets and cover the whole match, so an
    assignment's span includes its keyword. Spans of different kinds may overlap. They are sorted by
    start, with ties broken in ``KINDS`` order. Null or empty text has no spans. Duplicate rows and
    rows with a null id are scanned normally. Long texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    scanned = stage(
        flat_map_rows(select_id_and_text(docs), _scan_document, _SCAN_SCHEMA)
    )
    thresholds = calibrate_thresholds(
        scanned.select(F.inline("tested")), false_discovery_rate
    )
    threshold_map = F.create_map(
        *(F.lit(part) for entry in thresholds.items() for part in entry)
    )
    threshold_map = threshold_map.cast("map<string, double>")

    def to_sortable_span(span: Column, kind: Column) -> Column:
        kind_order = F.array_position(F.lit(list(KINDS)), kind).alias("place")
        start, end, p = (span[name].alias(name) for name in ("start", "end", "p"))
        return F.struct(start, kind_order, end, kind.alias("kind"), p)

    random_spans = F.filter(
        "tested", lambda span: span.p >= F.try_element_at(threshold_map, span.band)
    )
    spans = F.concat(
        F.transform("matched", lambda span: to_sortable_span(span, span.kind)),
        F.transform(random_spans, lambda span: to_sortable_span(span, F.lit(RANDOM))),
    )
    sorted_spans = F.transform(
        F.sort_array(spans), lambda span: span.dropFields("place")
    )
    return scanned.select("doc_id", sorted_spans.alias("spans"))
