"""Convert message text to stemmed tokens and feature counts, without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.detectors import (
    Detector,
    count_matches,
    python_tests,
    standard_detectors,
)
from hamsift.functions.rules import TOKENIZER, find_rule
from hamsift.functions.stemming import stem
from hamsift.functions.text import Splitter
from hamsift.functions.token_batch import TokenBatch
from hamsift.operators.features import DETECTOR_PREFIX, INTERCEPT, TERM_PREFIX
from hamsift.session import settle_worker, ship_package
from hamsift.sizing import collect_if_small, small_table
from hamsift.sources.word_lists import NAMES, STOPWORDS, select_words
from hamsift.storage import Location, materialize

# A word consists of letters or numeric symbols such as ² and ½, with at most one digit anywhere.
_WORD = re.compile(r"(?![0-9]\Z)[^\W\d_]*+[0-9]?[^\W\d_]*+")
TERM_COUNTS_TYPE = "array<struct<name: string, occurrences: bigint>>"


@dataclass(frozen=True)
class WordRules:
    """Executor-side rules for splitting text, then filtering and stemming the tokens."""

    pieces: Callable[[str], list[str]]
    dropped: Container[str]
    ends_at_spaces: bool = field(default=False, kw_only=True)

    def lowered_pieces(self, text: str) -> list[str]:
        return self.pieces(text.lower())

    def word(self, raw_token: str) -> str | None:
        return (
            raw_token
            if raw_token not in self.dropped and _WORD.fullmatch(raw_token)
            else None
        )

    def token(self, raw_token: str) -> str | None:
        return self.word(raw_token) and stem(raw_token)

    def words(self, texts: pa.Array) -> TokenBatch:
        return self._batch(texts, self.word)

    def tokens(self, texts: pa.Array) -> TokenBatch:
        return self._batch(texts, self.token)

    def _batch(
        self, texts: pa.Array, normalize: Callable[[str], str | None]
    ) -> TokenBatch:
        make_batch = TokenBatch.of_runs if self.ends_at_spaces else TokenBatch.of
        return make_batch(texts, self.lowered_pieces, normalize)


@dataclass(frozen=True)
class _CustomWordRules(WordRules):
    """Rules where a custom ``tokenize`` replaces lowercasing, splitting, matching and stemming."""

    tokenize: Callable[[str], Iterable[str]]

    def lowered_pieces(self, text: str) -> list[str]:
        return list(self.tokenize(text))

    def word(self, raw_token: str) -> str | None:
        if not raw_token or raw_token in self.dropped:
            return None
        # Escape spaces so the token is not mistaken for a bigram.
        return raw_token.replace(" ", "\N{OPEN BOX}")

    token = word


def get_word_rules_factory(
    splitter: Splitter, rule: str = ""
) -> Callable[[Container[str]], WordRules]:
    """Return a factory that builds default or registered ``WordRules`` from the words to drop."""
    if not rule:
        return partial(
            WordRules, splitter.in_python(), ends_at_spaces=splitter.ends_at_spaces
        )
    return partial(
        _CustomWordRules, splitter.in_python(), tokenize=find_rule(rule, TOKENIZER).code
    )


def _count_features(
    detectors: Sequence[str], tokens: TokenBatch, matches: pa.Array
) -> pa.Array:
    counts = matches.flatten().to_numpy().reshape(tokens.size, len(detectors))
    return tokens.term_counts(
        TERM_PREFIX, {**dict(zip(detectors, counts.T)), INTERCEPT: 1}
    )


class Tokenizer:
    """A model's text preprocessing: which words to drop and which patterns to count.

    ``rule`` names a registered tokenizer to use instead of the default. Construction and loading
    fail if that rule or any detector's rule is not registered.
    """

    def __init__(
        self,
        dropped_words: DataFrame,
        splitter: Splitter = Splitter(),
        detectors: Sequence[Detector] | None = None,
        rule: str = "",
    ) -> None:
        self.spark = dropped_words.sparkSession
        self.dropped_words = dropped_words
        self.splitter, self.rule = splitter, rule
        self.detectors = tuple(detectors or standard_detectors(splitter.currencies))
        if len({detector.name for detector in self.detectors}) < len(self.detectors):
            raise ValueError("detector names must differ")
        self.python_tests = python_tests(self.detectors)
        self._word_rules = get_word_rules_factory(splitter, rule)
        ship_package(self.spark)

    @classmethod
    def from_word_lists(cls, word_lists_df: DataFrame, **kwargs) -> Tokenizer:
        """Create a tokenizer that drops names and the stopwords of every language."""
        return cls(select_words(word_lists_df, NAMES, STOPWORDS), **kwargs)

    @classmethod
    def from_rule(
        cls,
        spark: SparkSession,
        rule: str,
        splitter: Splitter = Splitter(),
        detectors: Sequence[Detector] | None = None,
    ) -> Tokenizer:
        """Create a tokenizer that keeps every token produced by a registered rule.

        ``splitter`` is used only by the detectors.
        """
        return cls(small_table(spark, [], "word string"), splitter, detectors, rule)

    def save(self, folder: Location) -> None:
        (folder / "dropped_words").write_table(self.dropped_words)
        detectors = [asdict(detector) for detector in self.detectors]
        config = {
            "splitter": asdict(self.splitter),
            "detectors": detectors,
            "rule": self.rule,
        }
        (folder / "rules.json").write_json(config)

    @classmethod
    def load(cls, folder: Location) -> Tokenizer:
        config = (folder / "rules.json").read_json()
        detectors = [Detector(**fields) for fields in config["detectors"]]
        dropped_words = (folder / "dropped_words").read_table()
        return cls(
            dropped_words,
            Splitter(**config["splitter"]),
            detectors,
            config.get("rule", ""),
        )

    @cached_property
    def _dropped_set(self) -> Broadcast | None:
        rows = collect_if_small(self.dropped_words)
        sc = self.spark.sparkContext
        return (
            None if rows is None else sc.broadcast(frozenset(row.word for row in rows))
        )

    def _with_listed_words(self, df: DataFrame) -> DataFrame:
        if self.rule:
            raise ValueError(
                "too many dropped words to send along with a tokenizer rule"
            )
        keyed_df = materialize(
            df.withColumn("row_key", F.monotonically_increasing_id())
        )
        distinct_words = F.array_distinct(self.splitter.pieces(F.lower("message")))
        dropped_per_row_df = (
            keyed_df.select("row_key", F.explode(distinct_words).alias("word"))
            .join(self.dropped_words, "word", "left_semi")
            .groupBy("row_key")
            .agg(F.collect_list("word").alias("listed"))
        )
        return keyed_df.join(dropped_per_row_df, "row_key", "left").drop("row_key")

    def with_computed(
        self,
        df: DataFrame,
        output_col: str,
        return_type: str,
        compute: Callable[..., pa.Array],
        *extra_cols: Column,
    ) -> DataFrame:
        """Add a column by applying ``compute`` to each Arrow batch.

        ``compute`` receives the ``WordRules``, then ``message`` and ``extra_cols``. The dropped
        words are broadcast if small enough; otherwise each row is joined with those it contains.
        """
        broadcast_words = self._dropped_set
        make_rules = self._word_rules

        @F.arrow_udf(return_type)
        def compute_batch(*arrays: pa.Array) -> pa.Array:
            settle_worker()
            dropped = (
                broadcast_words.value
                if broadcast_words
                else set(arrays[-1].flatten().to_pylist())
            )
            return compute(
                make_rules(dropped), *(arrays if broadcast_words else arrays[:-1])
            )

        # Marked nondeterministic so that the optimizer never duplicates the call in a filter.
        compute_udf = compute_batch.asNondeterministic()
        if broadcast_words:
            return df.withColumn(output_col, compute_udf("message", *extra_cols))
        joined_df = self._with_listed_words(df)
        return joined_df.withColumn(
            output_col, compute_udf("message", *extra_cols, "listed")
        ).drop("listed")

    def with_words(self, df: DataFrame) -> DataFrame:
        """Add ``words``: the lowercased words in order, without names and stopwords."""
        return self.with_computed(
            df,
            "words",
            "array<string>",
            lambda rules, texts: rules.words(texts).lists(),
        )

    def with_tokens(self, df: DataFrame) -> DataFrame:
        """Add ``words``, and their stems as ``tokens``."""

        def tokenize_and_stem(rules: WordRules, texts: pa.Array) -> pa.Array:
            words = rules.words(texts)
            stems = words.lists(pa.array(map(stem, words.names), pa.string()))
            return pa.StructArray.from_arrays(
                [words.lists(), stems], ["words", "tokens"]
            )

        schema = "words array<string>, tokens array<string>"
        return self.with_computed(df, "both", schema, tokenize_and_stem).select(
            *df.columns, "both.*"
        )

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add ``terms``: the ``name`` and ``occurrences`` of each unigram and bigram."""
        return self.with_computed(
            df,
            "terms",
            TERM_COUNTS_TYPE,
            lambda rules, texts: rules.tokens(texts).term_counts(),
        )

    def analyze(
        self,
        df: DataFrame,
        postprocess: Callable[[pa.Array], pa.Array] | None = None,
        return_type: str = TERM_COUNTS_TYPE,
    ) -> DataFrame:
        """Replace ``message`` with detector ``matches`` and the feature counts in ``features``.

        The features are the terms, the matching detectors and the intercept, whose count is always
        1. If given, ``postprocess`` converts them to ``return_type`` within the same UDF call.
        """
        count_features = self.feature_counter()

        def extract_features(
            rules: WordRules, texts: pa.Array, matches: pa.Array
        ) -> pa.Array:
            counts = count_features(rules.tokens(texts), matches)
            return postprocess(counts) if postprocess else counts

        matches_df = self._with_matches(df)
        features_df = self.with_computed(
            matches_df, "features", return_type, extract_features, F.col("matches")
        )
        return features_df.drop("message")

    def condense(self, df: DataFrame) -> DataFrame:
        """Replace ``message`` with detector ``matches`` and its tokens joined into one ``line``.

        All features can be derived from these two columns, which are far cheaper to store and read.
        """
        return self.with_computed(
            self._with_matches(df),
            "line",
            "string",
            lambda rules, texts: rules.tokens(texts).lines(),
        ).drop("message")

    def feature_counter(self) -> Callable[[TokenBatch, pa.Array], pa.Array]:
        """Return an executor-side function that counts features in a batch's tokens and matches."""
        return partial(
            _count_features,
            [DETECTOR_PREFIX + detector.name for detector in self.detectors],
        )

    def _with_matches(self, df: DataFrame) -> DataFrame:
        text = F.coalesce("message", F.lit(""))
        return df.withColumn(
            "matches", count_matches(text, self.detectors, self.splitter)
        )
