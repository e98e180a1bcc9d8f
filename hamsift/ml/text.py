"""Stages that tokenise messages and convert tokens and text to TF-IDF vectors.

They use Spark ML's standard column types (string arrays and vectors), so a built-in tokenizer can
feed the vectorizer and ``HashingTF`` can follow the tokenizer. Only tokenisation runs in Python.
No ``transform`` shuffles, so a fitted pipeline also works on streaming DataFrames.
"""

from __future__ import annotations

import math
from dataclasses import asdict
from fractions import Fraction

import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import TypeConverters as Types
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.detectors import Detector, count_matches, standard_detectors
from hamsift.functions.text import Splitter
from hamsift.ml.stage import Stage, make_param, with_vector
from hamsift.operators.features import (
    DETECTOR_PREFIX,
    TERM_PREFIX,
    rank_detectors,
    smoothed_idf,
)
from hamsift.operators.tokens import get_word_rules_factory
from hamsift.session import settle_worker, ship_package
from hamsift.settings import DEFAULTS
from hamsift.sizing import broadcast_model, collect_bounded


class _SplitterParams(Stage, HasInputCol, HasOutputCol):
    currencies = make_param(
        "currencies", "signs that belong to amounts", Types.toString
    )
    separators = make_param(
        "separators", "a pattern for what separates pieces", Types.toString
    )
    defaults = {
        "inputCol": "message",
        "currencies": DEFAULTS.currencies,
        "separators": DEFAULTS.separators,
    }

    def _splitter(self) -> Splitter:
        return Splitter(self["currencies"], self["separators"])


class MessageTokenizer(_SplitterParams, Transformer):
    """Splits text into stemmed words, or applies a registered tokenizer. Null yields no tokens."""

    droppedWords = make_param(
        "droppedWords", "lower-case words to leave out", Types.toListString
    )
    stemming = make_param(
        "stemming", "whether words are reduced to their stems", Types.toBoolean
    )
    rule = make_param("rule", "a registered tokenizer to use instead", Types.toString)
    defaults = {
        **_SplitterParams.defaults,
        "outputCol": "tokens",
        "droppedWords": [],
        "stemming": True,
        "rule": "",
    }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        stop_words_bc = broadcast_model(
            dataset.sparkSession, frozenset(self["droppedWords"])
        )
        rules_factory = get_word_rules_factory(self._splitter(), self["rule"])
        stemming = self["stemming"]

        @F.arrow_udf("array<string>")
        def tokenize(texts: pa.Array) -> pa.Array:
            settle_worker()
            rules = rules_factory(stop_words_bc.value)
            return (rules.tokens(texts) if stemming else rules.words(texts)).lists()

        # Marked nondeterministic so that the optimizer never copies the call into a filter.
        return dataset.withColumn(
            self["outputCol"], tokenize.asNondeterministic()(self["inputCol"])
        )


class _TermVectorizerParams(Stage, HasInputCol, HasOutputCol):
    longestTerm = make_param("longestTerm", "the most tokens in a term", Types.toInt)
    defaults = {"inputCol": "tokens", "outputCol": "term_tfidf", "longestTerm": 2}

    def _terms(self) -> Column:
        tokens = F.coalesce(self["inputCol"], F.array())

        def build_ngrams(n: int) -> Column:
            start_tokens = F.slice(
                tokens, 1, F.greatest(F.size(tokens) - n + 1, F.lit(0))
            )
            return F.transform(
                start_tokens,
                lambda _, i: F.concat_ws(
                    " ", *(tokens[i + offset] for offset in range(n))
                ),
            )

        return F.concat(tokens, *map(build_ngrams, range(2, self["longestTerm"] + 1)))


class TermVectorizer(_TermVectorizerParams, Estimator):
    """Fits a vocabulary of terms within the document frequency bounds, with their smoothed IDF.

    Unlike with ``CountVectorizer`` and ``IDF``, the bounds are exact fractions, no term's IDF is 0,
    and terms are indexed in code point order, so indices are deterministic across runs.
    """

    minDocShare = make_param(
        "minDocShare", "the least share of rows with a term", Types.toFloat
    )
    maxDocShare = make_param(
        "maxDocShare", "the greatest share of rows with a term", Types.toFloat
    )
    defaults = {
        **_TermVectorizerParams.defaults,
        "minDocShare": 0.001,
        "maxDocShare": 0.5,
    }

    def _fit(self, dataset: DataFrame) -> TermVectorizerModel:
        min_share, max_share = (
            Fraction(str(self[name])) for name in ("minDocShare", "maxDocShare")
        )
        if not 0 <= min_share <= max_share <= 1 or self["longestTerm"] < 1:
            raise ValueError(
                "need 0 <= minDocShare <= maxDocShare <= 1 and longestTerm >= 1"
            )
        num_docs = dataset.count()
        vocabulary_df = (
            dataset.select(F.explode(F.array_distinct(self._terms())).alias("term"))
            .groupBy("term")
            .agg(F.count("term").alias("doc_freq"))
            .filter(
                F.col("doc_freq").between(
                    max(math.ceil(min_share * num_docs), 1), int(max_share * num_docs)
                )
            )
            .select("term", smoothed_idf(F.col("doc_freq"), F.lit(num_docs)))
        )
        # Use a single partition, since a limited collect would scan partitions a few at a time.
        idf = dict(sorted(collect_bounded(vocabulary_df.repartition(1), "terms")))
        return self._copyValues(
            TermVectorizerModel(vocabulary=[*idf], idf=[*idf.values()])
        )


class TermVectorizerModel(_TermVectorizerParams, Model):
    """Outputs a sparse vector of each vocabulary term's count times its IDF."""

    vocabulary = make_param(
        "vocabulary", "the terms, by their places", Types.toListString
    )
    idf = make_param("idf", "each term's smoothed idf", Types.toListFloat)

    @property
    def featureNames(self) -> list[str]:
        return [TERM_PREFIX + term for term in self["vocabulary"]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self["vocabulary"]:
            return with_vector(dataset, self["outputCol"], F.array(), 0)
        terms_col = f"{self.uid}_terms"
        counts_col = f"{self.uid}_counts"
        count_vectorizer = CountVectorizerModel.from_vocabulary(
            self["vocabulary"], terms_col, counts_col
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self["idf"]),
            inputCol=counts_col,
            outputCol=self["outputCol"],
        )
        counts_df = count_vectorizer.transform(
            dataset.withColumn(terms_col, self._terms())
        )
        return idf_scaler.transform(counts_df).drop(terms_col, counts_col)


def _serialize_detector(detector: Detector | dict) -> dict:
    return asdict(detector if isinstance(detector, Detector) else Detector(**detector))


def _serialize_detectors(detectors: list[Detector | dict]) -> list[dict]:
    return list(map(_serialize_detector, detectors))


class _DetectorVectorizerParams(_SplitterParams):
    defaults = {**_SplitterParams.defaults, "outputCol": "detector_tfidf"}

    def _matches(self, detectors: list[Detector]) -> Column:
        return count_matches(
            F.coalesce(self["inputCol"], F.lit("")), detectors, self._splitter()
        )


class DetectorVectorizer(_DetectorVectorizerParams, HasLabelCol, Estimator):
    """Selects the detector whose weighted counts best separate the labels 0 and 1."""

    detectors = make_param(
        "detectors", "the candidates; if none, the standard ones", _serialize_detectors
    )
    defaults = {
        **_DetectorVectorizerParams.defaults,
        "labelCol": "is_spam",
        "detectors": [],
    }

    def _fit(self, dataset: DataFrame) -> DetectorVectorizerModel:
        detectors = [Detector(**fields) for fields in self["detectors"]]
        detectors = detectors or list(standard_detectors(self["currencies"]))
        matches_df = dataset.select(
            F.col(self["labelCol"]).cast("int"), self._matches(detectors)
        )
        rankings = rank_detectors(
            matches_df.toDF("is_spam", "matches"), detectors
        ).collect()
        ((best_detector, idf),) = [
            (detector, row.idf)
            for detector, row in zip(detectors, rankings)
            if row.selected
        ]
        return self._copyValues(
            DetectorVectorizerModel(detector=best_detector, idf=idf)
        )


class DetectorVectorizerModel(_DetectorVectorizerParams, Model):
    """Outputs the selected detector's match count times its IDF as a single-element vector."""

    detector = make_param("detector", "the chosen detector", _serialize_detector)
    idf = make_param("idf", "its smoothed idf", Types.toFloat)

    @property
    def featureNames(self) -> list[str]:
        return [DETECTOR_PREFIX + self["detector"]["name"]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        count = self._matches([Detector(**self["detector"])])[0]
        return with_vector(dataset, self["outputCol"], F.array(count * self["idf"]), 1)
