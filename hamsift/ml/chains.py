"""Build pipelines of text features and any classifier, and inspect fitted pipelines."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer, feature
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaPredictor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.ml.text import DetectorVectorizer, MessageTokenizer, TermVectorizer
from hamsift.ml.weights import ClassBalancer
from hamsift.settings import DEFAULTS, Settings
from hamsift.storage import Output, cached

# Built-in stages that preserve their input's features and feature order.
_RESCALING_STAGES = (
    feature.Binarizer,
    feature.ElementwiseProduct,
    feature.IDFModel,
    feature.MaxAbsScalerModel,
    feature.MinMaxScalerModel,
    feature.Normalizer,
    feature.RobustScalerModel,
    feature.StandardScalerModel,
)


def text_features(
    stop_words: Sequence[str] = (), settings: Settings = DEFAULTS
) -> list[Estimator | Transformer]:
    """Return the stages that turn ``message`` into raw ``tfidf`` and L2-normalised ``features``."""
    splitter_params = {
        "currencies": settings.currencies,
        "separators": settings.separators,
    }
    return [
        MessageTokenizer(droppedWords=list(stop_words), **splitter_params),
        TermVectorizer(),
        DetectorVectorizer(**splitter_params),
        feature.VectorAssembler(
            inputCols=["term_tfidf", "detector_tfidf"], outputCol="tfidf"
        ),
        feature.Normalizer(inputCol="tfidf", outputCol="features"),
    ]


def _select_classifier_inputs(classifier: JavaPredictor, df: DataFrame) -> DataFrame:
    param_values = {
        str(value).lower() for value in classifier.extractParamMap().values()
    }
    return df.drop(
        *(col for col in df.columns if not any(col.lower() in v for v in param_values))
    )


class CachingPipeline(Pipeline):
    """A pipeline that caches its training data so tokens and features are computed only once.

    A plain ``Pipeline`` recomputes all upstream stages on every scan made while fitting a stage.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        stages, fitted_stages = self.getStages(), []
        with ExitStack() as cache_stack:
            for i, stage in enumerate(stages):
                remaining_estimators = [
                    s for s in stages[i + 1 :] if isinstance(s, Estimator)
                ]
                if isinstance(stage, JavaPredictor) and not remaining_estimators:
                    cache_stack.enter_context(
                        cached(dataset := _select_classifier_inputs(stage, dataset))
                    )
                fitted_stages += Pipeline(stages=[stage]).fit(dataset).stages
                if remaining_estimators:
                    dataset = fitted_stages[-1].transform(dataset)
                if (
                    isinstance(stage, MessageTokenizer)
                    and len(remaining_estimators) > 1
                ):
                    cache_stack.enter_context(cached(dataset))
        return PipelineModel(fitted_stages)


def build_pipeline(
    feature_stages: Sequence[Estimator | Transformer], classifier: Estimator
) -> Pipeline:
    """Combine the feature stages with a copy of the classifier, filling in unset column params.

    It predicts ``is_spam`` from the last stage's output, with balanced class weights if supported.
    """
    features_col = feature_stages[-1].getOutputCol()
    defaults = {
        "featuresCol": features_col,
        "labelCol": "is_spam",
        "weightCol": "weight",
    }
    unset_params = [
        name
        for name in defaults
        if classifier.hasParam(name) and not classifier.isSet(name)
    ]
    estimator = classifier.copy(
        {classifier.getParam(name): defaults[name] for name in unset_params}
    )
    return CachingPipeline(
        stages=[
            *feature_stages,
            *([ClassBalancer()] * ("weightCol" in unset_params)),
            estimator,
        ]
    )


def save_pipeline(model: PipelineModel, output: Output) -> None:
    """Save as a new version of the output. On failure, the previous version stays current."""
    with output.new_version() as version:
        model.save((version / "chain").path)


def load_pipeline(output: Output) -> PipelineModel:
    return PipelineModel.load((output.current / "chain").path)


def _flatten_stages(transformer: Transformer) -> Iterator[Transformer]:
    if isinstance(transformer, PipelineModel):
        for stage in transformer.stages:
            yield from _flatten_stages(stage)
    else:
        yield transformer


def get_feature_stages(model: PipelineModel) -> PipelineModel:
    """Return all fitted stages before the classifier."""
    return PipelineModel(list(_flatten_stages(model))[:-1])


def get_classifier(model: PipelineModel) -> Transformer:
    return list(_flatten_stages(model))[-1]


def spam_probability(model: PipelineModel) -> Column:
    """Return the predicted spam probability, or null if the classifier outputs no probabilities."""
    classifier = get_classifier(model)
    if not classifier.hasParam("probabilityCol"):
        return F.expr("double(NULL)")
    return vector_to_array(F.col(classifier.getProbabilityCol()))[1]


def _output_feature_names(
    stage: Transformer, names_by_column: dict[str, list[str] | None]
) -> list[str] | None:
    if hasattr(stage, "featureNames"):
        return stage.featureNames
    if isinstance(stage, feature.CountVectorizerModel):
        return stage.vocabulary
    if isinstance(stage, feature.VectorAssembler):
        name_groups = [
            names_by_column.get(column, [column]) for column in stage.getInputCols()
        ]
        return (
            None
            if None in name_groups
            else [name for group in name_groups for name in group]
        )
    if hasattr(stage, "selectedFeatures"):
        names = names_by_column.get(stage.getFeaturesCol())
        return names and [names[i] for i in sorted(stage.selectedFeatures)]
    if isinstance(stage, feature.VectorSlicer) and not stage.getNames():
        names = names_by_column.get(stage.getInputCol())
        return names and [names[i] for i in stage.getIndices()]
    if isinstance(stage, _RESCALING_STAGES) and stage.isDefined("inputCol"):
        return names_by_column.get(stage.getInputCol())
    return None


def feature_names(model: PipelineModel, column: str | None = None) -> list[str]:
    """Return the feature names of a vector column, by default the classifier's input.

    Names are propagated through built-in stages that assemble, rescale or select features.
    """
    names_by_column: dict[str, list[str] | None] = {}
    for stage in _flatten_stages(model):
        if stage.hasParam("outputCol"):
            names_by_column[stage.getOutputCol()] = _output_feature_names(
                stage, names_by_column
            )
    column = column or get_classifier(model).getFeaturesCol()
    if names_by_column.get(column) is None:
        raise ValueError(f"the features in {column!r} have no names")
    return names_by_column[column]
