"""Intent labels for every session, learned from the labels that the language model gave.

The language model labels a few sessions per run.  A random forest learns its
labels from the session facts and labels all the others in one pass.  Only facts
go in, never ids or a session's own label, so equal facts get equal labels.
Spark trains the trees on per-partition histograms, so the labelled sessions
are never gathered in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.intents import INTENT_LABELS, rubric_intent

LABELS = sorted(INTENT_LABELS)
TREES, DEPTH = 20, 6


def known_labels(latest: DataFrame) -> DataFrame:
    """The sessions whose latest label is one of the four intents."""
    return latest.where(F.col("intent").isin(*LABELS))


def _features() -> dict[str, Column]:
    same = F.col("viewed_product") == F.col("purchased_product")
    return {
        "viewed": F.col("viewed"), "added_to_cart": F.col("added_to_cart"), "purchased": F.col("purchased"),
        "events": F.col("total_events"), "revenue": F.col("session_revenue"),
        "seconds": F.coalesce("session_duration_seconds", F.lit(-1)), "same_product": F.coalesce(same, F.lit(False)),
        "named": F.col("viewed_product").isNotNull(),
    }


def _with_features(facts: DataFrame) -> DataFrame:
    return facts.select("*", *(value.cast("double").alias(f"_{name}") for name, value in _features().items()))


def learn_intents(facts: DataFrame, labels: DataFrame) -> PipelineModel | None:
    """A model of the labels (``session_id, intent``) of these session facts; None without any."""
    code = F.array_position(F.lit(LABELS), F.col("intent")) - 1
    # naming all four labels fixes their codes, also where one doesn't occur
    code = code.cast("double").alias("_label", metadata={"ml_attr": {"type": "nominal", "name": "_label", "vals": LABELS}})
    known = _with_features(facts.join(labels.select("session_id", "intent"), "session_id")).select("*", code)
    if known.isEmpty():
        return None
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", predictionCol="_code", seed=1,
                                    numTrees=TREES, maxDepth=DEPTH)
    vector = VectorAssembler(inputCols=[f"_{name}" for name in _features()], outputCol="_features")
    return Pipeline(stages=[vector, forest]).fit(known)


def predict_intents(facts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``session_id, user_id, predicted_intent`` for every fact row; without a model by the fixed rubric."""
    if model is None:
        return rubric_intent(facts).withColumnRenamed("rubric_intent", "predicted_intent")
    return model.transform(_with_features(facts)).select(
        "session_id", "user_id", F.element_at(F.lit(LABELS), F.col("_code").cast("int") + 1).alias("predicted_intent"))
