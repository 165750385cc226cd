"""Predicting a line's product category from its item description.

A multinomial naive Bayes model over hashed description words is trained
with Spark ML on lines that carry a category; lines missing it get the
predicted category name and the code most often seen with that name.
Training is one distributed pass of per-category word counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 16


def _labelled(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("category_name").isNotNull() & F.col("im_desc").isNotNull())


def train(lines: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit description -> category_name on lines that have both."""
    indexer = StringIndexer(inputCol="category_name", outputCol="label", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="im_desc", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES),
        NaiveBayes(smoothing=smoothing, modelType="multinomial"),
    ])
    return pipeline.fit(_labelled(lines))


def predict(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` to lines with a description."""
    labels = model.stages[0].labelsArray[0]
    # Scoring needs the word, hashing and model stages only, not the label indexer.
    features_and_model = PipelineModel(model.stages[1:])
    scored = features_and_model.transform(lines.filter(F.col("im_desc").isNotNull()))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    scored = to_text.transform(scored)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def fill_missing_categories(lines: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Lines missing category_name, with a predicted name and its most frequent code.

    Lines that also lack a description have nothing to predict from: their name, code and confidence are null.
    """
    model = model or train(lines)
    missing = lines.filter(F.col("category_name").isNull())
    predicted = predict(model, missing.drop("category_name"))
    codes = (_labelled(lines).filter(F.col("category").isNotNull())
             .groupBy("category_name", "category").count()
             .groupBy("category_name").agg(F.max_by("category", F.struct("count", "category")).alias("code")))
    # Adaptive execution broadcasts the codes when they measure small.
    filled = predicted.join(codes, predicted["predicted_category"] == codes["category_name"], "left").select(
        "line_id", "im_desc", F.col("predicted_category").alias("category_name"),
        F.col("code").alias("category"), "confidence")
    unknown = missing.filter(F.col("im_desc").isNull()).select(
        "line_id", "im_desc", "category_name", F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("double").alias("confidence"))
    return filled.unionByName(unknown)
