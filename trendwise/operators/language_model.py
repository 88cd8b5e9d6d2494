"""A learned language identifier: word and character n-gram counts, multinomial naive Bayes.

Trained with Spark ML, so featurisation and the per-class count sums are
distributed like any aggregate; the fitted model is a small table of
per-language feature weights that can be saved and applied to posts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = "[\\p{L}\\p{M}\\p{N}_]+"


def language_pipeline(features: int = 1 << 18, smoothing: float = 0.5) -> Pipeline:
    """Lower-cased words and word bigrams, hashed, fed to multinomial naive Bayes."""
    words = RegexTokenizer(inputCol="text", outputCol="_words", pattern=WORD_PATTERN,
                           gaps=False, toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    tf_words = HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=features)
    tf_pairs = HashingTF(inputCol="_pairs", outputCol="_tf_pairs", numFeatures=features)
    assemble = VectorAssembler(inputCols=["_tf_words", "_tf_pairs"], outputCol="_features")
    label = StringIndexer(inputCol="lang", outputCol="_label", handleInvalid="skip")
    bayes = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                       modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[words, pairs, tf_words, tf_pairs, assemble, label, bayes])


def train_language_model(documents: DataFrame) -> PipelineModel:
    """Fit on rows with a known language (``text``, ``lang``)."""
    train = documents.where(F.col("lang").isNotNull()).select(
        F.coalesce("text", F.lit("")).alias("text"), "lang")
    return language_pipeline().fit(train)


def predict_language(model: PipelineModel, df: DataFrame, out_col: str = "predicted") -> DataFrame:
    """Add ``out_col``: one of the languages seen in training."""
    labels = model.stages[-2].labels
    # Without the label indexer, rows in a language unseen in training are predicted too.
    features = PipelineModel([*model.stages[:-2], model.stages[-1]])
    scored = features.transform(df.withColumn("text", F.coalesce("text", F.lit(""))))
    to_lang = IndexToString(inputCol="_pred", outputCol=out_col, labels=labels)
    out = to_lang.transform(scored)
    return out.drop("_words", "_pairs", "_tf_words", "_tf_pairs", "_features", "_label",
                    "rawPrediction", "probability", "_pred")


def held_out_accuracy(predicted: DataFrame, truth: str = "lang", guess: str = "predicted") -> DataFrame:
    """Per language: test documents, correct predictions and accuracy."""
    per = predicted.groupBy(truth).agg(
        F.count(F.lit(1)).cast("long").alias("test_docs"),
        F.count_if(F.col(guess) == F.col(truth)).cast("long").alias("correct"))
    return per.withColumn("accuracy", F.col("correct") / F.col("test_docs")).withColumnRenamed(truth, "lang")
