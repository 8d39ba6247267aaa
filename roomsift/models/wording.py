"""Binary text classification for posts."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature hashing fixes the number of weights per class, regardless of the size of the data.
NUM_FEATURES = 1 << 16

# Matches Latin words, and overlapping character trigrams for scripts written without spaces.
_TERM_PATTERN = r"(?=([a-z]{2,}|[\p{L}\p{M}]{3}))(?:[a-z]++|.)"


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes classifier over the hashed terms of a post."""

    classifier: NaiveBayesModel

    @classmethod
    def fit(cls, examples: DataFrame, label: Column) -> Self | None:
        """Fit a non-null binary label from ``content`` in one pass; return ``None`` if either class is missing."""
        labelled = examples.select("content", label.cast("double").alias("label"))
        if labelled.select("label").distinct().count() < 2:
            return None
        return cls(
            NaiveBayes(predictionCol="", rawPredictionCol="").fit(
                _with_features(labelled)
            )
        )

    def score(self, posts: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        scored = self.classifier.transform(_with_features(posts))
        return scored.select(
            *posts.columns, vector_to_array("probability")[1].alias(output_col)
        )


def _with_features(posts: DataFrame) -> DataFrame:
    terms = F.regexp_extract_all(
        F.expr("lower(nvl(content, ''))"), F.lit(_TERM_PATTERN), 1
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(posts.withColumn("terms", terms))
