"""A naive Bayes classifier for short texts."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_column
from reshapekit.operators.sketches import with_merge_group

# Words are hashed into this many features, so the model's size does not grow with the corpus.
# The model has one weight per label and feature, and every task gets a copy.
DEFAULT_NUM_FEATURES = 2**16

_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class TextClassifier:
    """A trained text classifier. If trained on no rows, it has no labels and predicts NULL."""

    labels: list[str]
    model: NaiveBayesModel | None
    features: int

    @classmethod
    def train(
        cls,
        df: DataFrame,
        text_col: str,
        label_col: str,
        num_features: int = DEFAULT_NUM_FEATURES,
    ) -> "TextClassifier":
        """Train on the full text of every row with a non-NULL label."""
        training_df = df.select(
            as_column(text_col).alias("text"), as_column(label_col).alias("name")
        )
        training_df = training_df.dropna(subset="name")
        labels = sorted(
            row.name for row in training_df.select("name").distinct().collect()
        )
        if not labels:
            return cls(labels, None, num_features)
        indexed_df = training_df.withColumn(
            "label", F.array_position(F.lit(labels), F.col("name")) - 1
        )
        # NaiveBayes sums each label's vectors in one task, so pre-aggregate into weighted means.
        mean_features_df = (
            with_merge_group(_with_features(indexed_df, "text", num_features))
            .groupBy("label", "merge_group")
            .agg(
                Summarizer.mean(F.col("_features")).alias("_features"),
                F.count("*").alias("rows"),
            )
        )
        estimator = NaiveBayes(
            weightCol="rows",
            featuresCol="_features",
            predictionCol="_prediction",
            probabilityCol="",
            rawPredictionCol="",
            smoothing=0.1,
        )
        return cls(labels, estimator.fit(mean_features_df), num_features)

    def predict(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        """Add the predicted label for each row's text. Needs no shuffle."""
        if self.model is None:
            return df.withColumn(into, F.lit(None).cast("string"))
        scored_df = self.model.transform(_with_features(df, text_col, self.features))
        label = F.get(F.lit(self.labels), F.col("_prediction").cast("int"))
        return scored_df.withColumn(into, label).drop("_features", "_prediction")


class AccuracyScore(NamedTuple):
    """The number of rows evaluated and the fraction predicted correctly (None for no rows)."""

    rows: int
    accuracy: float | None


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> AccuracyScore:
    """Compute prediction accuracy against the true labels."""
    is_correct = as_column(label_col).eqNullSafe(as_column(prediction_col)).cast("int")
    return AccuracyScore(*df.agg(F.count("*"), F.avg(is_correct)).first())


def _with_features(df: DataFrame, text_col: str, num_features: int) -> DataFrame:
    """Add binary hashed word features. Counts would let one long text outweigh many short ones."""
    lowercase_text = F.lower(F.coalesce(as_column(text_col), F.lit("")))
    tokenized_df = df.withColumn(
        "_words", F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="_words", outputCol="_features"
    )
    return hashing_tf.transform(tokenized_df).drop("_words")
