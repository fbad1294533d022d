"""Naive Bayes text classifier with feature hashing.

Training is a single aggregation, and the model has a fixed size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_HASH_FEATURES = 1 << 15


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    # Uppercasing first also case-folds letters such as the German sharp s.
    words = F.regexp_extract_all(
        F.lower(F.upper(text_col)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return df.withColumn("words", F.array_distinct(words))


def train(training_df: DataFrame, text_col: str, label_col: str) -> PipelineModel:
    """Fit a model that predicts ``label_col`` from ``text_col``, counting a word once per text."""
    stages = [
        StringIndexer(
            inputCol=label_col, outputCol="label_no", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        # Most hash buckets are empty, so add-one smoothing would swamp the counts of rare labels.
        NaiveBayes(
            labelCol="label_no", smoothing=0.01, probabilityCol="", rawPredictionCol=""
        ),
    ]
    return Pipeline(stages=stages).fit(_with_words(training_df, text_col))


def predict(
    model: PipelineModel, df: DataFrame, text_col: str, output_col: str
) -> DataFrame:
    """Add the predicted label as ``output_col``. This does not require a shuffle."""
    indexer, hasher, classifier = model.stages
    scored_df = classifier.transform(hasher.transform(_with_words(df, text_col)))
    label = F.lit(list(indexer.labels))[F.col("prediction").cast("int")]
    return scored_df.select(*df.columns, label.alias(output_col))
