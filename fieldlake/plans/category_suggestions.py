"""Suggest observation categories by running a text classifier on their notes."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.expressions import alias_columns
from fieldlake.functions.text import is_blank
from fieldlake.operators import text_classifier
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.mapping_projects import (
    DOCUMENT_KEY,
    PRESET_KEY,
    get_latest_documents,
    read_presets,
)
from fieldlake.storage import stage

# Ids are hexadecimal, so this deterministically holds out about 3/16 of the labelled rows as the
# test set.
_TEST_SPLIT_PATTERN = "^[012]"


def _observations_with_notes(landing: Landing) -> DataFrame:
    notes = F.col("tags")["notes"].alias("notes")
    split = (
        F.when(F.col("category").isNull(), "unlabelled")
        .when(F.col("doc_id").rlike(_TEST_SPLIT_PATTERN), "test")
        .otherwise("train")
    )
    return (
        get_latest_documents(
            landing.table("field_observations"), "deleted", "preset_doc_id", notes
        )
        .filter("deleted IS NOT TRUE")
        .filter(~is_blank("notes"))
        .join(read_presets(landing.table("datasets")), PRESET_KEY, "left")
        .select(*DOCUMENT_KEY, split.alias("split"), "category", "notes")
    )


def _suggest_categories(
    run: Run, model: PipelineModel, observations: DataFrame
) -> DataFrame:
    predictions = text_classifier.predict(model, observations, "notes", "suggested")
    suggestions = stage(predictions.drop("notes"))
    is_correct = (F.col("suggested") == F.col("category")).cast("double")
    metrics = alias_columns(test_rows=F.count("*"), accuracy=F.avg(is_correct))
    run.report(suggestions.filter("split = 'test'").agg(*metrics), "accuracy")
    return suggestions


def observation_category_suggest(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Suggest a category for each non-deleted observation with notes, including unlabelled ones.

    The model is saved, and its accuracy on the test set is reported. If ``retrain`` is false, the
    latest saved model is reused when one exists.
    """
    run = Run(spark, "observation_category_suggest", source, destination)
    observations = stage(_observations_with_notes(run.landing))
    model_versions = run.versions("state", "model")
    if not retrain and (model_path := model_versions.latest()):
        return _suggest_categories(run, PipelineModel.load(model_path), observations)
    training_set = observations.filter("split = 'train'")
    if training_set.isEmpty():
        return observations.drop("notes").withColumn(
            "suggested", F.lit(None).cast("string")
        )
    model = text_classifier.train(training_set, "notes", "category")

    def save_model() -> None:
        with model_versions.new() as folder:
            model.save(folder)

    return run.together(
        lambda: _suggest_categories(run, model, observations), save_model
    )[0]
