"""Tests that jobs with approximate results stay within their error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fieldlake.operators import text_classifier
from fieldlake.plans.category_suggestions import observation_category_suggest
from fieldlake.plans.metrics import column_profile_approx
from fieldlake.sources.landing import Landing
from tests.models.common import get_nested, deduplicate_rows
from tests.models.field_mapping import presets
from tests.support import (
    assert_same_rows,
    write_landing_tables,
    versions,
    read_latest_rows,
)


def get_active_observations(tables):
    latest_by_key = {
        (row["dataset_id"], row["doc_id"]): row
        for row in deduplicate_rows(tables["field_observations"])
    }
    return [row for row in latest_by_key.values() if not row["deleted"]]


def test_column_profile(outcome_of, tables):
    row_counts = Counter()
    values_by_column = defaultdict(list)
    for row in tables["warehouse_rows"]:
        row_counts[row["table_name"]] += 1
        for name, value in row["cells"]:
            values_by_column[row["table_name"], name] += [value] if value else []
    rows = outcome_of("column_profile_approx").rows
    assert sorted(row[:2] for row in rows) == sorted(values_by_column)
    for row in rows:
        values = values_by_column[row[:2]]
        assert row[2:5] == (
            row_counts[row.table_name],
            len(values),
            max(map(len, values), default=0),
        )
        assert row.approx_distinct == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def test_approx_distinct_is_within_tolerance_at_high_cardinality(spark):
    cells = F.create_map(F.lit("value"), (F.col("id") % 200_000).cast("string"))
    df = spark.range(300_000).selectExpr(
        "'big' AS table_name", "string(id) AS row_id", "id"
    )
    landing = Landing(spark, warehouse_rows=df.withColumn("cells", cells).drop("id"))
    assert column_profile_approx(
        spark, landing
    ).first().approx_distinct == pytest.approx(200_000, rel=0.05)


def test_gps_accuracy_quantiles(outcome_of, tables):
    accuracies_by_dataset = defaultdict(list)
    for row in get_active_observations(tables):
        accuracy = get_nested(row, "gps", "fix", "coords", "accuracy")
        if (
            accuracy is not None
            and 0 <= accuracy < math.inf
            and not get_nested(row, "gps", "fix", "mocked")
        ):
            bisect.insort(accuracies_by_dataset[row["dataset_id"]], accuracy)
    rows = outcome_of("gps_accuracy_quantiles").rows
    assert sorted(row[:3] for row in rows) == sorted(
        (key, len(values), values[-1]) for key, values in accuracies_by_dataset.items()
    )
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [
                rank
                for rank, value in enumerate(accuracies_by_dataset[row.dataset_id], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * row.fixes) for rank in ranks)
                <= 0.005 * row.fixes + 1
            )


def test_category_suggestions_cover_all_observations_with_notes(outcome_of, tables):
    presets_by_dataset = {row["dataset_id"]: presets(row) for row in tables["datasets"]}
    expected = {
        (row["dataset_id"], row["doc_id"]): get_nested(
            presets_by_dataset[row["dataset_id"]], row["preset_doc_id"], "name"
        )
        for row in get_active_observations(tables)
        if (dict(row["tags"] or []).get("notes") or "").strip()
    }
    rows = outcome_of("observation_category_suggest").rows
    assert {row[:2]: row.category for row in rows} == expected
    assert {row.suggested for row in rows} <= {
        row.category for row in rows if row.split == "train"
    }


def test_category_suggestions_beat_majority_class_baseline_on_test_split(
    outcome_of, spark
):
    outcome = outcome_of("observation_category_suggest")
    held_out = [row for row in outcome.rows if row.split == "test"]
    accuracy = sum(row.suggested == row.category for row in held_out) / len(held_out)
    assert (
        accuracy
        >= max(Counter(row.category for row in held_out).values()) / len(held_out) + 0.3
    )
    assert read_latest_rows(outcome.folder("reports", "accuracy"))[0][
        "accuracy"
    ] == pytest.approx(accuracy)

    model = PipelineModel.load(str(versions(outcome.folder("state", "model"))[-1]))
    notes_df = spark.createDataFrame(
        [("felled stump",), ("FELLED Stump",)], "notes string"
    )
    assert (
        text_classifier.predict(model, notes_df, "notes", "guess")
        .select("guess")
        .distinct()
        .count()
        == 1
    )


def test_rerun_without_retraining_reuses_saved_model(outcome_of, spark, landing):
    first_outcome = outcome_of("observation_category_suggest")
    rerun_df = observation_category_suggest(
        spark, landing, first_outcome.run.destination, retrain=False
    )
    assert_same_rows(rerun_df.collect(), first_outcome.rows)
    assert len(versions(first_outcome.folder("state", "model"))) == 1


def test_single_known_category_is_suggested_for_all_observations(spark, tmp_path):
    project = {
        "dataset_id": 1,
        "definition_json": '{"presets": [{"docId": "p", "name": "Spring"}]}',
    }
    observations = [
        {
            "seq": 1,
            "dataset_id": 1,
            "doc_id": "a",
            "tags": {"notes": "water"},
            "preset_doc_id": "p",
        },
        {"seq": 2, "dataset_id": 1, "doc_id": "b", "tags": {"notes": "?!"}},
    ]
    source = write_landing_tables(
        tmp_path, datasets=[project], field_observations=observations
    )
    assert [
        row.suggested for row in observation_category_suggest(spark, source).collect()
    ] == ["Spring"] * 2
