"""Small synthetic test cases with hand-computed expected results."""

from datetime import UTC, date, datetime

import pytest

from fieldlake.plans import metrics
from fieldlake.plans.acoustic import acoustic_bundle_load
from fieldlake.plans.alert_history import alert_history_statistics
from fieldlake.plans.alert_sync import alert_bucket_sync
from fieldlake.plans.analysis import track_effort
from fieldlake.plans.exports import table_geojson_export
from fieldlake.plans.field_attachments import orphan_attachments
from fieldlake.plans.naming import normalize_identifiers
from tests.support import write_landing_tables, read_latest_rows


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


def test_orphan_attachments_are_classified_as_superseded_or_unreferenced(
    spark, tmp_path
):
    def make_observation(seq, doc_id, stem, deleted=False):
        attachments = [{"url": f"http://host/{stem}.any"}]
        return {
            "seq": seq,
            "dataset_id": 1,
            "doc_id": doc_id,
            "deleted": deleted,
            "attachments": attachments,
        }

    file_names = ["old.jpg", "new.jpg", "New.jpg", "gone", "deeper/x.jpg"]
    source = write_landing_tables(
        tmp_path,
        datasets=[
            {
                "dataset_id": 1,
                "source_kind": "mapping",
                "table_name": "p",
                "blocked": True,
            }
        ],
        field_observations=[
            make_observation(1, "a", "old"),
            make_observation(2, "a", "new"),
            make_observation(3, "b", "gone", True),
        ],
        lake_files=[
            {"file_path": f"p/attachments/{name}", "size_bytes": 5}
            for name in file_names
        ],
    )
    assert collect_sorted_rows(orphan_attachments(spark, source)) == [
        ("p/attachments/New.jpg", 1, 5, "unreferenced"),
        ("p/attachments/gone", 1, 5, "superseded"),
        ("p/attachments/old.jpg", 1, 5, "superseded"),
    ]


def test_track_effort_along_equator(spark, tmp_path):
    gps_fixes = [(0.0, "10:00"), (None, "23:00"), (1.0, "10:30"), (0.5, "11:00")]
    points = [
        {"longitude": lon, "latitude": 0.0, "fix_time": f"2025-03-09T{time}Z"}
        for lon, time in gps_fixes
    ]
    track = {"dataset_id": 1, "created_at": "2025-03-09T10:00:00Z", "locations": points}
    tracks = [
        track | {"seq": 1, "doc_id": "a"},
        track | {"seq": 2, "doc_id": "b", "deleted": True},
    ]
    assert collect_sorted_rows(
        track_effort(spark, write_landing_tables(tmp_path, field_tracks=tracks))
    ) == [(1, date(2025, 3, 1), 1, pytest.approx(1.5 * 111_194.93), 3600)]


def test_freshness_and_lake_usage(spark, tmp_path):
    pulls = [
        (1, datetime(2025, 5, 16, 23, tzinfo=UTC)),
        (2, datetime(2025, 5, 15, 23, tzinfo=UTC)),
    ]
    sizes = {"a/x.JPG": 1 << 20, "a/b/y.jpg": 1 << 19, "a/z.jpg": 0, "loose": 7}
    source = write_landing_tables(
        tmp_path,
        datasets=[{"dataset_id": n, "source_kind": "survey"} for n in (1, 2, 3)],
        api_pages=[{"dataset_id": n, "landed_at": landed_at} for n, landed_at in pulls],
        lake_files=[
            {"file_path": path, "size_bytes": size} for path, size in sizes.items()
        ],
        **dict.fromkeys(["field_observations", "field_tracks", "forest_alerts"], ()),
    )
    freshness = collect_sorted_rows(
        metrics.dataset_freshness(spark, source), "dataset_id", "days_since", "is_quiet"
    )
    assert freshness == [(1, 30, False), (2, 31, True), (3, None, True)]
    assert collect_sorted_rows(metrics.lake_usage(spark, source)) == [
        ("", "", 1, 0, 7, 0.0),
        ("a", "jpg", 3, 1, 3 << 19, 1.5),
    ]


def test_snapshot_counts_table_named_metrics_and_propagates_unexpected_errors(
    spark, tmp_path
):
    source = write_landing_tables(
        tmp_path / "in",
        warehouse_rows=[{"table_name": "metrics", "row_id": "1", "cells": {}}],
    )
    for _ in range(2):
        snapshot_df = metrics.daily_metrics_snapshot(
            spark, source, str(tmp_path / "out")
        )
        assert collect_sorted_rows(
            snapshot_df, "warehouse__tables_total", "warehouse__records_total"
        ) == [(1, 1)]
    with pytest.raises(Exception, match="executor lost"):
        metrics._try_compute_metrics(
            None,
            "any",
            lambda _: spark.sql("SELECT int(raise_error('executor lost')) n"),
        )


def test_filters_by_territory_without_lookback(spark, tmp_path):
    source = write_landing_tables(
        tmp_path,
        alert_history=[
            {"seq": n, "territory_id": str(n), "alert_year": "1990", "alert_month": "2"}
            for n in (1, 2)
        ],
        bucket_objects=[
            {"object_path": f"{n}/vector/1990/02/a.geojson"} for n in (1, 2, 22)
        ],
        lake_files=[],
    )
    for job in (alert_history_statistics, alert_bucket_sync):
        assert collect_sorted_rows(
            job(spark, source, territory=2, lookback_months=None), "territory_id"
        ) == [(2,)]


def test_daily_tracking_without_lookback_starts_at_first_alert(main, tmp_path):
    area = {
        "dataset_id": 1,
        "source_kind": "forest",
        "source_key": "k",
        "table_name": "f",
    }
    source = write_landing_tables(
        tmp_path / "in",
        datasets=[area | {"definition_json": '{"bounding_box": [[[0, 0], [2, 2]]]}'}],
        forest_alerts=[
            {
                "dataset_id": 1,
                "latitude": 1.0,
                "longitude": 1.0,
                "alert_date": "1999-12-31",
            }
        ],
    )
    options = "--source", source, "--today", "2002-01-01", "--lookback-months", "none"
    assert main("forest_alert_daily_tracking", *options) == 0
    daily_rows = read_latest_rows(
        tmp_path / "out/reports/forest_alert_daily_tracking/result"
    )
    assert (len(daily_rows), sum(row["total_alerts"] for row in daily_rows)) == (
        1 + 366 + 365 + 1,
        1,
    )
