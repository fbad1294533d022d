"""Tests for the change-alert jobs across multiple runs, using synthetic alerts."""

import threading

import pytest

from fieldlake.plans.alert_flow import alert_download_post_notify, notification_queue
from fieldlake.plans.alert_outbox import alert_outbox
from fieldlake.plans.alert_sync import MirrorState
from fieldlake.run import Run
from fieldlake.sinks.warehouse import Warehouse
from tests.awkward_rows import LANDED_AT, make_feature_collection, feature
from tests.support import write_landing_tables, versions


def make_bucket_object(path, text, checksum="AAAA"):
    return {
        "object_path": path,
        "landed_at": LANDED_AT,
        "md5_base64": checksum,
        "file_text": text,
    }


def make_monthly_total(seq, total):
    return {
        "seq": seq,
        "territory_id": "2",
        "alert_year": "2025",
        "alert_month": "05",
        "total_alerts": total,
    }


def inject_method_failure(monkeypatch, target, method_name):
    """Make a method fail in this thread only, since other tests run jobs in the background."""
    original_method = getattr(target, method_name)
    test_thread = threading.current_thread()

    def failing_method(*args):
        if threading.current_thread() is test_thread:
            raise InterruptedError
        return original_method(*args)

    monkeypatch.setattr(target, method_name, failing_method)


def test_interrupted_runs_queue_each_notification_exactly_once(
    spark, tmp_path, monkeypatch
):
    alerts = make_feature_collection(
        feature(
            '"id": "a", "year_detec": "2025", "month_detec": "05", "day_detec": "03"'
        )
    )
    source = write_landing_tables(
        tmp_path / "in",
        bucket_objects=[make_bucket_object("1/vector/2025/05/alert_a.geojson", alerts)],
        alert_history=[make_monthly_total(1, "4")],
        lake_files=[],
        datasets=[],
    )
    run = Run(spark, "alert_download_post_notify", source, str(tmp_path / "out"))

    for failure_point in ((Warehouse, "upsert_typed"), (MirrorState, "record")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_method_failure(patch, *failure_point)
            alert_download_post_notify(spark, source, run.destination)

    # A restated total is an update, so it does not trigger a notification.
    write_landing_tables(source, alert_history=[make_monthly_total(2, "9")])
    assert alert_download_post_notify(spark, source, run.destination).collect() == []
    queued_df = (
        notification_queue(run)
        .read()
        .select("territory_id", "chosen", "total_alerts", "alert_date")
    )
    assert sorted(queued_df.collect()) == [
        (1, "features", 1, "3/5/2025"),
        (2, "history", 4, "5/2025"),
    ]
    assert run.warehouse.table("change_alerts__metadata").select(
        "total_alerts"
    ).collect() == [(9,)]
    assert (
        tmp_path / "out/lake/change_detection/alerts/1/2025/05/a/alert_a.geojson"
    ).read_text() == alerts


def test_outbox_failure_in_one_project_does_not_block_others(spark, tmp_path):
    cells = {
        "date_start_t0": "2025-01-01",
        "date_end_t0": "2025-01-02",
        "g__coordinates": "[1,2]",
    }
    source = write_landing_tables(
        tmp_path / "in",
        datasets=[{"table_name": "alerts", "post_to": ["blocked", "open"]}],
        warehouse_rows=[{"table_name": "alerts", "row_id": "r", "cells": cells}],
        posted_alerts=[],
    )
    outbox = tmp_path / "out/outbox/alert_outbox"
    outbox.mkdir(parents=True)
    (outbox / "project=blocked").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="project=blocked"):
        alert_outbox(spark, source, str(tmp_path / "out"))
    assert len(versions(outbox / "project=open")) == 1
