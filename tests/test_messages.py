"""Tests that reports and alerts are written to the outbox exactly once."""

from datetime import date, timedelta

import pytest

from tallyard.plans.alerts.monitoring import metric_alerts
from tallyard.plans.reporting.reports import daily_report, segment_report_outbox
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    collect_rows,
    stored,
    write_tables,
)

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def incident_dir(tmp_path_factory):
    """Write three days of data at ten messages per hour, with a spike in hour 30 and an outage in hours 60 and 61."""
    hourly_counts = {**dict.fromkeys(range(72), 10), 30: 99, 60: 0, 61: 0}
    timestamps = [
        at("01-01") + hour * HOUR
        for hour, count in hourly_counts.items()
        for _ in range(count)
    ]
    messages = [(event_id, None, 1, ts, ts) for event_id, ts in enumerate(timestamps)]
    return write_tables(tmp_path_factory.mktemp("incidents"), message_actions=messages)


def test_daily_report_is_queued_once_per_date_and_chat(
    spark, small_sample_dir, empty_dir, tmp_path
):
    def run_report(data_dir, **options):
        return collect_rows(
            daily_report(
                spark,
                data_dir,
                outbox=str(tmp_path / "outbox"),
                target=str(tmp_path),
                **options,
            )
        )

    metric_rows = run_report(small_sample_dir)
    (message,) = {row["message"] for row in metric_rows}
    assert message.startswith("Key metrics for 2024-03-03\n")
    rendered_metrics = dict(line.split(" ")[:2] for line in message.splitlines()[1:])
    assert {
        name: float(text) for name, text in rendered_metrics.items()
    } == pytest.approx(
        {f"{row['metric']}:": row["value"] for row in metric_rows}, abs=1e-6
    )
    assert len(stored(spark, tmp_path, "charts")) == 8 * 6

    assert {row["message"] for row in run_report(empty_dir)} == {message}
    run_report(small_sample_dir, chat="board")
    assert sorted(row["chat"] for row in stored(spark, tmp_path, "outbox")) == [
        "board",
        "product-team",
    ]


def test_rerun_does_not_overwrite_stored_reports(spark, small_sample_dir, tmp_path):
    days = [date(2024, 3, 1), date(2024, 3, 2)]
    first_run_df = segment_report_outbox(
        spark, small_sample_dir, days[:1], "old {chat}", outbox=str(tmp_path)
    )
    first_messages = index_by_key(first_run_df, "message_id")
    all_messages = index_by_key(
        segment_report_outbox(
            spark, small_sample_dir, days, "new {chat}", outbox=str(tmp_path)
        ),
        "message_id",
    )
    assert len(all_messages) == 2 * len(first_messages)
    for message_id, row in all_messages.items():
        assert (
            row["message"]
            == f"{'old' if message_id in first_messages else 'new'} {row['chat']}"
        )


def test_alerts_wait_for_complete_hours_and_are_deduplicated(
    spark, incident_dir, tmp_path
):
    def run_alerts(as_of, **options):
        return collect_rows(
            metric_alerts(
                spark, incident_dir, at(as_of), outbox=str(tmp_path), **options
            )
        )

    assert run_alerts("01-02 06:59") == []
    (spike,) = run_alerts("01-02 07:00")
    assert (spike["metric"], spike["hour_start"], spike["value"]) == (
        "messages",
        at("01-02 06:00"),
        99,
    )
    assert spike["link"] == "https://dashboards.example/messages?at=2024-01-02+06%3A00"
    assert all(
        part in spike["message"]
        for part in ("messages", "2024-01-02 06:00", " 99 ", spike["link"])
    )

    assert run_alerts("01-03 14:00", watch=HOUR) == [spike]
    alerts_during_outage = run_alerts("01-03 13:20", watch=HOUR)
    assert {row["hour_start"] for row in alerts_during_outage} == {
        at("01-02 06:00"),
        at("01-03 12:00"),
    }
    assert_same_rows(run_alerts("01-04"), alerts_during_outage)


def test_reports_and_alerts_can_share_an_outbox(spark, incident_dir, tmp_path):
    alerts = collect_rows(
        metric_alerts(spark, incident_dir, at("01-04"), outbox=str(tmp_path))
    )
    report_df = daily_report(
        spark, incident_dir, date(2024, 1, 4), outbox=str(tmp_path)
    )
    assert report_df.first()["message"].startswith("Key metrics")
    assert_same_rows(
        metric_alerts(spark, incident_dir, at("01-04"), outbox=str(tmp_path)), alerts
    )
