"""Scheduled jobs can be rerun, resumed and backfilled for any date."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyard.functions.time import Period
from tallyard.plans.reporting.catch_up import ArrivalLoader, catch_up
from tallyard.plans.reporting.loads import daily_etl, dashboard_refresh
from tallyard.plans.reporting.reports import daily_report
from tallyard.sources.files import SchemaError
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    collect_rows,
    corrupt_files,
    stored,
    write_rows,
    write_tables,
)


def get_event_days(rows) -> set[int]:
    return {row["event_date"].day for row in rows}


def test_daily_etl_overwrites_only_its_own_partition(
    spark, small_sample_dir, empty_dir, tmp_path
):
    def run_etl(input_dir, day):
        return collect_rows(
            daily_etl(spark, input_dir, date(2024, 2, day), target=str(tmp_path))
        )

    first_rows = run_etl(small_sample_dir, 11)
    second_rows = run_etl(small_sample_dir, 12)
    assert (get_event_days(first_rows), get_event_days(second_rows)) == ({10}, {11})
    assert_same_rows(run_etl(small_sample_dir, 11), first_rows)
    assert len(stored(spark, tmp_path, "daily_totals")) == len(first_rows) + len(
        second_rows
    )
    assert run_etl(empty_dir, 11) == []
    assert get_event_days(stored(spark, tmp_path, "daily_totals")) == {11}


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("receiver_id"), "receiver_id is missing"),
        (lambda df: df.withColumn("ts", col("ts").cast("string")), "ts is string"),
    ],
)
def test_daily_etl_fails_before_writing_on_schema_mismatch(
    spark, small_sample_dir, tmp_path, change, complaint
):
    input_dir = write_tables(tmp_path / "tables")
    invalid_df = change(Warehouse(spark, small_sample_dir).table("message_actions"))
    invalid_df.write.mode("overwrite").parquet(f"{input_dir}/message_actions.parquet")
    with pytest.raises(SchemaError, match=complaint):
        daily_etl(spark, input_dir, target=str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_dashboard_refresh_preserves_partitions_outside_period(
    spark, small_sample_dir, empty_dir, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    dashboard_refresh(
        spark, small_sample_dir, Period(at("02-01"), at("02-05")), target=str(tmp_path)
    )
    unaffected_files = {
        path
        for path in list_parquet_files(tmp_path)
        if path.parent.name[-2:] in ("01", "04")
    }
    dashboard_refresh(
        spark, empty_dir, Period(at("02-02"), at("02-04")), target=str(tmp_path)
    )
    assert get_event_days(stored(spark, tmp_path, "dashboard")) == {1, 4}
    assert unaffected_files <= list_parquet_files(tmp_path)
    assert unrelated_file.read_text() == "kept"


@pytest.fixture(scope="module")
def arrivals_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("arrivals"),
        app_users=[(1, None, None, None, None, None, "ios")],
        feed_actions=[
            (1, 1, 1, "view", at("01-01 10:00"), at("01-01 10:00")),
            (2, 1, 1, "view", at("01-02 10:00"), at("01-02 10:00")),
            *[(3, 1, 1, "like", at("01-01 23:00"), at("01-04 23:59"))] * 2,
            *[(4, 1, 1, "view", at("01-01 23:00"), at("01-05"))] * 2,
            (5, 1, 1, "view", at("01-03"), at("01-02 23:59")),
        ],
        message_actions=[
            (3, 1, 2, at("01-01"), at("01-04")),
            (4, None, 2, at("01-05"), at("01-05")),
        ],
    )


EXPECTED_MERGED_ROWS = [
    (date(2024, 1, 1), "ios", 1, 1, 1, 1, 2),
    (date(2024, 1, 2), "ios", 1, 1, 0, 0, 0),
    (date(2024, 1, 5), None, 0, 0, 0, 1, 0),
]


def test_late_arriving_rows_update_only_their_event_date_partition(
    spark, arrivals_dir, tmp_path
):
    catch_up(
        spark,
        arrivals_dir,
        Period(at("01-01"), at("01-03")),
        target=str(tmp_path),
        as_of=date(2024, 1, 3),
    )
    second_day_files = list_parquet_files(
        tmp_path / "daily_totals/event_date=2024-01-02"
    )
    assert (
        sorted(
            catch_up(
                spark, arrivals_dir, target=str(tmp_path), as_of=date(2024, 1, 6)
            ).collect()
        )
        == EXPECTED_MERGED_ROWS
    )
    assert (
        list_parquet_files(tmp_path / "daily_totals/event_date=2024-01-02")
        == second_day_files
    )

    loader = ArrivalLoader(
        Warehouse(spark, arrivals_dir), OutputDirectory(spark, str(tmp_path), "again")
    )
    loader.load([date(2024, 1, 1), date(2024, 1, 2)])
    assert sorted(loader.totals().collect()) == EXPECTED_MERGED_ROWS
    quarantined = sorted(
        (row["row_id"], row["reason"]) for row in stored(spark, tmp_path, "quarantine")
    )
    assert quarantined == [(4, "too_late"), (5, "clock_ahead")]
    assert sorted(
        row["received_date"].day for row in stored(spark, tmp_path, "finished_loads")
    ) == [1, 2, 4, 5]


def test_interrupted_load_is_retried_by_next_run(
    spark, arrivals_dir, tmp_path, monkeypatch
):
    original_recompute = ArrivalLoader._recompute_totals

    def fail_on_second_load(loader, dates, schema):
        if date(2024, 1, 4) in dates:
            raise ConnectionError
        original_recompute(loader, dates, schema)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ArrivalLoader, "_recompute_totals", fail_on_second_load)
        catch_up(spark, arrivals_dir, days_per_load=2, target=str(tmp_path))
    first_load_files = list_parquet_files(
        tmp_path / "user_activity/received_date=2024-01-01"
    )
    assert (
        sorted(
            catch_up(
                spark, arrivals_dir, days_per_load=2, target=str(tmp_path)
            ).collect()
        )
        == EXPECTED_MERGED_ROWS
    )
    assert first_load_files <= list_parquet_files(tmp_path)


def test_rerun_loads_new_rows_for_open_date(spark, tmp_path):
    views = [
        (hour, 1, 1, "view", at(f"01-01 {hour}:00"), at(f"01-01 {hour}:00"))
        for hour in (10, 11)
    ]
    for row_count in (1, 2):
        input_dir = write_tables(
            tmp_path / str(row_count), feed_actions=views[:row_count]
        )
        assert (
            catch_up(spark, input_dir, target=str(tmp_path / "loaded")).first()["views"]
            == row_count
        )


@pytest.mark.parametrize(
    "layout",
    [
        "received_date=2024-01-0{day}/part-0",
        "event_date=2024-01-01/part-{day}",
        "part-[{day}] a",
    ],
)
def test_rerun_skips_files_of_completed_dates(spark, tmp_path, layout):
    def write_daily_files(day: int):
        for table, extra_values in (
            ("feed_actions", (1, "view")),
            ("message_actions", (2,)),
        ):
            path = tmp_path / f"{table}.parquet/{layout.format(day=day)}.parquet"
            write_rows(
                path, table, [(day, 1, *extra_values, at("01-01"), at(f"01-0{day}"))]
            )

    def run_catch_up(as_of: int):
        return catch_up(
            spark,
            str(tmp_path),
            target=str(tmp_path / "loaded"),
            as_of=date(2024, 1, as_of),
        ).collect()

    write_rows(tmp_path / "app_users.parquet", "app_users", [])
    write_daily_files(1)
    write_daily_files(2)
    assert run_catch_up(as_of=3) == [(date(2024, 1, 1), None, 1, 2, 0, 2, 2)]
    corrupt_files(tmp_path.glob("*_actions.parquet/**/part-*"))
    write_daily_files(3)
    assert (
        run_catch_up(as_of=4)
        == run_catch_up(as_of=4)
        == [(date(2024, 1, 1), None, 1, 3, 0, 3, 4)]
    )
    assert len(stored(spark, tmp_path / "loaded", "known_files")) == 6


def test_late_arriving_file_triggers_one_reload_of_its_date(
    spark, tmp_path, monkeypatch, caplog
):
    def write_feed_file(day: int, part: str, *event_ids: int):
        path = (
            tmp_path
            / f"feed_actions.parquet/received_date=2024-01-0{day}/part-{part}.parquet"
        )
        write_rows(
            path,
            "feed_actions",
            [
                (event_id, 1, 1, "view", at("01-01"), at(f"01-0{day}"))
                for event_id in event_ids
            ],
        )
        return path

    def load_and_count_views() -> int:
        return (
            catch_up(
                spark,
                str(tmp_path),
                target=str(tmp_path / "loaded"),
                as_of=date(2024, 1, 3),
            )
            .first()
            .views
        )

    def raise_connection_error(*args):
        raise ConnectionError

    for table in ("app_users", "message_actions"):
        write_rows(tmp_path / f"{table}.parquet", table, [])
    first_file = write_feed_file(1, "0", 1)
    second_file = write_feed_file(2, "0", 2, 3)
    assert load_and_count_views() == 3
    corrupt_files([second_file])
    late_file = write_feed_file(1, "1", 1, 4)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ArrivalLoader, "_recompute_totals", raise_connection_error)
        load_and_count_views()
    assert load_and_count_views() == 4

    corrupt_files([first_file, late_file])
    second_file.unlink()
    write_feed_file(2, "1", 5)
    assert load_and_count_views() == 4
    assert "new files of 2024-01-02 are not loaded" in caplog.text


def test_daily_report_reads_only_its_own_outbox_partition(
    spark, small_sample_dir, tmp_path
):
    daily_report(spark, small_sample_dir, date(2024, 2, 10), outbox=str(tmp_path))
    corrupt_files(list_parquet_files(tmp_path))
    report_df = daily_report(
        spark, small_sample_dir, date(2024, 2, 11), outbox=str(tmp_path)
    )
    assert "2024-02-10" in report_df.first().message
