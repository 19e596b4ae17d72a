from datetime import date, timedelta
from pathlib import Path

import pytest

from tallyard.cli import build_parser, main
from tallyard.functions.time import Period
from tallyard.jobs import get_all_jobs
from tests.support import at, stored


def parse(line: str):
    return build_parser().parse_args(line.split())


def test_options_are_parsed_using_job_parameter_types():
    series_args = parse(
        "segment_metric_series --data-dir in --period 2024-02-01/2024-02-02T12:00 --width 5m"
    )
    assert (series_args.period, series_args.width) == (
        Period(at("02-01"), at("02-02 12:00")),
        timedelta(minutes=5),
    )
    etl_args = parse(
        "daily_etl --data-dir in --run-date 2024-02-03 --dimensions os city"
    )
    assert (etl_args.run_date, etl_args.dimensions, etl_args.target) == (
        date(2024, 2, 3),
        ["os", "city"],
        None,
    )
    extract_args = parse(
        "extract_table --url u --table t --range-column c --bounds 1 9 --options fetchsize=5"
    )
    assert (extract_args.bounds, extract_args.options) == ([1, 9], {"fetchsize": "5"})


@pytest.mark.parametrize(
    "line",
    [
        "daily_etl",
        "active_users --data-dir in --grains year",
        "feed_sessions --data-dir in --gap soon",
    ],
)
def test_invalid_options_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit):
        parse(line)


def test_sql_series_loads_queries_from_files(spark, small_sample_dir, tmp_path):
    query_file = tmp_path / "first_regions.toml"
    query_file.write_text(
        'sql = "SELECT count(*) AS regions FROM region WHERE r_regionkey < :below"\n'
        'tables = ["region"]\n'
        "parameters.below = 2\n"
    )
    main(
        [
            "sql_series",
            "--data-dir",
            small_sample_dir,
            "--questions",
            str(query_file),
            "--target",
            str(tmp_path),
        ]
    )
    assert stored(spark, tmp_path, "first_regions") == [{"regions": 2}]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []
