"""Test incremental jobs with mid-batch failures, late-arriving data and duplicate rows."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platewise import analyze_dishes, schema
from platewise.folders import Folder
from platewise.jobs.archive import MonthlyArchive
from platewise.streaming.dishes import FlagAlerts, MenuObservations
from platewise.streaming.job import read_stream
from platewise.streaming.menus import CurrentMenus, WeeklyFlags
from platewise.streaming.sales import SalesJournal
from platewise.streaming.workbooks import WorkbookUploads
from tests.support import workbooks
from tests.support.awkward import make_arrow_table, frame

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 15) for month in (1, 2, 3))
STEAK_DISH = ("Steak", 10.0, "Beef Mince", 200.0, 0.03)
PENNE = ("Penne", 10.0, "Pasta", 100.0, None)


@pytest.fixture
def stop_before_commit(monkeypatch, tmp_path):
    """Return a function that makes a table's next commit fail after its data files are written."""
    original_touch, tables_to_fail = Folder.touch, []

    def touch_or_fail(folder, name):
        if tables_to_fail and f"{tmp_path}/job/{tables_to_fail[0]}/" in folder.uri():
            raise OSError(f"stopped before committing {tables_to_fail.pop()}")
        original_touch(folder, name)

    monkeypatch.setattr(Folder, "touch", touch_or_fail)
    return tables_to_fail.append


@pytest.fixture
def deliver(spark, tmp_path, stop_before_commit):
    """Return a function that writes a batch per input stream and runs a job; ``stop_at`` fails that table's commit once."""

    def run_job(job, *batches, stop_at=None):
        streams = []
        for index, (input_schema, rows) in enumerate(batches):
            landing_dir = tmp_path / f"landing-{index}"
            landing_dir.mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    make_arrow_table(input_schema, rows),
                    landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
                )
            streams.append(read_stream(spark, landing_dir, input_schema))
        if stop_at:
            rows_before = collect_sorted_rows(job.result())
            stop_before_commit(stop_at)
            with pytest.raises(
                StreamingQueryException, match="stopped before committing"
            ):
                job.start(*streams).awaitTermination()
            assert collect_sorted_rows(job.result()) == rows_before
        job.start(*streams).awaitTermination()
        return collect_sorted_rows(job.result())

    return run_job


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_redelivered_row_does_not_duplicate_alerts(spark, tmp_path, deliver):
    job = FlagAlerts(
        spark, tmp_path / "job", frame(spark, schema.MENUS_SCHEMA, [(1, 7)])
    )
    deliver(job, (schema.DISHES_SCHEMA, [(1, 1, *STEAK_DISH), (1, 1, *STEAK_DISH)]))
    assert deliver(
        job,
        (
            schema.DISHES_SCHEMA,
            [(1, 1, *STEAK_DISH), (2, 1, "Gift", 0.0, "Egg", 1.0, 1.0)],
        ),
        stop_at="alerts",
    ) == [
        (1, 1, "high_co2e", 7, "Steak", 5.4),
        (1, 1, "low_margin", 7, "Steak", 40.0),
        (2, 1, "low_margin", None, "Gift", None),
    ]


def test_menu_observations_count_each_row_once(spark, tmp_path, deliver):
    job = MenuObservations(
        spark, tmp_path / "job", frame(spark, schema.MENUS_SCHEMA, [])
    )
    deliver(job, (schema.DISHES_SCHEMA, [(1, 3, *STEAK_DISH), (2, 1, "Water")]))
    assert deliver(
        job,
        (schema.DISHES_SCHEMA, [(1, 3, *STEAK_DISH), (1, 2, *STEAK_DISH)]),
        stop_at="menus",
    ) == [
        (1, 2, 2, 2, 6.0, 5.4, 40.0, 2),
        (2, 1, 0, 0, 0.0, 0.0, None, None),
    ]


def test_static_prices_are_not_reaggregated_per_batch(spark, tmp_path):
    prices_df = frame(
        spark, schema.PRICES_SCHEMA, [(4, 1, "Pasta", 0.01), (4, 2, "Pasta", 0.05)]
    )
    job = FlagAlerts(
        spark,
        tmp_path / "job",
        frame(spark, schema.MENUS_SCHEMA, [(1, 7, "a.xlsx", 4)]),
        prices_df,
    )
    analysis_df = job.analyze(
        frame(spark, schema.DISHES_SCHEMA, [(1, 1, *PENNE)]), keep=lambda df: df
    )

    assert [dish.total_cost for dish in analysis_df.collect()] == [5.0]
    assert "max_by" not in analysis_df._jdf.queryExecution().executedPlan().toString()


def test_late_report_restates_next_report_as_correction(spark, tmp_path, deliver):
    analysis_df = analyze_dishes(
        frame(spark, schema.DISHES_SCHEMA, [(1, 1, *STEAK_DISH), (1, 2, "Water")])
    )
    job = SalesJournal(
        spark,
        tmp_path / "job",
        analysis_df,
        frame(spark, schema.MENUS_SCHEMA, [(1, 7)]),
    )
    week = JANUARY.date()
    first_batch = [(1, 1, week, MARCH, 3), (1, 2, week, MARCH, 5)]
    assert deliver(job, (schema.DISH_SALES_SCHEMA, first_batch)) == [
        (7, week, MARCH.date(), 1, 0, 3, 3000, 1800, 1620, 1200)
    ]

    late_batch = [
        *first_batch,
        (1, 1, week, FEBRUARY, 10),
        (1, 9, week, MARCH, None),
        (2, 1, week, MARCH, 1),
    ]
    assert deliver(job, (schema.DISH_SALES_SCHEMA, late_batch), stop_at="journal") == [
        (7, week, FEBRUARY.date(), 1, 0, 10, 10_000, 6000, 5400, 4000),
        (7, week, MARCH.date(), 0, 1, -7, -7000, -4200, -3780, 1200),
    ]
    assert collect_sorted_rows(job.table("unbooked").read()) == [
        (1, 2, week, MARCH, 5, "no_selling_price"),
        (1, 9, week, MARCH, None, "unknown_dish"),
        (2, 1, week, MARCH, 1, "unregistered_menu"),
    ]


def test_empty_upload_clears_menu_and_stale_upload_is_ignored(spark, tmp_path, deliver):
    dishes_df = frame(
        spark,
        schema.DISHES_SCHEMA,
        [(1, 1, *STEAK_DISH), (1, 2, *PENNE), (2, 1, *PENNE), (4, 1, *PENNE)],
    )
    job = CurrentMenus(spark, tmp_path / "job", dishes_df)
    unaffected_row = (7, "b.xlsx", 1, 4, "Penne", 0.0, 100.0, 0.11, "")

    assert (
        len(
            deliver(
                job,
                (
                    schema.MENUS_SCHEMA,
                    [(1, 7, "a.xlsx", None, JANUARY), (4, 7, "b.xlsx", None, JANUARY)],
                ),
            )
        )
        == 3
    )
    assert deliver(
        job, (schema.MENUS_SCHEMA, [(3, 7, "a.xlsx", None, MARCH)]), stop_at="current"
    ) == [unaffected_row]
    assert deliver(
        job,
        (
            schema.MENUS_SCHEMA,
            [(2, 7, "a.xlsx", None, FEBRUARY), (4, 7, "b.xlsx", None, JANUARY)],
        ),
    ) == [unaffected_row]


def test_late_upload_updates_flags_for_its_upload_week(spark, tmp_path, deliver):
    job = WeeklyFlags(
        spark,
        tmp_path / "job",
        frame(spark, schema.DISHES_SCHEMA, [(1, 1, *PENNE), (2, 1, *STEAK_DISH)]),
    )
    deliver(job, (schema.MENUS_SCHEMA, [(1, 7, "a.xlsx", None, JANUARY, JANUARY)]))
    late_batch = [
        (2, 7, "a.xlsx", None, JANUARY, MARCH),
        (3, 8, "a.xlsx", None, JANUARY, MARCH),
    ]
    assert deliver(job, (schema.MENUS_SCHEMA, late_batch), stop_at="weeks") == [
        (datetime(2025, 1, 13).date(), 3, 2, 2, 2, 1, 1)
    ]


def test_corrupt_file_is_quarantined_and_dishes_are_appended_exactly_once(
    spark, tmp_path, deliver
):
    job = WorkbookUploads(spark, tmp_path / "job")
    # The corrupt file is synthetic test data.
    deliver(job, (schema.WORKBOOKS_SCHEMA, [(1, "a.xlsx", JANUARY, b"damaged")]))
    results = deliver(
        job,
        (schema.WORKBOOKS_SCHEMA, [(2, "b.xlsx", JANUARY, workbooks.PLAIN)]),
        stop_at="results",
    )

    assert results == [
        (1, "unreadable", 0, 0, 0, None, None),
        (2, "ok", 2, 0, 1, 0.2, 2.08),
    ]
    assert collect_sorted_rows(
        job.table("analysis").read().select("upload_id", "row_no")
    ) == [(2, 1), (2, 2)]
    assert collect_sorted_rows(
        job.table("quarantine").read().select("upload_id", "content")
    ) == [(1, b"damaged")]


def test_archive_adds_late_upload_without_rewriting_other_partitions(
    spark, tmp_path, stop_before_commit
):
    dishes_df = frame(
        spark,
        schema.DISHES_SCHEMA,
        [(menu_id, 1, *STEAK_DISH) for menu_id in (1, 2, 3, 4)],
    )
    uploads = [(1, JANUARY, JANUARY), (2, FEBRUARY, FEBRUARY), (3, JANUARY, MARCH)]
    menus_df = frame(
        spark,
        schema.MENUS_SCHEMA,
        [(menu_id, 7, "a.xlsx", None, *timestamps) for menu_id, *timestamps in uploads],
    )
    archive = MonthlyArchive(spark, tmp_path / "job")

    def get_february_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "job/dishes/upload_month=2025-02").rglob("*")
        }

    archive.add(dishes_df, menus_df, received_by=FEBRUARY)
    mtimes_before = get_february_mtimes()
    stop_before_commit("ledger")
    with pytest.raises(OSError, match="stopped before committing"):
        archive.add(dishes_df, menus_df)
    assert archive.dishes().count() == 2

    archive.add(dishes_df, menus_df)
    assert collect_sorted_rows(archive.monthly_totals()) == [
        ("2025-01", 2, 1, 2, 2, 1200, 1080),
        ("2025-02", 1, 0, 1, 1, 600, 540),
        ("unknown", 1, 0, 1, 1, 600, 540),
    ]
    assert mtimes_before and get_february_mtimes() == mtimes_before


def run_stream_once(spark, tmp_path, job, *batches):
    streams = []
    for index, (input_schema, rows) in enumerate(batches):
        (landing_dir := tmp_path / f"landing-{index}").mkdir()
        pq.write_table(make_arrow_table(input_schema, rows), landing_dir / "0.parquet")
        streams.append(read_stream(spark, landing_dir, input_schema))
    query = job.start(*streams)
    query.awaitTermination()
    return query


def test_state_is_keyed_by_dish_and_only_changed_weeks_are_restated(
    spark, tmp_path, deliver
):
    analysis_df = analyze_dishes(
        frame(spark, schema.DISHES_SCHEMA, [(1, 1, *STEAK_DISH)])
    )
    job = SalesJournal(
        spark,
        tmp_path / "job",
        analysis_df,
        frame(spark, schema.MENUS_SCHEMA, [(1, 7)]),
    )
    weeks = [datetime(2025, 1, day).date() for day in (6, 13, 20, 27)]
    query = run_stream_once(
        spark,
        tmp_path,
        job,
        (schema.DISH_SALES_SCHEMA, [(1, 1, week, FEBRUARY, 3) for week in weeks]),
    )
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1

    journal = deliver(job, (schema.DISH_SALES_SCHEMA, [(1, 1, weeks[3], MARCH, 5)]))
    assert [row[3:6] for row in journal] == [(1, 0, 3)] * 4 + [(0, 1, 2)]
    assert set(
        pq.read_table(max(tmp_path.glob("job/journal/commit=*")))[
            "week_start"
        ].to_pylist()
    ) == {weeks[3]}


def test_menu_observations_avoid_joining_dishes_to_menus(spark, tmp_path):
    job = MenuObservations(
        spark, tmp_path / "job", frame(spark, schema.MENUS_SCHEMA, [(1, 7)])
    )
    batch_df = job.arrivals(
        frame(spark, schema.DISHES_SCHEMA, [(1, 1, *STEAK_DISH)]), 0, keep=lambda df: df
    )
    assert collect_sorted_rows(batch_df) == [(1, 1, 10.0, 6.0, 5.4, 40.0)]
    assert "Join" not in batch_df._jdf.queryExecution().executedPlan().toString()
