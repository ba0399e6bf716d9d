"""Check that streaming output is independent of arrival order, batch size and restarts."""

import os
import random
from contextlib import suppress
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.rows import to_feed_rows, read_rows, record, write_dump, write_rows
from tiffin.schema import CUSTOMERS, DELIVERIES, DUMP_LINES, FEED, ORDERS, RESTAURANTS
from tiffin.session import run_concurrently
from tiffin.sources.files import STREAM_OPTIONS, FileSystem
from tiffin.sources.tables import stream_table
from tiffin.sources.versions import VersionedFolder
from tiffin.streaming import duckdb_sql, queries
from tiffin.streaming.alerts import EmployeeOverwork
from tiffin.streaming.dumps import DumpLanding
from tiffin.streaming.revenue import WeeklyRevenue

STREAMED_TABLES = {
    "stream_csv_dumps": [DUMP_LINES],
    "stream_weekly_revenue": [FEED],
    "stream_order_delivery_match": [ORDERS, DELIVERIES],
    "stream_city_cancellation_alerts": [DELIVERIES],
    "stream_employee_overwork": [DELIVERIES],
    "stream_customer_upsert": [FEED],
}


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_input_and_batch_replay_do_not_change_result(
    spark, awkward_dir, tmp_path, name
):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    for table in (CUSTOMERS, RESTAURANTS):
        write_rows(
            input_dir / f"{table.name}.parquet", table, read_rows(awkward_dir, table)
        )
    rows_by_table = {
        table: read_rows(awkward_dir, table) for table in STREAMED_TABLES[name]
    }
    for table in rows_by_table:
        random.Random(table.name).shuffle(rows_by_table[table])

    for batch_index in range(3):
        for table in rows_by_table:
            path = input_dir / f"{table.name}.parquet" / f"{batch_index}.parquet"
            write_rows(path, table, rows_by_table[table][batch_index::3])
        if batch_index == 2:
            delete_last_commit(job_dir)
        result_df = getattr(queries, name)(spark, str(input_dir), str(job_dir))
    assert_matches_sql(result_df, getattr(duckdb_sql, name.upper()), awkward_dir)


def test_late_arriving_earlier_record_replaces_its_duplicate(spark, tmp_path):
    earlier_row, later_row = to_feed_rows(
        [record(1, delivery_status=9), record(1, week_number=2)]
    )
    job = WeeklyRevenue(spark, str(tmp_path / "job"))
    for row, expected in ((later_row, (2, 1, 0, 85)), (earlier_row, (1, 1, 0, None))):
        write_rows(tmp_path / "in" / f"{row['line_id']}.parquet", FEED, [row])
        query = job.start(stream_table(spark, FEED, str(tmp_path / "in")))
        assert_rows_equal(job.await_result(query), [expected])


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    for order_id, age_in_days in ((1, 0), (2, 400)):
        path = tmp_path / f"{FEED.name}.parquet" / f"{order_id}.parquet"
        write_rows(path, FEED, to_feed_rows([record(order_id)]))
        mtime = path.stat().st_mtime - age_in_days * 86_400
        os.utime(path, (mtime, mtime))
        totals_df = queries.stream_weekly_revenue(
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert_rows_equal(totals_df, [(1, 2, 0, 170)])


def test_batch_failing_before_commit_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    def run_stream():
        job = WeeklyRevenue(spark, str(tmp_path / "job"))
        return job.await_result(
            job.start(stream_table(spark, FEED, str(tmp_path / "in")))
        )

    write_rows(tmp_path / "in/0.parquet", FEED, to_feed_rows([record(1)]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileSystem, "touch", simulate_crash)
        run_stream()
    assert_rows_equal(run_stream(), [(1, 1, 0, 85)])


def test_late_data_merges_overwork_streaks_in_running_stream(spark, tmp_path):
    def ingest_file(file_name: str, *weeks: int) -> None:
        rows = [record(1, week_number=week) for week in weeks]
        write_rows(tmp_path / file_name, DELIVERIES, rows)
        (tmp_path / file_name).rename(tmp_path / "in" / file_name)
        query.processAllAvailable()

    (tmp_path / "in").mkdir()
    job = EmployeeOverwork(spark, str(tmp_path / "job"), limit=1)
    query = job.start(stream_table(spark, DELIVERIES, str(tmp_path / "in")), "1 second")
    try:
        ingest_file("a.parquet", 1, 1, 2, 3, 3, 4, 4)
        assert_rows_equal(job.read(), [(7, 4, 2, 3, 2)])
        ingest_file("b.parquet", 2)
        ingest_file("c.parquet", 6, 6, 6)
        assert_rows_equal(job.read(), [(7, 5, 3, 5, 4)])
    finally:
        query.stop()
    assert not (tmp_path / "job/checkpoint/state").exists()
    assert_rows_equal(
        EmployeeOverwork(spark, str(tmp_path / "job")).read(), [(7, 5, 3, 5, 4)]
    )


def count_stored_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("name", "most_rows"),
    [
        ("stream_customer_upsert", 10),
        ("stream_employee_overwork", 20),
        ("stream_order_delivery_match", 10),
        ("stream_weekly_revenue", 1),
    ],
)
def test_small_batch_has_bounded_write_amplification(spark, tmp_path, name, most_rows):
    """The orders stream stays empty, and all ten rows in the second batch have existing keys."""
    initial_rows = [record(n, customer_id=n, delivery_emp_id=n) for n in range(1000)]
    feed_rows = to_feed_rows(initial_rows + initial_rows[::100])
    write_rows(tmp_path / f"{CUSTOMERS.name}.parquet", CUSTOMERS, initial_rows)
    write_rows(tmp_path / f"{ORDERS.name}.parquet", ORDERS, [])
    for batch_index, batch in enumerate((feed_rows[:1000], feed_rows[1000:])):
        for table in (FEED, DELIVERIES):
            write_rows(
                tmp_path / f"{table.name}.parquet" / f"{batch_index}.parquet",
                table,
                batch,
            )
        getattr(queries, name)(spark, str(tmp_path), str(tmp_path / "job"))
    assert (
        0 < count_stored_rows(max(tmp_path.glob("job/result/version=*"))) <= most_rows
    )


def test_compaction_bounds_version_count_and_recovers_without_data_loss(
    spark, awkward_dir, tmp_path, monkeypatch
):
    batch_count, input_dir = 30, tmp_path / "inbox"
    for table in (CUSTOMERS, RESTAURANTS, DUMP_LINES, FEED, ORDERS, DELIVERIES):
        rows = read_rows(awkward_dir, table)
        for n in range(batch_count):
            write_rows(
                input_dir / f"{table.name}.parquet" / f"{n}.parquet",
                table,
                rows[n::batch_count],
            )

    interrupted_dirs = set()
    original_touch = FileSystem.touch

    def fail_first_compaction_commit(self, path: str) -> None:
        result_dir, _, version = path.partition("/version=")
        if "-from" in version and result_dir not in interrupted_dirs:
            interrupted_dirs.add(result_dir)
            raise InterruptedError
        original_touch(self, path)

    def run_and_verify(name: str) -> None:
        run_stream = partial(
            getattr(queries, name), spark, str(input_dir), str(tmp_path / name)
        )
        with suppress(StreamingQueryException):
            run_stream()
        assert_matches_sql(run_stream(), getattr(duckdb_sql, name.upper()), awkward_dir)
        folder = VersionedFolder(spark, str(tmp_path / name / "result"))
        assert folder.latest().number == batch_count and len(folder.versions()) <= 6
        assert len(folder.obsolete()) <= 10

    monkeypatch.delitem(STREAM_OPTIONS, "maxBytesPerTrigger")
    monkeypatch.setitem(STREAM_OPTIONS, "maxFilesPerTrigger", 1)
    monkeypatch.setattr(FileSystem, "touch", fail_first_compaction_commit)
    run_concurrently(spark, run_and_verify, STREAMED_TABLES)
    # The city alerts job overwrites its small result in full, so it never compacts.
    assert len(interrupted_dirs) == len(STREAMED_TABLES) - 1


def test_csv_files_are_ingested_exactly_once_on_arrival(spark, tmp_path):
    """The truncated line is synthetic test data."""
    files = {
        "week-1.csv": [record(1), "", "1,2,cut"],
        "late/week-2.csv": [record(2), record(2)],
    }
    for file_name, lines in files.items():
        write_dump(tmp_path / "in" / file_name, lines)
        job = DumpLanding(spark, str(tmp_path / "job"))
        summary_df = job.await_result(job.watch(str(tmp_path / "in")))

    assert_rows_equal(
        summary_df, [("week-1.csv", 1, 1, 2, 100), ("late/week-2.csv", 2, 0, 1, 200)]
    )
    assert_rows_equal(
        job.landed().select("file_week", "order_id"), [(1, 1), (2, 2), (2, 2)]
    )
    assert job.landed().select("line_id").distinct().count() == 3
    assert_rows_equal(
        job.quarantined(), [("week-1.csv", 4, "field_count", None, "1,2,cut")]
    )
