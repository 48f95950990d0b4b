"""Tests of streaming jobs with late-arriving data, an advancing clock and crash recovery."""

import os
import re
from dataclasses import replace
from datetime import date
from itertools import count
from unittest.mock import patch

import pytest
from coursewatch.rules import SECONDS_PER_DAY, DEFAULT_RULES
from coursewatch.sources.deliveries import FILE_SCHEMA, watch_folder
from coursewatch.sources.logs import LOGS
from coursewatch.storage.tables import AppendLogTable, UpsertTable, user_bucket
from coursewatch.streaming.alerts import AbsenceAlertStream
from coursewatch.streaming.attendance import AttendanceStream
from coursewatch.streaming.backfill import stream_table
from coursewatch.streaming.features import EarlyFeatureStream
from coursewatch.streaming.files import FileLoadStream
from coursewatch.streaming.summary import SummaryStream
from tests.samples import arrival_time
from tests.support import assert_rows_equal, stopping_before, write_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows and restarts a job with its clock at day ``today``."""
    file_ids = count()

    def append_and_run(job, *rows_per_log, today=1000):
        streams = []
        for log, new_rows in zip(LOGS, rows_per_log):
            write_rows(
                tmp_path / log.name / f"{next(file_ids)}.parquet", log.schema, new_rows
            )
            streams.append(
                spark.readStream.schema(log.schema).parquet(str(tmp_path / log.name))
            )
        job.start(
            *streams, clock=lambda: today * SECONDS_PER_DAY, every=None
        ).awaitTermination()

    return append_and_run


def view(user_id, day):
    return (user_id, 1, day * SECONDS_PER_DAY, "viewed")


def test_attendance_deduplicates_daily_users_across_batches_and_crash(deliver, output):
    job = AttendanceStream(output)
    deliver(job, [view(1, 1), view(1, 1), view(2, 1)])
    with stopping_before("attendance/changes/batch=1"):
        deliver(job, [view(1, 1), view(3, 1), view(1, 0)])
    deliver(job, [view(3, 1), view(2, 0)])
    assert_rows_equal(
        job.attendance.read(), [(date(1970, 1, 1), 2), (date(1970, 1, 2), 3)]
    )


def test_replaying_written_but_uncommitted_batch_is_idempotent(deliver, output):
    class FailAfterWriteStream(AttendanceStream):
        def update(self, batch_df, batch_id, rules):
            super().update(batch_df, batch_id, rules)
            raise RuntimeError("stopped on purpose")

    with pytest.raises(Exception, match="stopped on purpose"):
        deliver(FailAfterWriteStream(output), [view(1, 0)])
    job = AttendanceStream(output)
    deliver(job, [view(1, 0), view(2, 0)])
    assert_rows_equal(job.attendance.read(), [(date(1970, 1, 1), 2)])


def test_summary_updates_as_rows_arrive_and_clock_advances(deliver, output):
    job = SummaryStream(output)
    deliver(job, [view(1, 5)], [(2, 1, 0, "wrong"), (3, 1, 0, "correct")], today=35)
    assert_rows_equal(job.summary.read().filter("is_gone_user"), [])
    with stopping_before("changes/batch=1"):
        deliver(job, [view(2, 30)], [], today=36)
    deliver(job, [view(2, 30), view(2, 9)], [], today=36)
    assert_rows_equal(
        job.summary.read(),
        [
            (
                1,
                5 * SECONDS_PER_DAY,
                5 * SECONDS_PER_DAY,
                True,
                0,
                0,
                0,
                1,
                0,
                1,
                False,
            ),
            (
                2,
                9 * SECONDS_PER_DAY,
                30 * SECONDS_PER_DAY,
                False,
                0,
                1,
                0,
                3,
                0,
                2,
                False,
            ),
            (3, None, 0, False, 1, 0, None, None, None, None, False),
        ],
    )


def test_alerts_are_raised_closed_updated_and_retracted(deliver, output):
    job = AbsenceAlertStream(output)

    def assert_alerts(*absences):
        expected = [
            (
                1,
                start * SECONDS_PER_DAY,
                (start + 30) * SECONDS_PER_DAY,
                end and end * SECONDS_PER_DAY,
            )
            for start, end in absences
        ]
        assert_rows_equal(job.alerts.read(), expected)

    deliver(job, [view(1, 10)], today=40)
    assert_alerts()
    deliver(job, [], today=41)
    assert_alerts((10, None))
    deliver(job, [view(1, 80)], today=90)
    assert_alerts((10, 80))
    with stopping_before("alerts/changes/batch=3"):
        deliver(job, [view(1, 20)], today=90)
    deliver(job, [], today=111)
    assert_alerts((20, 80), (80, None))
    deliver(job, [view(1, 50)], today=111)
    assert_alerts((80, None))


def test_features_publish_after_window_closes_and_recompute_on_late_events(
    deliver, output
):
    job = EarlyFeatureStream(output)
    deliver(
        job,
        [],
        [
            (1, 4, 11 * SECONDS_PER_DAY, "wrong"),
            (1, 5, 13 * SECONDS_PER_DAY, "correct"),
        ],
        today=12,
    )
    deliver(job, [view(1, 10), view(1, 14)], [], today=12)
    assert_rows_equal(job.features.read(), [])
    deliver(job, [], [], today=13)
    assert_rows_equal(
        job.features.read(), [(1, 13 * SECONDS_PER_DAY, 2, 2, 1, 1, 0.5, 1)]
    )
    with stopping_before("features/changes/batch=3"):
        deliver(job, [view(1, 8)], [], today=20)
    deliver(job, [view(1, 19)], [], today=20)
    assert_rows_equal(
        job.features.read(), [(1, 11 * SECONDS_PER_DAY, 1, 1, 0, 1, 0.0, 2)]
    )


def test_file_stream_loads_each_file_exactly_once(spark, tmp_path, output):
    job = FileLoadStream(output)

    def write_and_ingest_files(user_id):
        for log in LOGS:
            (tmp_path / log.name).mkdir(exist_ok=True)
            text = f"{','.join(log.columns)}\n{user_id},1,1,x\nmade-up damage\n"
            path = tmp_path / log.name / f"{user_id}.csv"
            path.write_text(text)
            # Backdate each new file to a month before the previous one, as if restored from an archive.
            os.utime(path, (0, DEFAULT_RULES.now - user_id * 30 * SECONDS_PER_DAY))
        job.catch_up(*(watch_folder(spark, str(tmp_path / log.name)) for log in LOGS))

    write_and_ingest_files(1)
    with stopping_before("landing/batch=2"):
        write_and_ingest_files(2)
    write_and_ingest_files(1)
    for log_df in job.landing.logs():
        assert_rows_equal(log_df, [(1, 1, 1, "x"), (2, 1, 1, "x")])
    assert [job.landing.quarantine(log).count() for log in LOGS] == [2, 2]


def test_backfill_runs_in_multiple_batches_and_preserves_session_conf(
    spark, odd_dir, output
):
    original_conf = spark.conf.getAll
    job = AttendanceStream(output)
    job.catch_up(stream_table(odd_dir, "course_events", output))
    assert job.attendance.version() == 2
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("stream", "logs", "table_name"),
    [(AbsenceAlertStream, 1, "alerts"), (EarlyFeatureStream, 2, "features")],
)
def test_micro_batch_reads_only_buckets_of_updated_or_due_users(
    spark, deliver, output, stream, logs, table_name
):
    job = stream(output, buckets=64)
    buckets_read = set()
    inactive_user_events = [view(user_id, 0) for user_id in range(3, 30)]
    deliver(job, *([*inactive_user_events, view(2, 100)], [])[:logs], today=100)

    def make_read_spy(read):
        def read_and_record(*args):
            df = read(*args)
            buckets_read.update(re.findall(r"bucket=(\d+)", " ".join(df.inputFiles())))
            return df

        return read_and_record

    with (
        patch.object(UpsertTable, "read", make_read_spy(UpsertTable.read)),
        patch.object(AppendLogTable, "read", make_read_spy(AppendLogTable.read)),
    ):
        deliver(job, *([view(3, 1)], [])[:logs], today=200)
    expected_buckets_df = spark.range(2, 4).toDF("user_id").select(user_bucket(64))
    assert buckets_read == {str(row.bucket) for row in expected_buckets_df.collect()}
    output_table = getattr(job, table_name)
    assert_rows_equal(
        output_table.read().exceptAll(output_table.read(0)).select("user_id"),
        [(2,), (3,)],
    )


def test_duplicate_file_in_source_table_is_loaded_once(spark, tmp_path, output):
    files = [(name, arrival_time(0), f"user_id,timestamp\n{name},1") for name in "121"]
    write_rows(tmp_path / "inbox" / "odd [name] %.parquet", FILE_SCHEMA, files)
    job = FileLoadStream(output)
    job.catch_up(
        *(
            spark.readStream.schema(FILE_SCHEMA).parquet(f"{tmp_path}/inbox")
            for _ in LOGS
        )
    )
    assert_rows_equal(job.landing.logs()[0].select("user_id"), [(1,), (2,)])
