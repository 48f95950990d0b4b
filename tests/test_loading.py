"""Tests for CSV parsing and ingestion into the landing zone. The invalid lines are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from coursewatch.jobs.landing import LandingZone
from coursewatch.operators.quality import audit_file_loads
from coursewatch.sources.deliveries import (
    FILE_SCHEMA,
    FolderCsvSource,
    TableCsvSource,
    read_csv_log,
)
from coursewatch.sources.logs import EVENTS
from tests.samples import arrival_time, make_edge_case_dataset
from tests.support import (
    assert_rows_equal,
    count_plan_nodes,
    settings,
    stopping_before,
    table,
)

HEADER = "user_id,step_id,timestamp,action"
LONG_TEXT = 'say "x", ' * 20_000

ACCEPTED_LINES = {
    "1,2,3,viewed": (1, 2, 3, "viewed"),
    '"1","2","3"," Viewed\N{NO-BREAK SPACE}"': (1, 2, 3, " Viewed\N{NO-BREAK SPACE}"),
    '007,,0,""': (7, None, 0, None),
    '1,n/a,3,"a,""b"""': (1, None, 3, 'a,"b"'),
    '1,2,3,""""': (1, 2, 3, '"'),
    "1,2,3,NULL": (1, 2, 3, "NULL"),
    "1,2,3,back\\slash\N{LINE SEPARATOR}": (1, 2, 3, "back\\slash\N{LINE SEPARATOR}"),
    f"{'9' * 18},{'9' * 19},{'9' * 10},x": (10**18 - 1, None, 10**10 - 1, "x"),
    '1,2,3,"' + LONG_TEXT.replace('"', '""') + '"': (1, 2, 3, LONG_TEXT),
}
MALFORMED_LINES = [
    "1,2,3",
    "1,2,3,a,",
    " ",
    '1,2,3,"open',
    '1,2,3,a"b',
    '1,2,3,"a"b',
    '1,2,3, "a"',
]
INCOMPLETE_LINES = [
    HEADER,
    ",,,",
    "-1,2,3,x",
    " 1,2,3,x",
    "1.0,2,3,x",
    "\N{FULLWIDTH DIGIT ONE},2,3,x",
    "1\N{NEXT LINE},2,3,x",
    "1,2,1500000000000,x",
    "1,2,2017-07-14 02:40:00,x",
]


def make_csv_source(spark, **contents):
    files = [
        (name, arrival_time(n), content)
        for n, (name, content) in enumerate(contents.items())
    ]
    return TableCsvSource(EVENTS, table(spark, FILE_SCHEMA, files), chunk_lines=4)


def test_every_line_is_accepted_or_quarantined_with_reason(spark, output):
    lines = [HEADER, *ACCEPTED_LINES, "", *MALFORMED_LINES, *INCOMPLETE_LINES]
    source = make_csv_source(spark, a="\N{BYTE ORDER MARK}" + "\r\n".join(lines))
    landing = LandingZone(output).load([source])
    assert_rows_equal(landing.logs()[0], ACCEPTED_LINES.values())
    assert_rows_equal(
        landing.quarantine(EVENTS),
        [("a", "malformed", line) for line in MALFORMED_LINES]
        + [("a", "incomplete", line) for line in INCOMPLETE_LINES],
    )


def test_columns_are_resolved_from_each_file_header(spark):
    source = make_csv_source(
        spark,
        reordered='"action",device,timestamp,user_id,step_id\nviewed,phone,3,1,2\n',
        narrow="\n\ntimestamp,user_id\n30,10\n",
        no_user="step_id,timestamp\n1,2\n",
        broken_header='user_id,"timestamp\n1,2\n',
        header_only=HEADER,
        empty="",
    )
    assert_rows_equal(read_csv_log(source), [(1, 2, 3, "viewed"), (10, None, 30, None)])


@pytest.mark.parametrize("whole_file_bytes", [0, 100, 10**9])
def test_folder_source_matches_table_source_regardless_of_file_splits(
    spark, tmp_path, whole_file_bytes
):
    files = make_edge_case_dataset()["event_files"]
    for name, _, content in files:
        (tmp_path / name).write_bytes(content.encode())
    folder_source = FolderCsvSource(spark, EVENTS, str(tmp_path), whole_file_bytes)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        assert_rows_equal(
            folder_source.lines(),
            TableCsvSource(EVENTS, table(spark, FILE_SCHEMA, files)).lines(),
        )


@pytest.mark.parametrize("whole_file_bytes", [0, 10**9])
def test_truncated_crlf_is_parsed_consistently_at_any_file_size(
    spark, tmp_path, whole_file_bytes
):
    (tmp_path / "cut.csv").write_bytes(b"user_id,timestamp\r\n1,100\r\r\n2,200\r")
    lines = FolderCsvSource(spark, EVENTS, str(tmp_path), whole_file_bytes).lines()
    assert_rows_equal(
        lines.select("line", "verdict"),
        [("1,100\r", "incomplete"), ("2,200", "accepted")],
    )


def test_only_first_chunk_of_each_file_avoids_shuffle(spark):
    num_partitions = spark.sparkContext.defaultParallelism
    lines = [f"{user_id},1,1,x" for user_id in range(6)]
    files_df = spark.range(num_partitions, numPartitions=num_partitions).select(
        col("id").cast("string").alias("file_name"),
        lit("\n".join([HEADER, *lines])).alias("content"),
    )
    events_df = read_csv_log(TableCsvSource(EVENTS, files_df, chunk_lines=4))
    assert count_plan_nodes(events_df, "Exchange") == 1
    shuffle_flags_df = events_df.select(
        "user_id", spark_partition_id() >= num_partitions
    )
    assert_rows_equal(
        shuffle_flags_df,
        [(user_id, user_id >= 4) for user_id in range(6)] * num_partitions,
    )


def test_load_ingests_only_new_files(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    landing = LandingZone(output)
    for user_id in (1, 2, 2):
        (input_dir / f"{user_id}.csv").write_text(
            f"{HEADER}\n{user_id},1,1,x\n{user_id},1,1,x\n"
        )
        landing.load([FolderCsvSource(spark, EVENTS, str(input_dir))])
    assert landing.batches() == [1, 2]
    assert_rows_equal(landing.logs()[0], [(1, 1, 1, "x"), (2, 1, 1, "x")] * 2)


def test_load_commits_batches_atomically_and_resumes_after_crash(spark, output):
    source = make_csv_source(spark, z=f"{HEADER}\n1,1,1,x", a=f"{HEADER}\n2,1,1,x")
    landing = LandingZone(output)
    with stopping_before("batch=2"):
        landing.load([source], batches=2)
    assert_rows_equal(
        landing.accepted(EVENTS).select("file_name", "user_id"), [("z", 1)]
    )
    landing.load([source], batches=2)
    assert_rows_equal(
        landing.accepted(EVENTS).select("file_name", "user_id"), [("z", 1), ("a", 2)]
    )


def test_late_rows_are_measured_against_strictly_earlier_files(spark):
    files = [
        ("first", arrival_time(0), f"{HEADER}\n1,1,50,x\n,1,99,x"),
        ("nothing", arrival_time(1), ""),
        ("twin a", arrival_time(2), f"{HEADER}\n1,1,49,x\n1,1,50,x\n1,1,80,x"),
        ("twin b", arrival_time(2), f"{HEADER}\n1,1,60,x\n1,1"),
    ]
    audit = audit_file_loads([TableCsvSource(EVENTS, table(spark, FILE_SCHEMA, files))])
    assert_rows_equal(
        audit.drop("log_name"),
        [
            ("first", 1, 0, 1, 50, 50, 0),
            ("nothing", 0, 0, 0, None, None, 0),
            ("twin a", 3, 0, 0, 49, 80, 1),
            ("twin b", 1, 1, 0, 60, 60, 0),
        ],
    )
