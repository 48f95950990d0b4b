"""Tests for the command-line interface."""

import pytest

from coursewatch.cli import main
from coursewatch.jobs.landing import LandingZone
from coursewatch.models.boosting import BoostingLearner
from coursewatch.plans.deliveries import TRAINING_SET_FROM_FILES_SQL
from tests.samples import make_edge_case_dataset
from tests.support import assert_matches_sql, assert_rows_equal


def test_list_describes_each_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(
        line.startswith("training_set ") and "known outcome" in line for line in lines
    )


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])


def test_query_applies_rule_overrides_from_cli(spark, odd_dir, output):
    main(
        [
            "query",
            "flag_gone_users",
            "--data",
            odd_dir,
            "--now",
            "0",
            "--result",
            output.path,
        ]
    )
    users = spark.read.parquet(output.path).collect()
    assert users and all(user.idle_seconds == -user.last_timestamp for user in users)


@pytest.fixture
def folders(tmp_path):
    """Write the edge-case CSV files to two input directories and return their CLI arguments."""
    arguments = []
    for log in ("event", "submission"):
        (tmp_path / log).mkdir()
        for name, _, content in make_edge_case_dataset()[f"{log}_files"]:
            (tmp_path / log / name).write_bytes(content.encode())
        arguments += [f"--{log}s", str(tmp_path / log)]
    return arguments


def test_incremental_load_handles_new_files_in_only_one_log(folders, tmp_path, output):
    main(["load", *folders, "--output", output.path])
    (tmp_path / "event" / "late.csv").write_text("timestamp,user_id\n2,1\n")
    main(["load", *folders, "--output", output.path])
    events, submissions = LandingZone(output).logs([2])
    assert_rows_equal(events, [(1, None, 2, None)])
    assert_rows_equal(submissions, [])


def test_prepare_and_score_end_to_end(spark, odd_dir, folders, tmp_path, output):
    main(["prepare", *folders, "--output", output.path])
    train_df = spark.read.parquet(f"{output.path}/training_set")
    assert_matches_sql(train_df, TRAINING_SET_FROM_FILES_SQL, odd_dir)

    model_path = str(tmp_path / "model")
    BoostingLearner(num_trees=2).fit(train_df).save(model_path)
    main(["score", *folders, "--output", output.path, "--model", model_path])
    assert spark.read.parquet(f"{output.path}/scores").count() > train_df.count()
