"""Attendance, drop-out and completion analytics for an online course."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from coursewatch.jobs.landing import LandingZone
from coursewatch.jobs.modelling import run_course_outcome_study
from coursewatch.jobs.preparation import training_set_from_files
from coursewatch.jobs.scoring import score_users_from_files
from coursewatch.models.boosting import BoostingLearner
from coursewatch.operators.clock import set_now_to_latest_event
from coursewatch.operators.sampling import Validation
from coursewatch.plans.catalogue import discover_queries
from coursewatch.rules import CourseRules
from coursewatch.session import get_spark_session
from coursewatch.sources import dataset
from coursewatch.sources.deliveries import FolderCsvSource, read_csv_log, watch_folder
from coursewatch.sources.logs import EVENTS, SUBMISSIONS
from coursewatch.storage.folders import Folder
from coursewatch.streaming.files import FileLoadStream


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("coursewatch").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    queries = discover_queries().items()
    print(
        "\n".join(
            f"{name:<28}{query.__doc__.splitlines()[0]}" for name, query in queries
        )
    )


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    query = discover_queries()[options.name]
    rules = _build_rules(
        options, lambda: dataset.events(get_spark_session(), options.data)
    )
    all_kwargs = {
        "rules": rules,
        "output_dir": options.output,
        "validation": _build_validation_config(options),
    }
    query_kwargs = {
        k: v for k, v in all_kwargs.items() if k in inspect.signature(query).parameters
    }
    result = query(get_spark_session(), options.data, **query_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=False)


def _run_load(options: argparse.Namespace) -> None:
    """Load new event and submission CSV files into typed tables."""
    landing = LandingZone(_get_output_folder(options)).load(_get_input_folders(options))
    landing.files().groupBy("log_name").count().show()


def _run_watch(options: argparse.Namespace) -> None:
    """Continuously load CSV files as they arrive, until stopped."""
    output = _get_output_folder(options)
    streams = (
        watch_folder(output.spark, path)
        for path in (options.events, options.submissions)
    )
    FileLoadStream(output).start(*streams, every=options.every).awaitTermination()


def _run_prepare(options: argparse.Namespace) -> None:
    """Build the training table, the user summary and their data quality checks from CSV files."""
    training_set_from_files(
        *_get_input_folders(options),
        _get_output_folder(options),
        _build_rules_from_files(options),
    ).show()


def _run_study(options: argparse.Namespace) -> None:
    """Tune and compare the three classifiers on CSV files."""
    inputs = (
        *_get_input_folders(options),
        _get_output_folder(options),
        _build_rules_from_files(options),
    )
    run_course_outcome_study(
        *inputs, validation=_build_validation_config(options)
    ).show(truncate=False)


def _score(options: argparse.Namespace) -> None:
    """Score the users in CSV files with a saved gradient-boosted tree model."""
    model = BoostingLearner().load(get_spark_session(), options.model)
    score_users_from_files(
        model,
        *_get_input_folders(options),
        _get_output_folder(options),
        _build_rules_from_files(options),
    ).show()


def _build_rules(
    options: argparse.Namespace, load_events: Callable[[], DataFrame]
) -> CourseRules:
    rules = CourseRules(
        **{rule.name: getattr(options, rule.name) for rule in fields(CourseRules)}
    )
    return (
        set_now_to_latest_event(load_events(), rules) if options.now_from_log else rules
    )


def _build_rules_from_files(options: argparse.Namespace) -> CourseRules:
    return _build_rules(options, lambda: read_csv_log(_get_input_folders(options)[0]))


def _build_validation_config(options: argparse.Namespace) -> Validation:
    return Validation(*(getattr(options, name) for name in Validation._fields))


def _get_input_folders(
    options: argparse.Namespace,
) -> tuple[FolderCsvSource, FolderCsvSource]:
    spark = get_spark_session()
    return (
        FolderCsvSource(spark, EVENTS, options.events),
        FolderCsvSource(spark, SUBMISSIONS, options.submissions),
    )


def _get_output_folder(options: argparse.Namespace) -> Folder:
    return Folder(get_spark_session(), options.output)


def _build_parser() -> argparse.ArgumentParser:
    rule_args = argparse.ArgumentParser(add_help=False)
    for rule in fields(CourseRules):
        flag = f"--{rule.name.replace('_', '-')}"
        rule_args.add_argument(
            flag, type=int, default=rule.default, help="default: %(default)s"
        )
    rule_args.add_argument(
        "--now-from-log", action="store_true", help="take now from the latest event"
    )

    validation_args = argparse.ArgumentParser(add_help=False)
    for name, default in Validation._field_defaults.items():
        flag = f"--{name.replace('_', '-')}"
        validation_args.add_argument(
            flag, type=type(default), default=default, help="for searches"
        )

    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument("--events", required=True, help="folder of event CSV files")
    file_args.add_argument(
        "--submissions", required=True, help="folder of submission CSV files"
    )
    file_args.add_argument(
        "--output", required=True, help="the job's folder; reuse it to resume"
    )

    parser = argparse.ArgumentParser(prog="coursewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_queries)
    query_parser = add_command("query", _query, rule_args, validation_args)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with the course's Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="the folder of a query that writes; reuse it to resume"
    )
    query_parser.add_argument(
        "--result", help="a new folder for the result; without it, show some rows"
    )
    add_command("load", _run_load, file_args)
    watch_parser = add_command("watch", _run_watch, file_args)
    watch_parser.add_argument(
        "--every", default="10 minutes", help="default: %(default)s"
    )
    add_command("prepare", _run_prepare, file_args, rule_args)
    add_command("study", _run_study, file_args, rule_args, validation_args)
    add_command("score", _score, file_args, rule_args).add_argument(
        "--model", required=True, help="model folder"
    )
    return parser
