"""Jobs that build the modelling input tables from raw data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from coursewatch.jobs.landing import snapshot_input_files
from coursewatch.operators.attendance import (
    daily_active_users,
    compute_event_time_range,
)
from coursewatch.operators.clock import warn_if_now_is_stale
from coursewatch.operators.features import training_set
from coursewatch.operators.gaps import gap_histogram, gap_quantiles, visit_gaps
from coursewatch.operators.quality import (
    completion_rate,
    early_window_check,
    outcome_counts,
    user_coverage,
)
from coursewatch.operators.summary import user_summary
from coursewatch.operators.users import action_histogram
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.deliveries import Delivery
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize

logger = logging.getLogger(__name__)


def build_validated_user_summary(
    events: DataFrame, submissions: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Build the user summary and log a warning if its users differ from the event log's."""
    summary = materialize(user_summary(events, submissions, rules))
    _warn_if_incomplete(user_coverage(summary))
    warn_if_now_is_stale(_get_latest_event_time(summary), rules)
    return summary


def absence_threshold_study(event_files: Delivery, output: Folder) -> DataFrame:
    """Compute statistics from event files for choosing an inactivity threshold.

    Writes daily active users, histograms of discovered steps and visit gaps, and gap quantiles.
    Returns the single-row ``overview`` table with the course's time range, user count, peak daily
    active users and the 90th and 95th percentiles of gaps.
    """
    events, _ = snapshot_input_files(output, event_files).logs()
    gaps = output.table("visit_gaps", lambda: visit_gaps(events))
    tables = output.tables(
        {
            "daily_active_users": lambda: daily_active_users(events),
            "action_histogram": lambda: action_histogram(events),
            "gap_histogram": lambda: gap_histogram(gaps),
            "gap_quantiles": lambda: gap_quantiles(gaps),
        }
    )

    def scalar_agg(table_name: str, agg_expr: Column) -> Column:
        return tables[table_name].agg(agg_expr).scalar()

    def get_quantile(percent: int) -> Column:
        return scalar_agg(
            "gap_quantiles", F.max(when(col("pct") == percent, col("gap_days")))
        )

    metrics = {
        "users": zeroifnull(scalar_agg("action_histogram", F.sum("users"))),
        "peak_daily_users": zeroifnull(
            scalar_agg("daily_active_users", F.max("active_users"))
        ),
        "gaps": scalar_agg("gap_quantiles", F.max("gaps")),
        "gap_q90": get_quantile(90),
        "gap_q95": get_quantile(95),
    }
    return output.table(
        "overview", lambda: compute_event_time_range(events).withColumns(metrics)
    )


def training_set_from_files(
    event_files: Delivery,
    submission_files: Delivery,
    output: Folder,
    rules: CourseRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the training set, user summary and data quality checks from the input files."""
    events, submissions = snapshot_input_files(
        output, event_files, submission_files
    ).logs()
    tables = output.tables(
        {
            "user_summary": lambda: user_summary(events, submissions, rules),
            "training_set": lambda: training_set(events, submissions, rules),
            "early_window_check": lambda: early_window_check(
                events, submissions, rules
            ),
        }
    )
    summary = tables["user_summary"]
    checks = output.tables(
        {
            "user_coverage": lambda: user_coverage(summary),
            "completion_rate": lambda: completion_rate(summary),
            "outcome_counts": lambda: outcome_counts(summary),
        }
    )
    _warn_if_incomplete(checks["user_coverage"])
    warn_if_now_is_stale(_get_latest_event_time(summary), rules)
    return tables["training_set"]


def _warn_if_incomplete(coverage: DataFrame) -> None:
    stats = coverage.first()
    if not stats.is_complete:
        logger.warning(
            "The summary holds %d users and the event log %d; %d have only submissions.",
            stats.summary_users,
            stats.event_users,
            stats.submission_only_users,
        )


def _get_latest_event_time(summary: DataFrame) -> int | None:
    return summary.agg(F.max("last_timestamp")).first()[0]
