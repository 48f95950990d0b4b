"""Derive the reference time ``now`` from the log, for logs that do not end at the default time."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.logs import filter_valid_rows

logger = logging.getLogger(__name__)


def set_now_to_latest_event(
    events: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> CourseRules:
    """Return the rules with ``now`` set to the latest valid event time, or unchanged if none."""
    return set_now_to_timestamp(
        filter_valid_rows(events).agg(F.max("timestamp")).first()[0], rules
    )


def set_now_to_timestamp(
    latest_timestamp: int | None, rules: CourseRules
) -> CourseRules:
    """Like :func:`set_now_to_latest_event`, but with a precomputed timestamp."""
    warn_if_now_is_stale(latest_timestamp, rules)
    return rules if latest_timestamp is None else replace(rules, now=latest_timestamp)


def warn_if_now_is_stale(latest_timestamp: int | None, rules: CourseRules) -> None:
    """Warn if the log extends past ``now``, since later users would never be marked inactive."""
    if latest_timestamp is not None and latest_timestamp > rules.now:
        logger.warning(
            "The log runs to %d, past the fixed now of %d", latest_timestamp, rules.now
        )
