"""Attendance, drop-out and completion analytics for online courses, on Spark."""

from coursewatch.rules import DEFAULT_RULES, CourseRules

__all__ = ["DEFAULT_RULES", "CourseRules"]
