"""Business rules for deriving a user's outcome from their activity."""

from dataclasses import dataclass

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


@dataclass(frozen=True)
class CourseRules:
    """Thresholds shared by every job. Times are epoch seconds and durations are seconds.

    Attributes:
        now: Reference time for measuring inactivity. It is configured rather than read from the
            wall clock so that reruns are deterministic. Defaults to the end of the course logs,
            2018-05-19 23:33:31 UTC; ``operators.clock.set_now_to_latest_event`` derives it from
            a log.
        idle_seconds: A user whose latest event is strictly older than this has dropped out.
        pass_threshold: A user with strictly more ``passed`` events than this has completed.
        window_seconds: Length of the feature window after a user's first event, end inclusive.
    """

    now: int = 1_526_772_811
    idle_seconds: int = 30 * SECONDS_PER_DAY
    pass_threshold: int = 170
    window_seconds: int = 3 * SECONDS_PER_DAY

    def __post_init__(self) -> None:
        if self.idle_seconds <= 0:
            raise ValueError("idle_seconds must be positive")
        if self.pass_threshold < 0 or self.window_seconds < 0:
            raise ValueError("pass_threshold and window_seconds must not be negative")


DEFAULT_RULES = CourseRules()
