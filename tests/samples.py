"""Test data generators. All rows, including the malformed ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from coursewatch.rules import SECONDS_PER_DAY, DEFAULT_RULES

NOW = DEFAULT_RULES.now
START = 1_500_000_000

# Boundary cases for the thresholds in the default rules.
EDGE_EVENTS = [
    (1, 1, START, "discovered"),
    (1, 1, START + 10, "viewed"),
    (1, 2, START + 3 * SECONDS_PER_DAY, "viewed"),
    (1, 3, START + 3 * SECONDS_PER_DAY + 1, "viewed"),
    *[(1, 3, START + 388_800, "passed")] * 171,
    (2, 1, START, "viewed"),
    *[(2, 1, START + SECONDS_PER_DAY, "passed")] * 170,
    (3, 1, NOW - 30 * SECONDS_PER_DAY, "viewed"),
    (4, 1, NOW - 30 * SECONDS_PER_DAY - 1, "discovered"),
    (4, None, NOW - 30 * SECONDS_PER_DAY - 1, "viewed"),
    *[(5, 9, NOW, "passed")] * 171,
    (None, 1, START, "viewed"),
    (1, 1, None, "viewed"),
]
EDGE_SUBMISSIONS = [
    (1, 1, START - 50, "wrong"),
    (1, 1, START + 20, "correct"),
    (1, 2, START + 3 * SECONDS_PER_DAY, "correct"),
    (1, 3, START + 3 * SECONDS_PER_DAY + 1, "wrong"),
    *[(5, 9, NOW, "wrong")] * 2,
    (6, 1, START, "correct"),
]


def make_separable_users(count: int = 600) -> list[tuple]:
    """Build a training set where the label is 1 if and only if a user has 12+ correct answers."""
    rows = []
    for user_id in range(count):
        correct, wrong = user_id % 20, user_id % 7
        ratio = correct / (correct + wrong) if correct else 0.0
        days = 1 + user_id % 3
        steps = correct + user_id % 2
        viewed = user_id % 11
        rows.append(
            (user_id, days, steps, correct, wrong, ratio, viewed, int(correct >= 12))
        )
    return rows


def make_noisy_users(count: int, seed: int = 1) -> list[tuple]:
    """Build a weak-signal training set with outliers and all-zero features for a third of users."""
    rng = random.Random(seed)
    rows = []
    for user_id in rng.sample(range(10**12), count):
        max_value = rng.choices([0, 4, 12, 5000], [33, 45, 20, 2])[0]
        days, steps, correct, wrong, viewed = (
            rng.randint(0, max_value) for _ in range(5)
        )
        ratio = correct / (correct + wrong) if correct else 0.0
        label = int(rng.random() < 0.1 + min(correct, 8) / 10)
        rows.append((user_id, days % 4, steps, correct, wrong, ratio, viewed, label))
    return rows


def arrival_time(minutes: int) -> datetime:
    return datetime(2018, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_edge_case_dataset(seed: int = 7, planted: int = 0) -> dict[str, list[tuple]]:
    """Build all tables with nulls, duplicates, misspellings, outlier timestamps and a hot key.

    The logs and the files each get ``planted`` extra users based on :func:`make_separable_users`.
    """
    rng = random.Random(seed)
    events, submissions = _make_edge_case_logs(rng, range(10, 90))
    late_events, late_submissions = _make_edge_case_logs(rng, range(80, 150))
    _append_separable_users(events, submissions, planted, first_id=1_000)
    _append_separable_users(late_events, late_submissions, planted, first_id=5_000)
    return {
        "course_events": EDGE_EVENTS + events,
        "course_submissions": EDGE_SUBMISSIONS + submissions,
        "event_files": _to_csv_files(
            rng, "action", [*late_events, (4, 1, NOW, "x"), (6, 1, 5, "")]
        ),
        "submission_files": _to_csv_files(rng, "submission_status", late_submissions),
        "past_scores": _make_edge_case_scores(rng),
        **_make_later_files(rng),
    }


def _make_later_files(rng: random.Random) -> dict[str, list[tuple]]:
    """Build files dated up to a year later. Some are truncated in the middle of a CRLF."""
    tables = {}
    kind_columns = {
        "later_event_files": "action",
        "later_submission_files": "submission_status",
    }
    for (name, kind_column), rows in zip(
        kind_columns.items(), _make_edge_case_logs(rng, range(70, 120))
    ):
        shifted_rows = [
            (user_id, step_id, ts and ts + 365 * SECONDS_PER_DAY, kind)
            for user_id, step_id, ts, kind in rows
        ]
        truncated_file = (
            "cut.csv",
            arrival_time(9),
            f"user_id,timestamp\r\n3,{NOW + 420 * SECONDS_PER_DAY}\r",
        )
        tables[name] = [*_to_csv_files(rng, kind_column, shifted_rows), truncated_file]
    return tables


def _append_separable_users(
    events: list[tuple], submissions: list[tuple], count: int, first_id: int
) -> None:
    for index, _, _, correct, wrong, _, viewed, label in make_separable_users(count):
        user_id, start = first_id + index, 1_460_000_000 + index * 66_000_000 // count
        actions = ["discovered"] + ["viewed"] * viewed + ["passed"] * 171 * label
        statuses = ["correct"] * correct + ["wrong"] * wrong
        events += [
            (user_id, step_id, start + step_id, kind)
            for step_id, kind in enumerate(actions)
        ]
        submissions += [
            (user_id, step_id, start + step_id, kind)
            for step_id, kind in enumerate(statuses)
        ]


def _make_edge_case_logs(
    rng: random.Random, users: range
) -> tuple[list[tuple], list[tuple]]:
    actions = ["viewed"] * 4 + [
        "discovered",
        "passed",
        "Viewed",
        "passed ",
        'a,"b"',
        "",
        None,
    ]
    statuses = ["correct", "wrong"] * 3 + ["Correct", "pending", "", None]
    offsets = [
        0,
        0,
        1,
        3600,
        SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY,
        3 * SECONDS_PER_DAY,
        3 * SECONDS_PER_DAY + 1,
        7 * SECONDS_PER_DAY,
        37 * SECONDS_PER_DAY,
        67 * SECONDS_PER_DAY + 1,
    ]
    events, submissions = [], []
    for user in users:
        start = rng.choice(
            [
                -SECONDS_PER_DAY - 1,
                999_999_990,
                NOW - 68 * SECONDS_PER_DAY,
                NOW - SECONDS_PER_DAY,
                *[None] * 8,
            ]
        )
        start = start or rng.randrange(1_460_000_000, 1_515_000_000)
        user_id = user + 2**40 * (user % 5 == 0)
        for rows, kinds, lead_days in (
            (events, actions, 0),
            (submissions, statuses, 9),
        ):
            for _ in range(rng.randint(0, 12)):
                ts = (
                    start
                    + rng.choice(offsets)
                    - rng.choice([0, 0, 0, lead_days * SECONDS_PER_DAY])
                )
                row = (user_id, rng.choice([1, 2, 3, 4, None]), ts, rng.choice(kinds))
                rows += [row] * rng.choice([1, 1, 1, 2])
        if user % 3 == 0:
            passes = range(rng.choice([169, 170, 171, 171, 180]))
            num_steps = 110 if user % 2 else 200
            events += [(user_id, n % num_steps, start + 9, "passed") for n in passes]
    events += [(7, 1, START, "viewed")] * (len(events) // 2)
    submissions += [(7, 1, START, "wrong")] * (len(submissions) // 2)
    for rows in (events, submissions):
        rows += [
            (None, None, None, None),
            (None, 1, START, "viewed"),
            (8, 1, None, "correct"),
        ]
        rng.shuffle(rows)
    return events, submissions


def _to_csv_files(
    rng: random.Random, kind_column: str, rows: list[tuple], num_files: int = 6
) -> list[tuple]:
    columns = ["user_id", "step_id", "timestamp", kind_column, "device"]
    invalid_lines = [
        "",
        "1,2",
        '1,2,3,"open,x',
        '1,2,3,a"b,x',
        "1,2,3,4,5,6",
        "x,x,x,x,x",
        " ",
    ]
    files = [
        ("empty.csv", arrival_time(0), ""),
        ("header.csv", arrival_time(1), ",".join(columns)),
    ]
    for file_index in range(num_files):
        column_order = rng.sample(range(5), 5)
        records = [columns, *((*row, "télé") for row in rows[file_index::num_files])]
        lines = [
            ",".join(_format_csv_field(r[n], file_index % 3 == 0) for n in column_order)
            for r in records
        ]
        line_ending = rng.choice(["\n", "\r\n"])
        text = line_ending.join([*lines, *invalid_lines, lines[0]]) + rng.choice(
            ["", line_ending]
        )
        bom = "\N{BYTE ORDER MARK}" * (file_index % 2)
        files.append(
            (f"part {file_index}+é.csv", arrival_time(file_index // 2), bom + text)
        )
    return files


def _format_csv_field(value, always_quoted: bool) -> str:
    text = "" if value is None else str(value)
    if always_quoted or '"' in text or "," in text:
        return '"' + text.replace('"', '""') + '"'
    return text


def _make_edge_case_scores(rng: random.Random) -> list[tuple]:
    scorers = {
        "fine": rng.random,
        "Fine": lambda: rng.choice([0.0, 0.25, 0.5, 0.75, 1.0]),
        "crowded": lambda: rng.choice([0.3, 0.3 + rng.random() * 1e-9]),
        "flat": lambda: 0.18,
        "broken": lambda: rng.choice([None, -1.0, 55.0, float("nan"), 0.9]),
        None: rng.random,
    }
    rows = [
        (rng.randrange(60), model, rng.choice([0, 0, 0, 1, 1, 2, None]), score_fn())
        for model, score_fn in scorers.items()
        for _ in range(120)
    ]
    single_class_rows = [
        (1, "failures", 0, 0.2),
        (2, "failures", 0, 0.1),
        (1, "successes", 1, 0.9),
    ]
    return [*rows, *rows[::9], *single_class_rows, (1, "nothing valid", 1, 1.5)]
