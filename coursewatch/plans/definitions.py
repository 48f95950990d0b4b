"""Shared SQL definitions that the ``*_SQL`` constants build on."""

from dataclasses import asdict

from coursewatch.rules import DEFAULT_RULES, CourseRules

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _parse_csv_lines_sql(files_table: str, kind_column: str) -> str:
    def string_field(name: str) -> str:
        return f"nullif(fields[list_position(header, '{name}')], '')"

    def bigint_field(name: str, max_digits: int) -> str:
        is_valid = f"regexp_full_match({string_field(name)}, '[0-9]{{1,{max_digits}}}')"
        return f"CASE WHEN {is_valid} THEN try_cast({string_field(name)} AS BIGINT) END AS {name}"

    return rf"""
        WITH texts AS (
            SELECT file_name, list_filter(
                regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n|\r$'),
                lambda line: line <> '') AS lines
            FROM {files_table}),
        numbered AS (
            SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM texts),
        split AS (
            SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+')
                THEN list_transform(regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
                    lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) END AS fields
            FROM numbered),
        typed AS (
            SELECT file_name, line, len(fields) = len(header) AS fits, {bigint_field("user_id", 18)},
                {bigint_field("step_id", 18)}, {bigint_field("timestamp", 10)}, {string_field(kind_column)} AS {kind_column}
            FROM split JOIN (SELECT file_name, fields AS header FROM split WHERE n = 1)
                USING (file_name)
            WHERE n > 1)
        SELECT * EXCLUDE (fits), CASE WHEN fits IS NOT TRUE THEN 'malformed'
            WHEN user_id IS NULL OR timestamp IS NULL THEN 'incomplete'
            ELSE 'accepted' END AS verdict
        FROM typed"""


PARSED_EVENT_LINES = _parse_csv_lines_sql("event_files", "action")
PARSED_SUBMISSION_LINES = _parse_csv_lines_sql("submission_files", "submission_status")

STORED_LOGS = ("SELECT * FROM course_events", "SELECT * FROM course_submissions")


def _accepted_rows_sql(*parsed_line_queries: str) -> tuple[str, ...]:
    template = "SELECT * EXCLUDE (file_name, line, verdict) FROM ({}) WHERE verdict = 'accepted'"
    return tuple(map(template.format, parsed_line_queries))


def _union_with_stored_logs(log_queries: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(map("{} UNION ALL BY NAME {}".format, STORED_LOGS, log_queries))


INGESTED_LOGS = _accepted_rows_sql(PARSED_EVENT_LINES, PARSED_SUBMISSION_LINES)
STORED_AND_INGESTED_LOGS = _union_with_stored_logs(INGESTED_LOGS)
STORED_AND_LATER_LOGS = _union_with_stored_logs(
    _accepted_rows_sql(
        _parse_csv_lines_sql("later_event_files", "action"),
        _parse_csv_lines_sql("later_submission_files", "submission_status"),
    )
)

DATE_COLUMNS = "make_timestamp(timestamp * 1000000) AS date, CAST(date AS DATE) AS day"

_COMMON_CTES = """
visits AS (SELECT user_id, day, min(timestamp) AS timestamp FROM event_log GROUP BY ALL),
gaps AS (
    SELECT user_id, day, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY day) AS gap
    FROM visits QUALIFY gap IS NOT NULL),
users AS (
    SELECT user_id, min(timestamp) AS min_timestamp, max(timestamp) AS last_timestamp,
        count(step_id) FILTER (action = 'discovered') AS discovered,
        count(step_id) FILTER (action = 'viewed') AS viewed,
        count(step_id) FILTER (action = 'passed') AS passed,
        count(DISTINCT day) AS active_days,
        {now} - last_timestamp > {idle_seconds} AS is_gone_user,
        passed > {pass_threshold} AS passed_course
    FROM event_log GROUP BY user_id),
attempts AS (
    SELECT user_id, count(step_id) FILTER (submission_status = 'correct') AS correct,
        count(step_id) FILTER (submission_status = 'wrong') AS wrong,
        coalesce(correct / nullif(correct + wrong, 0), 0) AS correct_ratio,
        count(DISTINCT step_id) AS steps_tried, count(DISTINCT day) AS active_days
    FROM submission_log GROUP BY user_id),
summary AS (
    SELECT user_id, min_timestamp, coalesce(last_timestamp, 0) AS last_timestamp,
        coalesce(is_gone_user, false) AS is_gone_user, coalesce(correct, 0) AS correct,
        coalesce(wrong, 0) AS wrong, discovered, viewed, passed, users.active_days,
        coalesce(passed_course, false) AS passed_course
    FROM users FULL JOIN attempts USING (user_id)),
early_events AS (
    SELECT event_log.* FROM event_log JOIN users USING (user_id)
    WHERE timestamp - min_timestamp <= {window_seconds}),
early_submissions AS (
    SELECT submission_log.*, timestamp - min_timestamp AS seconds_since_start
    FROM submission_log JOIN users USING (user_id) WHERE seconds_since_start <= {window_seconds}),
features AS (
    SELECT users.user_id, count(DISTINCT day) AS days, count(DISTINCT step_id) AS steps_tried,
        count(step_id) FILTER (submission_status = 'correct') AS correct,
        count(step_id) FILTER (submission_status = 'wrong') AS wrong,
        coalesce(correct / nullif(correct + wrong, 0), 0) AS correct_ratio,
        (SELECT count(e.step_id) FROM early_events e
         WHERE e.user_id = users.user_id AND action = 'viewed') AS viewed
    FROM users LEFT JOIN early_submissions USING (user_id) GROUP BY users.user_id),
labelled AS (
    SELECT features.*, CAST(passed_course AS INT) AS label FROM features JOIN users USING (user_id)
    WHERE passed_course OR is_gone_user),
sides AS (
    SELECT *, md5('42:' || user_id) AS draw,
        row_number() OVER (ORDER BY draw, user_id) <= ceil(count(*) OVER () / 5) AS is_test
    FROM labelled),
holdout AS (SELECT * FROM sides WHERE is_test),
train AS (
    SELECT *, (row_number() OVER (PARTITION BY label ORDER BY draw, user_id) - 1)::INT % 10 AS fold
    FROM sides WHERE NOT is_test)"""


def with_log_ctes(
    query: str,
    log_queries: tuple[str, str] = STORED_LOGS,
    rules: CourseRules = DEFAULT_RULES,
) -> str:
    """Wrap a query with the ``event_log`` and ``submission_log`` CTEs and ``_COMMON_CTES``."""
    events_sql, submissions_sql = (
        f"SELECT *, {DATE_COLUMNS} FROM ({log_query}) WHERE user_id IS NOT NULL AND timestamp IS NOT NULL"
        for log_query in log_queries
    )
    return f"""
        WITH event_log AS ({events_sql}), submission_log AS ({submissions_sql}),
        {_COMMON_CTES.format(**asdict(rules))}
        SELECT * FROM ({query})"""


def build_histogram_sql(values_query: str, count_alias: str, unit: int = 1) -> str:
    """Build SQL for a histogram of a query's integer column ``x``, with ten equal-width bins."""
    return f"""
        WITH sample AS ({values_query}),
        bounds AS (
            SELECT min(x) AS lo, max(x) AS hi, if(lo = hi, 0.5::DOUBLE, 0) AS pad,
                lo / {unit} - pad AS low, hi / {unit} + pad AS high
            FROM sample HAVING count(*) > 0)
        SELECT bin::INT AS bin, low + bin * (high - low) / 10 AS bin_low,
            low + (bin + 1) * (high - low) / 10 AS bin_high,
            (SELECT count(*) FROM sample
             WHERE bin = if(lo = hi, 5, least(9, 10 * (x - lo) // (hi - lo)))) AS {count_alias}
        FROM (SELECT *, unnest(range(10)) AS bin FROM bounds)"""


def build_auc_sql(scored_table: str, by: str) -> str:
    """Build SQL for per-group ``roc_auc`` from ``label`` and ``score``, using mean ranks."""
    return f"""
        SELECT {by}, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
            (sum(label * mean_rank) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mean_rank
            FROM {scored_table} WHERE score IS NOT NULL)
        GROUP BY {by}"""
