"""Row-level jobs: filters, casts and derived columns using only built-in expressions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import load, statements
from tablewright.functions import casts, numbers, text, times
from tablewright.functions.text import WHITESPACE_PATTERN
from tablewright.operators.skew import salted_join

LOCAL_TIME_PATTERN = "dd.MM.yyyy HH:mm"


def unfinished_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with no recorded end time, using only a four-column scan."""
    sessions = load(spark, data_dir, "db_sessions")
    return sessions.where("closed_at IS NULL").select(
        "session_id", "learner_id", "opened_at"
    )


UNFINISHED_SESSIONS_SQL = """
SELECT session_id, learner_id, opened_at FROM db_sessions WHERE closed_at IS NULL
"""


def slow_or_aborted(
    spark: SparkSession, data_dir: str, since: str = "2024-03-01"
) -> DataFrame:
    """Return slow, cancelled or deadlocked statements, excluding transaction control."""
    columns = ["learner_id", "started_at", "command_tag", "error_code", "duration_us"]
    is_slow = F.col("duration_us").between(100_000, 600_000_000)
    is_aborted = F.col("error_code").isin("57014", "40P01")
    return statements(spark, data_dir, *columns).where(
        (F.col("started_at") >= times.timestamp_literal(since))
        & (is_slow | is_aborted)
        & ~F.col("command_tag").isin("BEGIN", "COMMIT", "ROLLBACK")
    )


SLOW_OR_ABORTED_SQL = """
SELECT DISTINCT statement_id, learner_id, started_at, command_tag, error_code, duration_us
FROM statement_log
WHERE started_at >= '2024-03-01'
  AND (duration_us BETWEEN 100000 AND 600000000 OR error_code IN ('57014', '40P01'))
  AND command_tag NOT IN ('BEGIN', 'COMMIT', 'ROLLBACK')
"""


def block_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the blocks accessed by each statement, flagging 32-bit overflow instead of wrapping."""
    bigint_total = F.col("blocks_hit").cast("bigint") + F.col("blocks_read")
    fits_int32 = bigint_total.between(-(2**31), 2**31 - 1)
    return statements(spark, data_dir, "blocks_hit", "blocks_read").select(
        "statement_id",
        F.when(fits_int32, bigint_total).cast("int").alias("total_blocks"),
        bigint_total.alias("wide_total"),
        fits_int32.eqNullSafe(False).alias("overflowed"),
    )


BLOCK_TOTALS_SQL = """
SELECT statement_id, try_cast(wide_total AS INT) AS total_blocks, wide_total,
       wide_total IS NOT NULL AND total_blocks IS NULL AS overflowed
FROM (SELECT DISTINCT statement_id, blocks_hit::BIGINT + blocks_read AS wide_total
      FROM statement_log)
"""


def typed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each learner's answer as an integer, a decimal number, a date and a boolean."""
    answer = F.trim("typed_value")
    return load(spark, data_dir, "gradebook").select(
        "grade_id",
        casts.to_integer(answer).alias("as_int"),
        casts.to_decimal(answer, 12, 2).cast("double").alias("as_number"),
        casts.to_date(answer).alias("as_date"),
        casts.to_boolean(answer, ("t", "true", "yes"), ("f", "false", "no")).alias(
            "as_bool"
        ),
        F.col("points").cast("string").alias("points_text"),
    )


TYPED_ANSWERS_SQL = r"""
SELECT grade_id,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN try_cast(v AS INT) END AS as_int,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') AND abs(d) < 10000000000
            THEN d::DOUBLE END AS as_number,
       CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND v NOT LIKE '0000%'
            THEN try_cast(v AS DATE) END AS as_date,
       CASE WHEN lower(v) IN ('t', 'true', 'yes') THEN true
            WHEN lower(v) IN ('f', 'false', 'no') THEN false END AS as_bool,
       points::VARCHAR AS points_text
FROM (SELECT *, trim(typed_value, ' ') AS v, try_cast(v AS DECIMAL(30, 2)) AS d FROM gradebook)
"""


def grade_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's band and totals, with explicit null handling."""
    points = F.col("points")
    band = (
        F.when(points.isNull(), "missing")
        .when(~points.between(0, 100), "invalid")
        .when(points >= 85, "high")
        .when(points >= 60, "middle")
        .otherwise("low")
    )
    return load(spark, data_dir, "gradebook").select(
        "grade_id",
        band.alias("band"),
        (F.zeroifnull(points).cast("bigint") + F.zeroifnull("bonus")).alias("total"),
        F.nullifzero("attempts").alias("tries"),
        (~F.col("status").eqNullSafe("graded")).alias("not_final"),
        F.greatest("points", "bonus").alias("larger"),
        F.least("points", "bonus").alias("smaller"),
    )


GRADE_BANDS_SQL = """
SELECT grade_id,
       CASE WHEN points IS NULL THEN 'missing' WHEN points < 0 OR points > 100 THEN 'invalid'
            WHEN points >= 85 THEN 'high' WHEN points >= 60 THEN 'middle' ELSE 'low' END AS band,
       coalesce(points, 0)::BIGINT + coalesce(bonus, 0) AS total, nullif(attempts, 0) AS tries,
       status IS DISTINCT FROM 'graded' AS not_final, greatest(points, bonus) AS larger,
       least(points, bonus) AS smaller
FROM gradebook
"""


def grade_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quotients, rounded values, roots and logarithms per grade; null where undefined."""
    points = F.col("points").cast("bigint")
    attempts = F.nullifzero("attempts")
    return load(spark, data_dir, "gradebook").select(
        "grade_id",
        (points / attempts).alias("per_attempt"),
        numbers.quotient(points, attempts).alias("quotient"),
        (points % attempts).alias("remainder"),
        F.round(F.col("points") * F.col("weight"), 1).cast("double").alias("weighted"),
        numbers.floor_to_multiple(points, 10).alias("tens_below"),
        numbers.ceil_to_multiple(points, 10).alias("tens_above"),
        F.abs(points - 60).alias("distance"),
        F.when(points >= 0, 10 * F.sqrt(points)).alias("curved"),
        F.ln(points).alias("log_points"),
        F.pow(points / 100, 2).alias("squared"),
    )


GRADE_ARITHMETIC_SQL = """
SELECT grade_id, p / a AS per_attempt, p // a AS quotient, p - a * (p // a) AS remainder,
       round(p * weight, 1)::DOUBLE AS weighted, floor(p / 10)::BIGINT * 10 AS tens_below,
       ceil(p / 10)::BIGINT * 10 AS tens_above, abs(p - 60) AS distance,
       CASE WHEN p >= 0 THEN 10 * sqrt(p) END AS curved,
       CASE WHEN p > 0 THEN ln(p) END AS log_points, power(p / 100, 2) AS squared
FROM (SELECT *, points::BIGINT AS p, nullif(attempts, 0) AS a FROM gradebook)
"""


def script_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check submitted scripts against the naming convention and flag SQL anti-patterns."""
    path, body = F.col("file_path"), F.col("body")
    delete_all_pattern = rf"(?i)delete{WHITESPACE_PATTERN}++from{WHITESPACE_PATTERN}++[\w.]++{WHITESPACE_PATTERN}*+(?:;|\z)"
    return load(spark, data_dir, "script_files").select(
        "file_id",
        path.rlike(r"(?i)\.sql\z").alias("is_sql"),
        path.like(r"answers/task\___.sql").alias("standard_name"),
        body.contains("%").alias("has_percent"),
        body.rlike(rf"(?i)select{WHITESPACE_PATTERN}++\*").alias("selects_all"),
        body.rlike(delete_all_pattern).alias("unguarded_delete"),
    )


SCRIPT_FLAGS_SQL = r"""
SELECT file_id, regexp_matches(file_path, '\.[sS][qQ][lL]$') AS is_sql,
       regexp_full_match(file_path, '(?s)answers/task_..\.sql') AS standard_name,
       contains(body, '%') AS has_percent,
       regexp_matches(lowered, 'select[ \t\r\n]+\*') AS selects_all,
       regexp_matches(lowered, 'delete[ \t\r\n]+from[ \t\r\n]+[a-z0-9_.]+[ \t\r\n]*(;|$)')
           AS unguarded_delete
FROM (SELECT *, translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                    AS lowered
      FROM script_files)
"""


def script_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each script's tables and first number, mask its digits and count its statements."""
    table_regex = rf"(?i)(?<!\w)(?:from|join|into){WHITESPACE_PATTERN}++([\w.]++)"
    return load(spark, data_dir, "script_files").select(
        "file_id",
        F.array_join(F.regexp_extract_all("body", F.lit(table_regex)), ",").alias(
            "mentions"
        ),
        F.regexp_substr("body", F.lit("[0-9]+")).alias("first_number"),
        F.regexp_replace("body", "[0-9]+", "#").alias("masked"),
        F.regexp_count("body", F.lit(r"[^; \t\r\n][^;]*+")).alias("pieces"),
    )


SCRIPT_CONTENTS_SQL = r"""
SELECT file_id,
       CASE WHEN body IS NOT NULL THEN coalesce(array_to_string(regexp_extract_all(
           body, '\b(?i:from|join|into)[ \t\r\n]+([\w.]+)', 1), ','), '') END AS mentions,
       nullif(regexp_extract(body, '[0-9]+'), '') AS first_number,
       regexp_replace(body, '[0-9]+', '#', 'g') AS masked,
       len([p FOR p IN string_split(body, ';') IF regexp_matches(p, '[^ \t\r\n]')])::INT AS pieces
FROM script_files
"""


def account_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each learner's normalised name, email domain, label, badge and login hash."""
    name, login = F.col("clean_name"), F.col("login")
    email_parts = F.split("email", "@")
    domain = F.when(F.array_size(email_parts) == 2, F.trim(F.get(email_parts, 1)))
    return (
        load(spark, data_dir, "learners")
        .withColumn("clean_name", text.collapse_spaces(F.col("full_name")))
        .select(
            "learner_id",
            name,
            F.length(name).alias("name_length"),
            text.unicode_lower(name).alias("name_lower"),
            text.unicode_upper(F.substring(name, 1, 1)).alias("initial_letter"),
            text.unicode_lower(domain).alias("email_domain"),
            F.concat_ws("/", "cohort", login).alias("label"),
            F.lpad(login, 16, ".").alias("badge"),
            F.md5(login).alias("login_hash"),
        )
    )


ACCOUNT_LABELS_SQL = r"""
SELECT learner_id, trim(regexp_replace(full_name, '[ \t\x{A0}]+', ' ', 'g'), ' ') AS clean_name,
       length(clean_name)::INT AS name_length, lower(clean_name) AS name_lower,
       upper(left(clean_name, 1)) AS initial_letter,
       CASE WHEN len(string_split(email, '@')) = 2
            THEN lower(trim(split_part(email, '@', 2), ' ')) END AS email_domain,
       concat_ws('/', cohort, login) AS label, lpad(left(login, 16), 16, '.') AS badge,
       md5(login) AS login_hash
FROM learners
"""


def session_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each session's calendar fields, start time plus one month, and duration."""
    opened_at = F.col("opened_at")
    closed_at = F.col("closed_at")
    open_date = opened_at.cast("date")
    return load(spark, data_dir, "db_sessions").select(
        "session_id",
        times.floor_time(opened_at, timedelta(hours=1)).alias("hour_start"),
        times.week_start(opened_at).alias("week_start"),
        F.weekofyear(open_date).alias("iso_week"),
        (F.dayofweek(open_date) - 1).alias("weekday_no"),
        (opened_at + F.expr("INTERVAL '1' MONTH")).alias("month_later"),
        times.micros_between(opened_at, closed_at).alias("length_us"),
        F.datediff(closed_at.cast("date"), open_date).alias("days_crossed"),
    )


SESSION_CALENDAR_SQL = """
SELECT session_id, date_trunc('hour', opened_at) AS hour_start,
       date_trunc('week', opened_at)::DATE AS week_start, week(opened_at)::INT AS iso_week,
       dayofweek(opened_at)::INT AS weekday_no, opened_at + INTERVAL 1 MONTH AS month_later,
       epoch_us(closed_at) - epoch_us(opened_at) AS length_us,
       (closed_at::DATE - opened_at::DATE)::INT AS days_crossed
FROM db_sessions
"""


def local_session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert session start times to the learner's time zone, or UTC if missing or invalid."""
    learners = load(spark, data_dir, "learners", "learner_id", "time_zone")
    valid_zones = learners.where(times.is_zone_name(spark, "time_zone"))
    sessions = load(spark, data_dir, "db_sessions")
    opened_at = F.col("opened_at")
    local_at = F.col("local_at")
    offset_minutes = numbers.quotient(
        times.micros_between(opened_at, local_at), F.lit(60_000_000)
    )
    return (
        salted_join(
            sessions, valid_zones, ["learner_id"], "left", identity=["session_id"]
        )
        .withColumn("zone_name", F.coalesce("time_zone", F.lit("UTC")))
        .withColumn("local_at", times.utc_to_zone(opened_at, F.col("zone_name")))
        .withColumn("local_text", times.format_time(local_at, LOCAL_TIME_PATTERN))
        .select(
            "session_id",
            "zone_name",
            "local_at",
            offset_minutes.cast("int").alias("offset_minutes"),
            "local_text",
            F.to_timestamp_ntz("local_text", F.lit(LOCAL_TIME_PATTERN)).alias(
                "parsed_at"
            ),
        )
    )


LOCAL_SESSION_STARTS_SQL = """
SELECT session_id, coalesce(z.name, 'UTC') AS zone_name,
       timezone(zone_name, timezone('UTC', opened_at)) AS local_at,
       ((epoch_us(local_at) - epoch_us(opened_at)) // 60000000)::INT AS offset_minutes,
       strftime(local_at, '%d.%m.%Y %H:%M') AS local_text,
       date_trunc('minute', local_at) AS parsed_at
FROM db_sessions
LEFT JOIN learners USING (learner_id)
LEFT JOIN pg_timezone_names() z ON z.name = time_zone
"""
