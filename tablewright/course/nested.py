"""Jobs that process test score arrays and JSON documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import load, statements
from tablewright.functions import documents
from tablewright.operators.aggregates import ordered_string_agg

_KEEP_NULLS = {"ignoreNullFields": "false"}


def score_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each grade's test score array: size, selected elements and distinct values."""
    scores = F.col("test_scores")

    def format_array(values: Column) -> Column:
        return F.array_join(values.cast("array<string>"), ",", "?")

    return load(spark, data_dir, "gradebook").select(
        "grade_id",
        F.array_size(scores).alias("tests"),
        F.try_element_at(scores, F.lit(1)).alias("first_score"),
        F.try_element_at(scores, F.lit(-1)).alias("last_score"),
        format_array(F.slice(scores, 2, 3)).alias("middle_scores"),
        format_array(
            F.sort_array(F.array_except(scores, F.array(F.lit(None).cast("int"))))
        ).alias("distinct_scores"),
        F.array_contains(scores, 0).alias("has_zero"),
        F.nullifzero(F.array_position(scores, 10)).cast("int").alias("first_ten"),
    )


SCORE_LISTS_SQL = """
SELECT grade_id, len(s)::INT AS tests, s[1] AS first_score, s[-1] AS last_score,
       replace(replace((s[2:4]::VARCHAR)[2:-2], ' ', ''), 'NULL', '?') AS middle_scores,
       replace((list_sort(list_distinct(s))::VARCHAR)[2:-2], ' ', '') AS distinct_scores,
       CASE WHEN list_contains(s, 0) THEN true WHEN list_count(s) = len(s) THEN false END
           AS has_zero,
       list_position(s, 10)::INT AS first_ten
FROM (SELECT grade_id, test_scores AS s FROM gradebook)
"""


def scores_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode test scores into numbered rows; a grade without tests gets one null-padded row."""
    exploded_scores = F.posexplode_outer("test_scores").alias("test_no", "score")
    return (
        load(spark, data_dir, "gradebook")
        .select("grade_id", "exercise_id", exploded_scores)
        .withColumn("test_no", F.col("test_no") + 1)
    )


SCORES_BY_TEST_SQL = """
SELECT grade_id, exercise_id, generate_subscripts(test_scores, 1)::INT AS test_no,
       unnest(test_scores) AS score
FROM gradebook
UNION ALL
SELECT grade_id, exercise_id, NULL, NULL FROM gradebook WHERE coalesce(len(test_scores), 0) = 0
"""


def statement_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed fields from each statement's JSON details. Only those fields are shuffled."""
    log_df = load(spark, data_dir, "statement_log", "statement_id", "details")
    document = F.col("document")
    has_cached = F.when(
        document.isNotNull(), documents.variant_at(document, "$.cached").isNotNull()
    )
    fields_df = documents.with_json_object(log_df, "details", "document").select(
        "statement_id",
        document.isNotNull().alias("is_object"),
        documents.string_at(document, "$.plan.node").alias("node"),
        documents.int_at(document, "$.plan.workers").alias("workers"),
        documents.length_at(document, "$.relations").alias("relation_count"),
        documents.string_at(document, "$.relations[0]").alias("first_relation"),
        documents.boolean_at(document, "$.cached").alias("cached"),
        has_cached.alias("has_cached"),
    )
    return fields_df.distinct()


STATEMENT_DETAILS_SQL = """
WITH documents AS (
    SELECT DISTINCT statement_id,
           CASE WHEN json_valid(details) AND ltrim(details) LIKE '{%' THEN details END AS d
    FROM statement_log
), members AS (
    SELECT statement_id, d,
           list_reverse(json_keys(d)) AS k, list_reverse(json_extract(d, '$.*')) AS v,
           v[list_position(k, 'plan')] AS p, v[list_position(k, 'relations')] AS r,
           v[list_position(k, 'cached')] AS c,
           list_reverse(json_keys(p)) AS pk, list_reverse(json_extract(p, '$.*')) AS pv,
           pv[list_position(pk, 'node')] AS n, pv[list_position(pk, 'workers')] AS w
    FROM documents
)
SELECT statement_id, d IS NOT NULL AS is_object,
       CASE WHEN json_type(n) = 'VARCHAR' THEN n ->> '$' END AS node,
       CASE WHEN json_type(w) IN ('BIGINT', 'UBIGINT') THEN try_cast(w AS INT) END AS workers,
       CASE WHEN json_type(r) = 'ARRAY' THEN json_array_length(r)::INT END AS relation_count,
       CASE WHEN json_type(r, '$[0]') = 'VARCHAR' THEN r ->> '$[0]' END AS first_relation,
       CASE WHEN json_type(c) = 'BOOLEAN' THEN c::BOOLEAN END AS cached,
       list_contains(k, 'cached') AS has_cached
FROM members
"""


def statement_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all settings in each statement's JSON details into name-value rows."""
    # The key can only be present if the JSON contains it literally or uses a Unicode escape.
    may_have_settings = F.col("details").contains('"settings"') | F.col(
        "details"
    ).contains("\\u")
    log_df = statements(spark, data_dir, "details").where(may_have_settings)
    return documents.expand_members(log_df, "details", "settings").selectExpr(
        "statement_id", "key AS setting_name", "value AS setting_value"
    )


STATEMENT_SETTINGS_SQL = """
WITH documents AS (
    SELECT DISTINCT statement_id, CASE WHEN json_valid(details) THEN details END AS d
    FROM statement_log
), settings AS (
    SELECT statement_id, list_reverse(json_extract(d, '$.*'))[
               list_position(list_reverse(json_keys(d)), 'settings')] AS s
    FROM documents
), members AS (
    SELECT statement_id, unnest(json_keys(s)) AS setting_name,
           unnest(json_extract_string(s, '$.*')) AS setting_value,
           generate_subscripts(json_keys(s), 1) AS position
    FROM settings
)
SELECT statement_id, setting_name, setting_value
FROM members
QUALIFY row_number() OVER (PARTITION BY statement_id, setting_name ORDER BY position DESC) = 1
"""


def transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON document per learner with their account and all their grades."""
    grade_json = F.to_json(F.struct("grade_id", "exercise_id", "points"), _KEEP_NULLS)
    gradebook_df = load(spark, data_dir, "gradebook").where(
        F.col("learner_id").isNotNull()
    )
    grades_df = ordered_string_agg(
        gradebook_df, ["learner_id"], ["grade_id"], {"grades": grade_json}
    )
    account_json = F.to_json(
        F.struct("login", "full_name", "is_active", "skills", "workstation"),
        _KEEP_NULLS,
    )
    json_prefix = F.regexp_replace(account_json, r"\}\z", "")
    transcript_json = F.concat_ws(
        "", json_prefix, F.lit(',"grades":['), "grades", F.lit("]}")
    )
    return (
        load(spark, data_dir, "learners")
        .join(grades_df, "learner_id", "left")
        .select("learner_id", transcript_json.alias("transcript"))
    )


TRANSCRIPTS_SQL = """
SELECT learner_id,
       to_json({login: login, full_name: full_name, is_active: is_active, skills: skills,
                workstation: workstation, grades: coalesce(grades, [])})::VARCHAR AS transcript
FROM learners LEFT JOIN (
    SELECT learner_id, list({grade_id: grade_id, exercise_id: exercise_id, points: points}
                            ORDER BY grade_id) AS grades
    FROM gradebook
    GROUP BY learner_id) USING (learner_id)
"""
