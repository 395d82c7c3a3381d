"""Course database administration: scripted changes, constraints, backups and account merging."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import (
    SQL_DIR,
    load,
    open_database,
    open_store,
    resolve_output_folder,
)
from tablewright.functions.text import ascii_lower
from tablewright.operators.entities import find_survivors, remap_references
from tablewright.plans.scripts import ScriptError, run_scripts
from tablewright.storage.dumps import dump_database, restore_database
from tablewright.storage.integrity import ConstraintError
from tablewright.storage.scratch import stage
from tablewright.storage.store import Replace


def tidy_grades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run SQL scripts to normalise statuses, archive void grades and recount draft attempts."""
    database = open_database(spark, "tidy", output_dir)
    if "grades" not in database:
        database.save({"grades": load(spark, data_dir, "gradebook")})
    run_scripts(database, f"file:{SQL_DIR}/tidy_grades", data_dir)
    return database.in_new_session().sql("""
        SELECT grade_id, 'grades' AS stored_in, points, attempts, status FROM grades
        UNION ALL
        SELECT grade_id, 'archive', points, attempts, status FROM archive
    """)


TIDY_GRADES_SQL = """
SELECT grade_id, if(clean = 'void', 'archive', 'grades') AS stored_in, points,
       if(clean = 'draft' AND hand_ins > 0, hand_ins, attempts)::INT AS attempts, clean AS status
FROM (SELECT *, translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                          'abcdefghijklmnopqrstuvwxyz') AS clean FROM gradebook)
LEFT JOIN (SELECT learner_id, exercise_id, count(*) AS hand_ins FROM script_files GROUP BY ALL)
     USING (learner_id, exercise_id)
"""


def best_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run scripts to upsert each account's best mark per exercise, then delete inactive accounts.

    Deleting an account cascades to its marks and sets mentor references to null. Returns the
    stored accounts with their marks; an account with no marks has one row with null mark columns.
    """
    database = open_database(spark, "marks", output_dir)
    return run_scripts(database, f"file:{SQL_DIR}/best_marks", data_dir, restart=True)


BEST_MARKS_SQL = """
WITH accounts AS (FROM learners WHERE is_active IS NOT false), marks AS (
    SELECT learner_id, exercise_id, points, status = 'graded' AS is_final
    FROM gradebook
    WHERE status IN ('graded', 'draft', 'appealed') AND exercise_id IS NOT NULL
      AND points BETWEEN 0 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY learner_id, exercise_id ORDER BY points DESC, status = 'graded' DESC) = 1
)
SELECT own.learner_id, mentor.learner_id AS mentor_id, exercise_id, points, is_final
FROM accounts own
LEFT JOIN accounts mentor ON mentor.learner_id = own.mentor_id
LEFT JOIN marks ON marks.learner_id = own.learner_id
"""


def guarded_writes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run five write scripts on a new constrained table; report violations and totals for each."""
    database = open_database(spark, "guarded", output_dir)
    script_dir = SQL_DIR / "guarded_grades"
    run_scripts(database, f"file:{script_dir}/schema.sql", data_dir)
    reports = []
    for write_no, script in enumerate(
        sorted((script_dir / "writes").glob("*.sql")), start=1
    ):
        violations = {}
        try:
            run_scripts(database, f"file:{script}")
        except ScriptError as error:
            if not isinstance(error.__cause__, ConstraintError):
                raise
            violations = error.__cause__.violations
        metrics = {
            rule.name: violations.get(rule.name, 0) for rule in database.constraints()
        }
        totals_sql = (
            "SELECT count(*) AS stored_rows, sum(points) AS total_points FROM grades"
        )
        metrics |= database.sql(totals_sql).first().asDict()
        reports.append(
            F.struct(
                F.lit(write_no).alias("write_no"),
                F.lit(not violations).alias("accepted"),
                *[
                    F.lit(value).cast("bigint").alias(name)
                    for name, value in metrics.items()
                ],
            )
        )
    return spark.range(1).select(F.inline(F.array(*reports)))


GUARDED_WRITES_SQL = """
WITH sound AS (
    FROM gradebook SEMI JOIN learners USING (learner_id)
    WHERE exercise_id IS NOT NULL AND coalesce(points, 0) BETWEEN 0 AND 100
    QUALIFY grade_id = min(grade_id) OVER (PARTITION BY learner_id, exercise_id)
), third AS (
    SELECT * REPLACE (points + if(max(points) OVER () > 95, 0, 5) AS points) FROM sound
), fourth AS (
    SELECT * REPLACE (points + if(points > 95, 0, 5) AS points) FROM third
), tried AS (
    SELECT 1 AS write_no, * FROM sound UNION ALL SELECT 2, * FROM gradebook
    UNION ALL SELECT 3, * REPLACE (points + 5 AS points) FROM sound
    UNION ALL SELECT unnest([4, 5]), * FROM fourth
), stored AS (
    SELECT unnest([1, 2]) AS write_no, points FROM sound UNION ALL SELECT 3, points FROM third
    UNION ALL SELECT unnest([4, 5]), points FROM fourth
), flags AS (
    SELECT write_no, t.learner_id IS NULL OR exercise_id IS NULL AS a,
           points NOT BETWEEN 0 AND 100 AS b,
           NOT a AND count(*) OVER (PARTITION BY write_no, t.learner_id, exercise_id) > 1 AS c,
           t.learner_id IS NOT NULL AND (login IS NULL OR write_no = 5 AND NOT is_active) AS d
    FROM tried t LEFT JOIN learners l ON l.learner_id = t.learner_id
)
SELECT write_no, count(*) FILTER (a OR b OR c OR d) = 0 AS accepted,
       count(*) FILTER (a) AS missing, count(*) FILTER (b) AS out_of_range,
       count(*) FILTER (c) AS duplicated, count(*) FILTER (d) AS orphaned,
       (SELECT count(*) FROM stored s WHERE s.write_no = w.write_no) AS stored_rows,
       (SELECT sum(points)::BIGINT FROM stored s WHERE s.write_no = w.write_no) AS total_points
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS write_no) w LEFT JOIN flags USING (write_no)
GROUP BY w.write_no
"""


def move_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dump and reset a database, restore it to a new location and return its learner overview."""
    folder = resolve_output_folder(spark, output_dir).new_folder("move_")
    original = open_database(spark, "original", f"{folder}/original")
    tables = ("learners", "gradebook", "statement_log")
    original.save({table: load(spark, data_dir, table) for table in tables})
    run_scripts(original, f"file:{SQL_DIR}/learner_overview.sql")
    dump_database(original, folder / "dump")
    original.reset()

    restored = open_database(spark.newSession(), "restored", f"{folder}/restored")
    restore_database(restored, folder / "dump")
    return spark.table(restored.qualified("learner_overview"))


MOVE_DATABASE_SQL = """
SELECT learner_id, full_name, workstation.ram_gb AS ram_gb,
       (SELECT count(*) FROM statement_log WHERE learner_id = l.learner_id) AS statements,
       (SELECT max(started_at) FROM statement_log WHERE learner_id = l.learner_id)
           AS last_started_at,
       (SELECT count(*) FROM gradebook WHERE learner_id = l.learner_id) AS grades
FROM learners l
"""


def merge_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge accounts that share a login or email into the lowest id and remap their foreign keys.

    Returns each surviving account with its grade and statement counts, and the number of accounts
    merged into it by this run, including itself.
    """
    children = {"grades": "gradebook", "statements": "statement_log"}
    store = open_store(spark, data_dir, output_dir, "learners", *children.values())
    learners = store.read("learners")
    match_keys = [_normalise_match_key("login"), _normalise_match_key("email")]
    id_map = stage(find_survivors(learners, "learner_id", match_keys)).rows
    survivors = learners.join(
        id_map, F.col("learner_id") == F.col("merged_id"), "left_anti"
    )
    remapped = {"learners": remap_references(survivors, "mentor_id", id_map)} | {
        table: remap_references(store.read(table), "learner_id", id_map)
        for table in children.values()
    }
    store.publish(*[Replace(table, df) for table, df in remapped.items()])

    related = {kind: store.read(table) for kind, table in children.items()}
    related["absorbed"] = id_map.withColumnRenamed("survivor_id", "learner_id")
    tagged = [
        df.select("learner_id", F.lit(kind).alias("kind"))
        for kind, df in related.items()
    ]
    counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("learner_id")
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in related])
    )
    account_count = (F.col("absorbed") + 1).alias("accounts")
    return (
        store.read("learners")
        .join(counts, "learner_id", "left")
        .fillna(0, list(related))
        .select("learner_id", "login", "mentor_id", account_count, *children)
    )


MERGE_ACCOUNTS_SQL = """
WITH RECURSIVE names AS (
    SELECT learner_id, unnest([1, 2]) AS kind,
           nullif(translate(trim(unnest([login, email]), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS name
    FROM learners
), reached(learner_id, other) AS (
    SELECT learner_id, learner_id FROM learners
    UNION
    SELECT r.learner_id, b.learner_id
    FROM reached r JOIN names a ON a.learner_id = r.other JOIN names b USING (kind, name)
), fates AS (
    SELECT learner_id, min(other) AS survivor FROM reached GROUP BY ALL
)
SELECT l.learner_id, login, coalesce(m.survivor, mentor_id) AS mentor_id,
       (SELECT count(*) FROM fates WHERE survivor = l.learner_id) AS accounts,
       (SELECT count(*) FROM gradebook JOIN fates f USING (learner_id)
        WHERE f.survivor = l.learner_id) AS grades,
       (SELECT count(*) FROM statement_log JOIN fates f USING (learner_id)
        WHERE f.survivor = l.learner_id) AS statements
FROM learners l LEFT JOIN fates m ON m.learner_id = l.mentor_id
WHERE l.learner_id IN (SELECT survivor FROM fates)
"""


def _normalise_match_key(column: str) -> Column:
    return F.nullif(ascii_lower(F.trim(column)), F.lit(""))
