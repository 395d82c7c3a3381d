"""Input table schemas and readers, and the SQL and output locations for course jobs."""

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.schemas import require_schema
from tablewright.sources.parquet import table_path, table_paths
from tablewright.storage.database import Database
from tablewright.storage.files import SharedPath
from tablewright.storage.scratch import create_work_folder
from tablewright.storage.store import Replace, TableStore

SQL_DIR = Path(__file__).parent / "sql"

# Timestamps are UTC. The first column is the primary key, except in object_deps; statement_log and
# grade_changes have at-least-once delivery and can contain exact duplicate rows.
SCHEMAS = {
    "learners": """
        learner_id bigint, login string, full_name string, email string, cohort string,
        mentor_id bigint, time_zone string, enrolled_on date, is_active boolean,
        skills array<string>, workstation struct<kind: string, ram_gb: int>""",
    "exercises": """
        exercise_id bigint, course string, topic string, title string, difficulty int,
        opens_at timestamp_ntz, due_at timestamp_ntz""",
    "gradebook": """
        grade_id bigint, learner_id bigint, exercise_id bigint, points int, bonus int,
        attempts int, weight decimal(4,2), status string, passed boolean,
        graded_at timestamp_ntz, test_scores array<int>, typed_value string, remark string""",
    "grade_changes": """
        change_id bigint, grade_id bigint, op string, learner_id bigint, exercise_id bigint,
        points int, status string, changed_at timestamp_ntz, received_at timestamp_ntz""",
    "roster_lines": "line_id bigint, file_name string, raw_line string",
    "script_files": """
        file_id bigint, learner_id bigint, exercise_id bigint, file_path string, body string,
        pushed_at timestamp_ntz""",
    "db_sessions": """
        session_id bigint, learner_id bigint, client_app string, client_addr bigint,
        opened_at timestamp_ntz, closed_at timestamp_ntz""",
    "statement_log": """
        statement_id bigint, session_id bigint, learner_id bigint, exercise_id bigint,
        started_at timestamp_ntz, logged_at timestamp_ntz, command_tag string, sql_text string,
        error_code string, duration_us bigint, rows_out bigint, blocks_hit int, blocks_read int,
        plan_cost double, lock_mask int, details string""",
    "timeout_changes": "setting_id bigint, learner_id bigint, set_at timestamp_ntz, timeout_ms int",
    "net_blocks": "block_id bigint, site string, first_addr bigint, last_addr bigint",
    "object_deps": "object_id bigint, needs_id bigint, dep_kind string",
}


def load(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read a table with its declared schema, optionally selecting only ``columns``."""
    df = spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
    return df.select(*columns) if columns else df


def load_validated_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table after checking that its files have exactly the declared columns and types."""
    df = spark.read.parquet(table_path(data_dir, table))
    require_schema(df.schema, StructType.fromDDL(SCHEMAS[table]), table)
    return df


def statements(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the deduplicated statement log, projected to ``statement_id`` and ``columns``.

    Only these columns are shuffled, duplicates are combined map-side, and filters on the
    result are still pushed down to the scan.
    """
    return load(spark, data_dir, "statement_log", "statement_id", *columns).distinct()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> SharedPath:
    return (
        SharedPath(spark, output_dir)
        if output_dir
        else create_work_folder(spark, "course")
    )


def open_database(spark: SparkSession, name: str, output_dir: str | None) -> Database:
    """Open the job's database. A location hash in its name avoids collisions within a session."""
    folder = resolve_output_folder(spark, output_dir)
    suffix = uuid.uuid5(uuid.NAMESPACE_URL, str(folder)).hex[:12]
    return Database(spark, f"{name}_{suffix}", folder)


def register_input_tables(database: Database, data_dir: str, *tables: str) -> None:
    """Persistently register input tables in a database without copying their data."""
    paths = table_paths(database.spark, data_dir)
    for table in tables:
        database.link(table, paths[table])
    database.record()


def open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> TableStore:
    """Open the job's table store, initializing any missing ``tables`` from the input data."""
    store = TableStore(spark, resolve_output_folder(spark, output_dir))
    missing_tables = [table for table in tables if table not in store]
    if missing_tables:
        store.publish(
            *[Replace(table, load(spark, data_dir, table)) for table in missing_tables]
        )
    return store
