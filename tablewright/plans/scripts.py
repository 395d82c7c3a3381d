"""Run a directory of SQL scripts as a single job that can be resumed after a failure."""

import hashlib
import re
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tablewright.plans.outlines import COMMENT, STRING_LITERAL
from tablewright.plans.queries import mentioned
from tablewright.plans.writes import run_write
from tablewright.session import settings_restored, without_temporary_views
from tablewright.sources.parquet import table_paths
from tablewright.storage.database import Database
from tablewright.storage.files import SharedPath
from tablewright.storage.scratch import checkpoint

# Skips leading comments, then matches up to a semicolon. A BEGIN block runs to the end of the file.
_STATEMENT = re.compile(
    rf"(?:\s|;|{COMMENT})*+(?:(BEGIN\b.*)|((?:{COMMENT}|{STRING_LITERAL}|`[^`]*`|[^;])*+))",
    re.DOTALL | re.I,
)

# Session-scoped statements, which a resumed run has to replay.
_SESSION_STATE = re.compile(
    r"(?:SET|RESET|USE|DECLARE|CREATE\s+(?:OR\s+REPLACE\s+)?(?:GLOBAL|TEMP|TEMPORARY))\b",
    re.I,
)
_NON_IDEMPOTENT = re.compile(
    r"\A(CREATE|DECLARE)(?!\s+OR\b|[\w\s]*?\sIF\s+NOT\s+EXISTS\b)", re.I
)


class ScriptError(RuntimeError):
    """Raised when a job fails; ``script`` names the script that caused the failure."""

    def __init__(self, script: str, message: str):
        super().__init__(f"{script}: {message}")
        self.script = script


@dataclass(frozen=True)
class Statement:
    script: str
    number: int
    sql: str

    @property
    def receipt(self) -> list[str]:
        """The fingerprint (script name and SQL hash) recorded when the statement completes."""
        return [self.script, hashlib.sha256(self.sql.encode()).hexdigest()]


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments; the final semicolon is optional.

    Wrapping the script in ``BEGIN ... END`` instead would make Spark collect every result. Such
    a block in a script counts as one statement and must be the last in its file.
    """
    statements = [
        (compound or simple).strip() for compound, simple in _STATEMENT.findall(script)
    ]
    return [sql for sql in statements if sql]


def read_statements(path: SharedPath) -> list[Statement]:
    """Read statements from a UTF-8 ``.sql`` file, or a directory of them in filename order."""
    scripts = [path] if path.is_file() else [path / name for name in path.names()]
    statements = [
        Statement(script.name, number, sql)
        for script in scripts
        if script.name.lower().endswith(".sql")
        for number, sql in enumerate(split_statements(script.read_text()), start=1)
    ]
    if not statements:
        raise FileNotFoundError(f"no SQL statements in {path}")
    return statements


def run_scripts(
    database: Database,
    script_dir: str,
    data_dir: str | None = None,
    restart: bool = False,
    job: str | None = None,
) -> DataFrame:
    """Run a script or directory of scripts in ``database`` and return the last statement's result.

    Tables in ``data_dir`` can be queried by name. The first error stops the job with a
    ``ScriptError``. Progress is recorded in the database after every statement, and the next
    run resumes from the failed one. After a complete run, or with ``restart``, it starts over.
    Progress is keyed by the full path of ``script_dir``, or by ``job`` if given, which allows the
    scripts to move. Settings changed with ``SET`` apply until the run ends. See ``plans.writes``
    for the statements supported in addition to Spark's own.
    """
    spark = database.spark
    script_path = SharedPath(spark, script_dir)
    statements = read_statements(script_path)
    progress_key = f"progress of {job or script_path}"
    progress = database.note(progress_key, {"complete": True})
    finished = [] if restart or progress["complete"] else progress["finished"]
    _require_unchanged(finished, statements)

    paths = table_paths(spark, data_dir) if data_dir else {}
    input_tables = mentioned(
        paths, "\n".join(statement.sql for statement in statements)
    )
    for name in input_tables:
        database.link(name, paths[name])
    if input_tables:
        database.record()
    existing_tables = database.names()
    with database.as_current(), without_temporary_views(
        spark, existing_tables
    ), settings_restored(spark):
        for statement in statements[: len(finished)]:
            _restore_session_state(database, statement)
        for statement in statements[len(finished) :]:
            is_last = statement is statements[-1]
            result_df = _execute(database, statement, keep_result=is_last)
            finished = [*finished, statement.receipt]
            table_names = set(database.names())
            database.record(
                notes={progress_key: {"finished": finished, "complete": is_last}},
                unchanged=(
                    ()
                    if is_last
                    else table_names - set(mentioned(table_names, statement.sql))
                ),
            )
    return result_df


def _require_unchanged(finished: list[list[str]], statements: list[Statement]) -> None:
    """Check that resuming is safe: the finished statements must be a strict prefix of the job."""
    for index, fingerprint in enumerate(finished):
        if index >= len(statements) - 1 or statements[index].receipt != fingerprint:
            raise ScriptError(
                fingerprint[0], "the finished part of the job has changed; restart it"
            )


def _execute(database: Database, statement: Statement, keep_result: bool) -> DataFrame:
    """Execute a statement eagerly, so that query errors are raised here rather than later."""
    try:
        if run_write(database, statement.sql):
            return database.spark.range(0).drop("id")
        result_df = database.spark.sql(statement.sql)
        if result_df.isLocal():
            return result_df
        if keep_result:
            return checkpoint(result_df)
        result_df.write.format("noop").mode("append").save()
        return result_df
    except (PySparkException, Py4JJavaError, ValueError) as error:
        raise ScriptError(
            statement.script, f"statement {statement.number}: {error}"
        ) from error


def _restore_session_state(database: Database, statement: Statement) -> None:
    """Replay a finished statement if it is session-scoped, replacing any object it created."""
    if _SESSION_STATE.match(statement.sql):
        idempotent_sql = _NON_IDEMPOTENT.sub(r"\1 OR REPLACE", statement.sql)
        _execute(database, replace(statement, sql=idempotent_sql), keep_result=False)
