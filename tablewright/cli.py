"""Run SQL, saved scripts, CSV loads and the course's jobs on Spark."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.course.catalog import jobs
from tablewright.plans.queries import query_folder, query_store
from tablewright.plans.scripts import ScriptError, run_scripts
from tablewright.schemas import SchemaError
from tablewright.session import build_session
from tablewright.sources.csv_export import CsvExport
from tablewright.sources.csv_load import load_lines, read_lines
from tablewright.storage.database import Database
from tablewright.storage.dumps import DumpError, dump_database, restore_database
from tablewright.storage.store import TableStore


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On a SQL or input error, print a message and exit with status 1."""
    arguments = _build_parser().parse_args(argv)
    # PySpark would otherwise log the same error again, with the full JVM stack trace.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    try:
        result = arguments.run(arguments)
        if result is not None:
            _output_result(result, arguments)
    except (PySparkException, OSError, DumpError, SchemaError, ScriptError) as error:
        raise SystemExit(f"error: {error}") from error


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.csv:
        export = CsvExport(_get_session(), arguments.csv)
        export.write(result)
        print(export.folder)
        for folder in export.unused_folders():
            print(f"no longer used: {folder}", file=sys.stderr)
    else:
        result.show(arguments.show, truncate=80)


def _handle_sql(arguments: argparse.Namespace) -> DataFrame:
    store = TableStore(_get_session(), arguments.folder)
    if store.names():
        return query_store(store, arguments.text, dict(arguments.parameter))
    return query_folder(
        store.spark, arguments.folder, arguments.text, dict(arguments.parameter)
    )


def _open_database(arguments: argparse.Namespace) -> Database:
    return Database(_get_session(), arguments.database, arguments.location)


def _handle_scripts(arguments: argparse.Namespace) -> DataFrame:
    database = _open_database(arguments)
    return run_scripts(
        database, arguments.script_dir, arguments.data_dir, arguments.restart
    )


def _handle_reset(arguments: argparse.Namespace) -> None:
    for folder in _open_database(arguments).reset():
        print(f"no longer used: {folder}")


def _handle_dump(arguments: argparse.Namespace) -> None:
    dump_database(_open_database(arguments), arguments.dump_dir)


def _handle_restore(arguments: argparse.Namespace) -> None:
    restore_database(_open_database(arguments), arguments.dump_dir)


def _handle_load_csv(arguments: argparse.Namespace) -> DataFrame:
    spark = _get_session()
    store = TableStore(spark, arguments.store)
    lines = read_lines(spark, arguments.csv_dir)
    schema = StructType.fromDDL(arguments.schema)
    load_lines(store, arguments.table, lines, schema, arguments.required)
    return store.read(f"{arguments.table}_quarantine")


def _handle_job(arguments: argparse.Namespace) -> DataFrame:
    job = jobs()[arguments.name]
    job_params = dict(arguments.parameter)
    allowed_params = list(inspect.signature(job).parameters)[2:]
    if not set(job_params) <= set(allowed_params):
        raise SystemExit(
            f"error: the parameters of {arguments.name} are {allowed_params}"
        )
    return job(_get_session(), arguments.data_dir, **job_params)


def _handle_list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    output.add_argument("--csv", metavar="DIR", help="export the whole result instead")
    parameters = argparse.ArgumentParser(add_help=False)
    parameters.add_argument(
        "-p",
        "--parameter",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="the value is read as JSON if it can be, else as text",
    )
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument("--database", required=True, help="name of the database")
    database.add_argument("--location", required=True, help="folder that holds it")

    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    commands = parser.add_subparsers(required=True)

    sql = commands.add_parser("sql", parents=[parameters, output], help="run one query")
    sql.add_argument("folder", help="a data folder or a table store")
    sql.add_argument("text")
    sql.set_defaults(run=_handle_sql)

    scripts = commands.add_parser(
        "scripts", parents=[database, output], help="run saved scripts"
    )
    scripts.add_argument("script_dir")
    scripts.add_argument("data_dir", nargs="?")
    scripts.add_argument(
        "--restart", action="store_true", help="do not resume a stopped run"
    )
    scripts.set_defaults(run=_handle_scripts)

    reset = commands.add_parser("reset", parents=[database], help="empty a database")
    reset.set_defaults(run=_handle_reset)

    dump = commands.add_parser("dump", parents=[database], help="back up a database")
    dump.add_argument("dump_dir")
    dump.set_defaults(run=_handle_dump)

    restore = commands.add_parser(
        "restore", parents=[database], help="fill a database from a dump"
    )
    restore.add_argument("dump_dir")
    restore.set_defaults(run=_handle_restore)

    load = commands.add_parser(
        "load-csv", parents=[output], help="load CSV, list refused lines"
    )
    load.add_argument("csv_dir")
    load.add_argument("--store", required=True, help="folder of the table store")
    load.add_argument("--table", required=True)
    load.add_argument("--schema", required=True, help="such as 'id int, name string'")
    load.add_argument("--required", action="append", default=[], metavar="COLUMN")
    load.set_defaults(run=_handle_load_csv)

    job = commands.add_parser(
        "job", parents=[parameters, output], help="run a course job"
    )
    job.add_argument("name", choices=jobs(), metavar="name")
    job.add_argument("data_dir")
    job.set_defaults(run=_handle_job)

    commands.add_parser("jobs", help="list the course jobs").set_defaults(
        run=_handle_list_jobs
    )
    return parser
