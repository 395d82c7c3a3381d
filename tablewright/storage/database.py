"""A named Spark SQL database that persists across runs without a metastore."""

import json
import logging
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.parallel import run_concurrently
from tablewright.schemas import require_plain_name, require_schema
from tablewright.session import namespace_lock, without_temporary_views
from tablewright.storage.files import Location, SharedPath
from tablewright.storage.integrity import (
    Constraint,
    ConstraintError,
    count_violations,
    cascade_delete,
)
from tablewright.storage.journal import Journal
from tablewright.storage.scratch import temporary_tables

logger = logging.getLogger(__name__)

RUN_PREFIX = "run_"
ROUTINE_HEAD = re.compile(
    r"\s*CREATE\s+(?:OR\s+REPLACE\s+)?FUNCTION\s+(?P<if_absent>IF\s+NOT\s+EXISTS\s+)?"
    r"(?:`?\w+`?\.)*`?(?P<name>\w+)",
    re.IGNORECASE,
)


class Database:
    """A named collection of tables, constraints, views and routines, persisted until ``reset``.

    Spark's default in-memory catalog is lost when the application ends, so definitions are
    journaled under ``location`` and replayed when the database is opened. Each run writes its
    tables to its own directory and registers those of earlier runs as external tables.
    """

    def __init__(self, spark: SparkSession, name: str, location: Location):
        self.spark = spark
        self.name = require_plain_name(name).lower()
        self.location = SharedPath(spark, location) / self.name
        self._journal = Journal(self.location / "catalog")
        if not spark.catalog.databaseExists(self.name):
            self._create()
            try:
                self._declare_recorded()
            except BaseException:
                # A partially restored database would later be persisted as if it were complete.
                spark.sql(f"DROP DATABASE {self.name} CASCADE")
                raise
        elif not self._run_folder().startswith(f"{self.location}/{RUN_PREFIX}"):
            raise ValueError(f"the catalog has another database called {self.name}")

    def in_new_session(self) -> "Database":
        """Reopen the database in a new Spark session using only its name and location."""
        location = str(self.location).removesuffix(f"/{self.name}")
        return Database(self.spark.newSession(), self.name, location)

    def __contains__(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def names(self) -> list[str]:
        """Return the sorted names of the database's tables and views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def sql(self, text: str, parameters: Mapping | None = None) -> DataFrame:
        """Run SQL, resolving unqualified table, view and routine names in this database."""
        with self.as_current(), without_temporary_views(self.spark, self.names()):
            return self.spark.sql(text, args=dict(parameters or {}))

    def qualified(self, name: str) -> str:
        return f"{self.name}.`{name.replace('`', '``')}`"

    def details(self, table: str) -> dict:
        """Return the catalog metadata for a table or view."""
        [(details_json,)] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
        ).collect()
        return json.loads(details_json)

    def routines(self) -> dict[str, str]:
        """Return the DDL for each routine, keyed by name."""
        return dict(self._journal.record.get("routines", {}))

    def define(self, statement: str) -> None:
        """Run a ``CREATE [OR REPLACE] FUNCTION`` and persist the routine for later runs."""
        if not (header := ROUTINE_HEAD.match(statement)):
            raise ValueError("a routine is defined by CREATE [OR REPLACE] FUNCTION")
        self.sql(statement)
        new = {header["name"].lower(): statement}
        existing = self.routines()
        self._commit(routines=new | existing if header["if_absent"] else existing | new)

    def constraints(self) -> list[Constraint]:
        return [
            Constraint(**fields)
            for fields in self._journal.record.get("constraints", [])
        ]

    def add_constraint(self, *constraints: Constraint) -> None:
        """Validate existing rows, then enforce constraints on ``append``, ``replace`` and scripts."""
        declared = self.constraints()
        for constraint in constraints:
            if constraint.name in (other.name for other in declared):
                raise ValueError(
                    f"{self.name} already has a constraint called {constraint.name}"
                )
            tables_with_pk = {
                other.table for other in declared if other.kind == "primary key"
            }
            if constraint.kind == "primary key" and constraint.table in tables_with_pk:
                raise ValueError(f"{constraint.table} can have only one primary key")
            declared.append(constraint)
        if violations := count_violations(constraints, self.read):
            raise ConstraintError(constraints[0].table, violations)
        self._commit(constraints=list(map(asdict, declared)))

    def drop_constraint(self, table: str, name: str) -> None:
        remaining = [
            c for c in self.constraints() if (c.table, c.name) != (table, name)
        ]
        if remaining == self.constraints():
            raise ValueError(f"{table} has no constraint called {name}")
        self._commit(constraints=list(map(asdict, remaining)))

    def save(self, tables: Mapping[str, DataFrame]) -> None:
        """Save each DataFrame as a new table under the given name, preserving its schema."""
        writes = [
            partial(df.write.format("parquet").saveAsTable, self.qualified(table))
            for table, df in tables.items()
        ]
        run_concurrently(self.spark, writes)
        self.record()

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` unless they violate a constraint. They are re-evaluated for the write."""
        existing_df = self.read(table)
        name = table.lower()
        require_schema(rows.schema, existing_df.schema, table)
        affected_constraints = [
            constraint for constraint in self.constraints() if constraint.table == name
        ]
        self._require(
            affected_constraints, {name: existing_df.unionByName(rows)}, added=rows
        )
        rows.select(existing_df.columns).write.insertInto(self.qualified(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite an unpartitioned Parquet table. ``rows`` may derive from its current contents.

        This is how ``update``, ``delete`` and ``merge`` are applied to tables created in SQL. The
        table location switches only once the new files are complete and satisfy all constraints,
        including foreign keys that reference the table.
        """
        self.replace_all({table: rows})

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """``replace`` several tables, validating them together and recording them in one commit."""
        tables = {table.lower(): df for table, df in tables.items()}
        for table, df in tables.items():
            self._require_replaceable(table, df)
        affected_constraints = [
            c for c in self.constraints() if c.table in tables or c.parent in tables
        ]
        run_dir = SharedPath(self.spark, self._run_folder())
        output_dirs = {table: run_dir.new_folder("state_") for table in tables}

        def write_snapshot(table: str) -> tuple[str, DataFrame]:
            df = tables[table]
            output_dir = str(output_dirs[table])
            df.write.mode("append").parquet(output_dir)
            return table, self.spark.read.schema(df.schema).parquet(output_dir)

        try:
            snapshots = run_concurrently(
                self.spark, [partial(write_snapshot, table) for table in tables]
            )
            self._require(affected_constraints, dict(snapshots))
        except Exception:
            for output_dir in output_dirs.values():
                output_dir.remove()
            raise
        for table, output_dir in output_dirs.items():
            location = _string_literal(str(output_dir))
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} SET LOCATION {location}"
            )
        self.record(unchanged=set(self.names()) - set(tables))

    def keep_only(self, table: str, remaining_df: DataFrame) -> None:
        """Delete rows not in ``remaining_df``, applying foreign key CASCADE and SET NULL actions."""
        with temporary_tables():
            updated_tables = cascade_delete(
                self.constraints(), self.read, table.lower(), remaining_df
            )
            self.replace_all(updated_tables)

    def link(self, table: str, path: str) -> None:
        """Register external Parquet files as a view, so that no statement can modify them."""
        escaped_path = path.replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(table)} AS SELECT * FROM parquet.`{escaped_path}`"
        )

    @contextmanager
    def as_current(self) -> Iterator[None]:
        """Make this the current database for the duration of a ``with`` block."""
        with namespace_lock(self.spark):
            previous = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(self.name)
            try:
                yield
            finally:
                self.spark.catalog.setCurrentDatabase(previous)

    def note(self, name: str, default: object = None) -> object:
        """Return a custom metadata value persisted with the definitions."""
        return self._journal.record.get("notes", {}).get(name, default)

    def record(
        self,
        notes: dict | None = None,
        unchanged: Collection[str] = (),
        routines: Mapping[str, str] | None = None,
        constraints: Sequence[Constraint] = (),
    ) -> None:
        """Persist the current table and view definitions in one commit, along with ``notes``,
        any additional ``routines`` that exist, and already validated ``constraints``.

        Objects listed in ``unchanged`` reuse their stored definitions, skipping a catalog lookup.
        """
        recorded = self._journal.record.get("objects", {})
        cached = {name: recorded[name] for name in unchanged if name in recorded}
        objects = {
            name: cached.get(name) or self._definition(name) for name in self.names()
        }
        routines = {
            name: statement
            for name, statement in {**self.routines(), **(routines or {})}.items()
            if self.spark.catalog.functionExists(self.qualified(name))
        }
        declared = [*self.constraints(), *constraints]
        self._commit(
            objects=objects,
            routines=routines,
            constraints=[asdict(c) for c in declared if c.table in objects],
            notes=self._journal.record.get("notes", {}) | (notes or {}),
        )

    def reset(self) -> list[str]:
        """Drop all database objects and delete the files written by this run.

        Files from earlier runs are only detached. Their directories are returned for the
        storage owner to clean up.
        """
        if not SharedPath(self.spark, self._run_folder()).if_own():
            raise RuntimeError(
                f"{self.name} is kept by a metastore; use DROP DATABASE there"
            )
        for routine in self.routines():
            self.spark.sql(f"DROP FUNCTION IF EXISTS {self.qualified(routine)}")
        self._journal.commit({})
        self.spark.sql(f"DROP DATABASE {self.name} CASCADE")
        previous_runs = [
            name for name in self.location.names() if name.startswith(RUN_PREFIX)
        ]
        self._create()
        return [f"{self.location}/{name}" for name in previous_runs]

    def declare_in_any_order(self, statements: Mapping[str, str]) -> list[str]:
        """Create each view or routine once its dependencies exist; return the unresolved names."""
        pending = list(statements)
        while True:
            unresolved = [name for name in pending if not self._fits(statements[name])]
            if unresolved == pending:
                return unresolved
            pending = unresolved

    def _fits(self, statement: str) -> bool:
        try:
            self.sql(statement)
        except AnalysisException:
            return False
        return True

    def _commit(self, **updates: object) -> None:
        self._journal.commit(self._journal.record | updates)

    def _require(
        self,
        constraints: Sequence[Constraint],
        updated_tables: Mapping[str, DataFrame],
        added: DataFrame | None = None,
    ) -> None:
        def resolve_table(name: str) -> DataFrame:
            return updated_tables[name] if name in updated_tables else self.read(name)

        if violations := count_violations(constraints, resolve_table, added):
            raise ConstraintError(", ".join(updated_tables), violations)

    def _require_replaceable(self, table: str, rows: DataFrame) -> None:
        details = self.details(table)
        has_flat_layout = not details.get("partition_columns") and not details.get(
            "num_buckets"
        )
        if details.get("provider", "").lower() != "parquet" or not has_flat_layout:
            raise ValueError(
                f"{table} is not a Parquet table without partitions or buckets"
            )
        require_schema(rows.schema, self.read(table).schema, table)

    def _run_folder(self) -> str:
        location = unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        return str(SharedPath(self.spark, location))

    def _create(self) -> None:
        run_dir = str(self.location.new_folder(RUN_PREFIX))
        self.spark.sql(
            f"CREATE DATABASE {self.name} LOCATION {_string_literal(run_dir)}"
        )

    def _definition(self, name: str) -> dict:
        """Build the journal entry whose DDL recreates a table or view over existing data."""
        table = self.qualified(name)
        details = self.details(name)
        create_ddl = self.spark.sql(f"SHOW CREATE TABLE {table}").collect()[0][0]
        if details["type"] == "MANAGED":
            create_ddl += f"LOCATION {_string_literal(details['location'])}"
        repair_ddl = (
            [f"REPAIR TABLE {table}"] if details.get("partition_columns") else []
        )
        return {
            "is_view": details["type"] == "VIEW",
            "statements": [create_ddl, *repair_ddl],
        }

    def _declare_recorded(self) -> None:
        """Replay the stored DDL. Views and routines that fail analysis are skipped with a warning."""
        dependent_ddl = {
            f"{name}()": statement for name, statement in self.routines().items()
        }
        for name, definition in self._journal.record.get("objects", {}).items():
            if definition["is_view"]:
                [dependent_ddl[name]] = definition["statements"]
            else:
                for statement in definition["statements"]:
                    self.sql(statement)
        if unresolved := self.declare_in_any_order(dependent_ddl):
            logger.warning("%s: could not restore %s", self.name, unresolved)


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
