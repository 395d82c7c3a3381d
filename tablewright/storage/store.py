"""Parquet tables with atomic commits.

Spark cannot overwrite files that the same job reads, and a failed overwrite loses the old rows.
Every change is therefore written to a new folder and committed by a single journal entry that
lists the paths in each table.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tablewright.operators.skew import is_broadcastable, slice_size
from tablewright.parallel import run_concurrently
from tablewright.schemas import SchemaError, require_plain_name, require_schema
from tablewright.storage.files import Location, OwnedFolder, SharedPath
from tablewright.storage.journal import Journal

# A table's paths look like write_id=w<random>[/<day column>=<date>][/<file>].
_WRITE_PREFIX = "write_id=w"
_DAY_IN_PATH = re.compile(r"/[^/]+=(\d{4}-\d\d-\d\d)")


@dataclass(frozen=True)
class Append:
    """Append rows to a table, creating it if needed. ``day_column`` partitions it by date.

    ``rows_by_day`` holds optional row count estimates, used to split large partitions across tasks.
    """

    table: str
    rows: DataFrame
    day_column: str | None = None
    rows_by_day: Mapping[date, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Replace:
    """Overwrite a whole table, or only its partitions for ``days``."""

    table: str
    rows: DataFrame
    day_column: str | None = None
    days: Collection[date] | None = None


class TableStore:
    """A snapshot of the tables under one location, as of opening or this instance's last commit.

    Supports one writer and any number of concurrent readers. A DataFrame keeps reading the
    snapshot it was created from.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.location = SharedPath(spark, location)
        self._journal = Journal(self.location / "_published")
        self._own_folders: list[OwnedFolder] = []

    def __contains__(self, table: str) -> bool:
        return table in self._tables or table in self._views

    def names(self) -> list[str]:
        return sorted(self._tables | self._views)

    def note(self, name: str, default: object = None) -> object:
        """Return a metadata value that was committed alongside table changes."""
        return self._journal.record.get("notes", {}).get(name, default)

    def day_column(self, table: str) -> str | None:
        return self._entry(table)["day_column"]

    def days(self, table: str) -> set[date | None]:
        """Return the dates for which a partitioned table has rows."""
        return {_day_from_path(path) for path in self.state(table)}

    def state(self, table: str) -> list[str]:
        """Return a table's current paths, which can be saved in a note for ``changed_days``."""
        return list(self._entry(table)["paths"])

    def changed_days(self, table: str, previous_state: list[str]) -> set[date | None]:
        """Return the partition dates with files added or removed since ``previous_state``."""
        return {
            _day_from_path(path)
            for path in set(self.state(table)) ^ set(previous_state)
        }

    def read(self, table: str, days: Collection[date] | None = None) -> DataFrame:
        """Read a table or view. For a table, ``days`` prunes partitions before file listing."""
        if table in self._views:
            return self.query(self._views[table])
        paths = [
            path
            for path in self.state(table)
            if days is None or _day_from_path(path) in days
        ]
        return self._read(table, paths)

    def query(self, sql: str) -> DataFrame:
        """Run SQL that references the store's tables and views in braces: ``FROM {grades}``."""
        referenced_dfs = {
            name: self.read(name) for name in self.names() if f"{{{name}}}" in sql
        }
        return self.spark.sql(sql, **referenced_dfs)

    def replace(
        self, table: str, rows: DataFrame, day_column: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``rows``, which may derive from it, and read it back."""
        self.publish(Replace(table, rows, day_column))
        return self.read(table)

    def append(
        self, table: str, rows: DataFrame, day_column: str | None = None
    ) -> None:
        """Append ``rows`` to a table without rewriting existing data."""
        self.publish(Append(table, rows, day_column))

    def rewrite(
        self,
        table: str,
        condition: Column,
        transform: Callable[[DataFrame, Column], DataFrame],
    ) -> None:
        """Update or delete the rows matching ``condition`` using copy-on-write.

        Only files that contain a matching row are passed through ``transform`` and rewritten.
        """
        file_paths_df = (
            self.read(table).where(condition).select("_metadata.file_path").distinct()
        )
        files = {
            path[path.rindex(_WRITE_PREFIX) :] for (path,) in file_paths_df.collect()
        }
        if files:
            rewritten_df = transform(self._read(table, sorted(files)), condition)
            change = Append(table, rewritten_df, self.day_column(table))
            entry = self._what_stays(change)
            paths = self._paths_without(table, files) + self._write(change)
            self._commit({table: entry | {"paths": paths}})

    def publish(
        self,
        *changes: Append | Replace,
        notes: dict | None = None,
        views: dict | None = None,
    ) -> None:
        """Write all changes, then commit them atomically with ``notes`` and ``views``.

        A view is named SQL in the format that ``query`` accepts, and is read like a table.
        """
        if len({change.table for change in changes}) < len(changes):
            raise ValueError("a table can take only one change at a time")
        base_entries = [self._what_stays(change) for change in changes]
        new_paths = run_concurrently(
            self.spark, [partial(self._write, change) for change in changes]
        )
        entries = {
            change.table: entry | {"paths": entry["paths"] + paths}
            for change, entry, paths in zip(changes, base_entries, new_paths)
        }
        self._commit(entries, notes, views)

    def compact(self, table: str, max_writes: int = 32) -> None:
        """Compact each partition, or an unpartitioned table, spanning over ``max_writes`` writes."""
        day_write_ids = {
            (_day_from_path(path), _write_id_from_path(path))
            for path in self.state(table)
        }
        write_counts = Counter(day for day, _ in day_write_ids)
        days = {day for day, count in write_counts.items() if count > max_writes}
        if days:
            self.publish(
                Replace(table, self.read(table, days), self.day_column(table), days)
            )

    def unused_folders(self) -> list[str]:
        """List folders left by superseded snapshots and failed writes, from this or earlier runs."""
        unused = []
        for table in sorted(self._tables):
            active_write_ids = {_write_id_from_path(path) for path in self.state(table)}
            root = self.location / table
            unused += [
                f"{root}/{name}"
                for name in root.names()
                if name not in active_write_ids
            ]
        return unused

    def vacuum(self) -> None:
        """Delete unused folders written by this instance. Their readers must have finished."""
        unused = set(self.unused_folders())
        for folder in self._own_folders:
            if str(folder) in unused:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if str(folder) not in unused
        ]

    @property
    def _tables(self) -> dict:
        return self._journal.record.get("tables", {})

    @property
    def _views(self) -> dict:
        return self._journal.record.get("views", {})

    def _entry(self, table: str) -> dict:
        if table not in self._tables:
            table_names = sorted(self._tables)
            raise LookupError(
                f"no table {table!r} in {self.location}; it has {table_names}"
            )
        return self._tables[table]

    def _commit(
        self, entries: dict, notes: dict | None = None, views: dict | None = None
    ) -> None:
        record = self._journal.record
        updates = {"tables": entries, "notes": notes, "views": views}
        self._journal.commit(
            {key: record.get(key, {}) | (updates[key] or {}) for key in updates}
        )

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        root = f"{self.location}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*[f"{root}/{path}" for path in paths]).select(
            schema.names
        )

    def _write(self, change: Append | Replace) -> list[str]:
        df, day_column = change.rows, change.day_column
        if day_column and df.schema[day_column].dataType != DateType():
            raise SchemaError(f"{change.table}: {day_column} must be a date")
        if "write_id" in map(str.lower, df.columns):
            raise SchemaError(f"{change.table}: the column name write_id is reserved")
        folder = (self.location / require_plain_name(change.table)).new_folder(
            _WRITE_PREFIX
        )
        self._own_folders.append(folder)
        if not day_column:
            df.write.mode("append").parquet(str(folder))
            return [folder.name]
        repartitioned_df = _repartition_by_day(
            df, day_column, getattr(change, "rows_by_day", {})
        )
        repartitioned_df.write.mode("append").partitionBy(day_column).parquet(
            str(folder)
        )
        return [f"{folder.name}/{name}" for name in folder.names() if "=" in name]

    def _what_stays(self, change: Append | Replace) -> dict:
        """Check schema compatibility and return the table's entry without the overwritten paths."""
        schema = change.rows.schema
        if change.table not in self or (
            isinstance(change, Replace) and change.days is None
        ):
            return {
                "schema": schema.jsonValue(),
                "day_column": change.day_column,
                "paths": [],
            }
        entry = self._entry(change.table)
        require_schema(schema, StructType.fromJson(entry["schema"]), change.table)
        if change.day_column != entry["day_column"]:
            raise SchemaError(f"{change.table} is partitioned by {entry['day_column']}")
        if isinstance(change, Append):
            return entry
        return entry | {
            "paths": [p for p in entry["paths"] if _day_from_path(p) not in change.days]
        }

    def _paths_without(self, table: str, files: set[str]) -> list[str]:
        """Return the table's paths minus ``files``, expanding affected folders into file paths."""
        affected_folders = {file.rsplit("/", 1)[0] for file in files}
        paths = []
        for path in self.state(table):
            if path in affected_folders:
                names = (self.location / table / path).names()
                paths += [
                    f"{path}/{name}" for name in names if name.endswith(".parquet")
                ]
            else:
                paths.append(path)
        return [path for path in paths if path not in files]


def _repartition_by_day(
    rows: DataFrame, day_column: str, rows_by_day: Mapping[date, int]
) -> DataFrame:
    """Repartition so that small date partitions get one file each and large ones span many tasks.

    Rebalancing splits any partition by byte size; dates known to be skewed are salted first.
    Small writes are dominated by file-open overhead, so they are not coalesced into one task.
    """
    spark, day = rows.sparkSession, F.col(day_column)
    rows_per_task = slice_size(spark, sum(rows_by_day.values()))
    tasks_by_day = {
        d: count // rows_per_task
        for d, count in rows_by_day.items()
        if count >= 2 * rows_per_task
    }
    tasks_by_day.pop(None, None)
    if tasks_by_day:
        lookup = F.map_from_arrays(
            F.lit(list(tasks_by_day)), F.lit(list(tasks_by_day.values()))
        )
        salt = F.pmod(F.spark_partition_id(), F.try_element_at(lookup, day))
        return (
            rows.withColumn("_lot", salt)
            .hint("rebalance", day, F.col("_lot"))
            .drop("_lot")
        )
    if 0 < sum(rows_by_day.values()) <= rows_per_task or is_broadcastable(rows):
        return rows.repartition(spark.sparkContext.defaultParallelism, day)
    return rows.hint("rebalance", day)


def _write_id_from_path(path: str) -> str:
    return path.split("/")[0]


def _day_from_path(path: str) -> date | None:
    match = _DAY_IN_PATH.search(path)
    return date.fromisoformat(match[1]) if match else None
