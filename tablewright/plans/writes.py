"""DML and DDL that Spark cannot run on Parquet tables, or would run without enforcing constraints.

Only a statement's top-level structure is parsed here: its type, target table and clause
boundaries. Spark parses and runs every expression and query in it.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators import changes
from tablewright.plans import declarations
from tablewright.plans.outlines import (
    bare_name,
    parse_identifiers,
    split_list,
    mask_sql,
    local_table_name,
    extract_groups,
)
from tablewright.plans.queries import mentioned
from tablewright.storage.database import ROUTINE_HEAD, Database
from tablewright.storage.scratch import temporary_tables

_TABLE = r"(?P<table>[\w`.]++)"
_ALIAS = r"(?:\s+(?:AS\s+)?(?!(?:SET|WHERE)\b)(?P<alias>[\w`]++))?"
_WHERE = r"\s*(?:\bWHERE\b(?P<condition>.+))?"
_UP_TO_INSERT = r"(?!BEGIN\b)(?:(?!\bINSERT\b).)*INSERT\s+"
_MAY_WRITE = re.compile(
    r"\A(?:ALTER\s+TABLE|LOAD|EXECUTE|BEGIN)\b|\bINSERT\s+(?:INTO|OVERWRITE)\b",
    re.IGNORECASE,
)


def run_write(database: Database, sql: str) -> bool:
    """Run a statement that needs custom handling. Return False if Spark should run it instead.

    Handles ``UPDATE``, ``DELETE``, ``TRUNCATE``, ``INSERT`` (into a constrained table, overwriting
    its own source, or with ``ON CONFLICT``), constraints in ``CREATE TABLE`` and ``ALTER TABLE``,
    and persistent functions. Any other statement that might modify a constrained table without
    validation is rejected.
    """
    if ROUTINE_HEAD.match(sql):
        database.define(sql)
        return True
    masked_sql = mask_sql(sql)
    for pattern, handler in _STATEMENT_HANDLERS.items():
        if match := re.fullmatch(pattern, masked_sql, re.IGNORECASE | re.DOTALL):
            clauses = extract_groups(sql, match)
            if table := local_table_name(database, clauses.pop("table")):
                return handler(database, table, **clauses)
    if _MAY_WRITE.search(masked_sql) and (
        constrained_tables := mentioned(_get_constrained_tables(database), sql)
    ):
        raise ValueError(
            f"the constraints of {constrained_tables} cannot be checked for such a statement"
        )
    return False


def _handle_update(
    database: Database, table: str, alias: str, assignments: str, condition: str
) -> bool:
    target_df = _read_with_alias(database, table, alias)
    updates = _parse_assignments(target_df, alias or table, assignments)
    database.replace(
        table, changes.update(target_df, _parse_condition(condition), updates)
    )
    return True


def _handle_delete(database: Database, table: str, alias: str, condition: str) -> bool:
    database.keep_only(
        table,
        changes.delete(
            _read_with_alias(database, table, alias), _parse_condition(condition)
        ),
    )
    return True


def _handle_truncate(database: Database, table: str, rest: str) -> bool:
    if table not in _get_constrained_tables(database):
        return False
    if rest:
        raise ValueError(f"{table} has constraints; delete from it instead")
    # Unlike DELETE, TRUNCATE does not trigger foreign key ON DELETE actions.
    database.replace(table, database.read(table).limit(0))
    return True


def _handle_insert(
    database: Database, table: str, head: str, overwrites: str, source: str
) -> bool:
    is_self_overwrite = overwrites and mentioned([table], f"{head} {source}")
    if table not in _get_constrained_tables(database) and not is_self_overwrite:
        return False
    with _stage_insert_rows(database, table, head, source) as source_df:
        (database.replace if overwrites else database.append)(table, source_df)
    return True


def _handle_upsert(
    database: Database,
    table: str,
    head: str,
    alias: str,
    source: str,
    key: str,
    assignments: str,
    condition: str,
) -> bool:
    table_constraints = [c for c in database.constraints() if c.table == table]
    unique_keys = [
        c.columns for c in table_constraints if c.kind in ("unique", "primary key")
    ]
    if key or assignments:
        unique_keys = [
            columns
            for columns in unique_keys
            if set(columns) == set(parse_identifiers(key))
        ]
        if not unique_keys:
            raise ValueError(
                f"ON CONFLICT must name a unique or primary key of {table}"
            )
    target_df = _read_with_alias(database, table, alias)
    with _stage_insert_rows(
        database, table, head, source
    ) as source_df, temporary_tables():
        if assignments:
            updates = _parse_assignments(target_df, alias or table, assignments)
            merged_df = changes.upsert(
                target_df,
                source_df,
                unique_keys[0],
                updates,
                _parse_condition(condition),
            )
            database.replace(table, merged_df)
        else:
            database.append(
                table, changes.drop_conflicting_rows(target_df, source_df, unique_keys)
            )
    return True


def _handle_drop(database: Database, table: str) -> bool:
    if child_tables := {
        c.table for c in database.constraints() if c.parent == table
    } - {table}:
        raise ValueError(f"foreign keys of {sorted(child_tables)} refer to {table}")
    return False


def _handle_drop_constraint(database: Database, table: str, name: str) -> bool:
    database.drop_constraint(table, bare_name(name))
    return True


_STATEMENT_HANDLERS: dict[str, Callable[..., bool]] = {
    rf"UPDATE\s+{_TABLE}{_ALIAS}\s+SET\b(?P<assignments>.+?){_WHERE}": _handle_update,
    rf"DELETE\s+FROM\s+{_TABLE}{_ALIAS}{_WHERE}": _handle_delete,
    rf"TRUNCATE\s+TABLE\s+{_TABLE}\s*(?P<rest>.*)": _handle_truncate,
    rf"(?P<head>{_UP_TO_INSERT}INTO)\s+{_TABLE}(?:\s+AS\s+(?P<alias>[\w`]++))?(?P<source>.+?)"
    r"\bON\s+CONFLICT\s*(?:\((?P<key>[^)]*)\)\s*)?"
    rf"DO\s+(?:NOTHING\s*|UPDATE\s+SET\b(?P<assignments>.+?){_WHERE})": _handle_upsert,
    rf"(?P<head>{_UP_TO_INSERT}(?:INTO|(?P<overwrites>OVERWRITE))(?:\s+TABLE\b)?+)"
    rf"\s+(?!IDENTIFIER\b){_TABLE}(?P<source>(?:(?!\bINSERT\b).)*)": _handle_insert,
    r"(?P<head>CREATE\s+TABLE(?:\s+IF\s+NOT\s+EXISTS)?)"
    rf"\s+{_TABLE}\s*\((?P<elements>[^)]*)\)(?P<tail>.*)": declarations.create_table,
    rf"DROP\s+TABLE\s+(?:IF\s+EXISTS\s+)?{_TABLE}.*": _handle_drop,
    rf"ALTER\s+TABLE\s+{_TABLE}\s+ADD\s+"
    r"(?P<clause>(?:CONSTRAINT|CHECK|UNIQUE|PRIMARY|FOREIGN)\b.*)": declarations.add_constraint,
    rf"ALTER\s+TABLE\s+{_TABLE}\s+DROP\s+CONSTRAINT\s+(?P<name>\S+)\s*": _handle_drop_constraint,
}


@contextmanager
def _stage_insert_rows(
    database: Database, table: str, head: str, source: str
) -> Iterator[DataFrame]:
    """Insert into a staging table with the target's schema, so the rows can be validated first."""
    staging_table = f"incoming_{uuid.uuid4().hex}"
    database.sql(f"CREATE TABLE {staging_table} LIKE {database.qualified(table)}")
    try:
        database.spark.sql(f"{head} {database.qualified(staging_table)} {source}")
        yield database.read(staging_table)
    finally:
        database.sql(f"DROP TABLE {staging_table}")


def _parse_assignments(
    df: DataFrame, qualifier: str, assignments: str
) -> dict[str, Column]:
    canonical_names = {name.lower(): name for name in df.columns}
    updates = {}
    for assignment in split_list(assignments):
        column = mask_sql(assignment).partition("=")[0]
        name = bare_name(column).removeprefix(f"{bare_name(qualifier)}.")
        if (name := canonical_names.get(name, name)) in updates:
            raise ValueError(f"{name} is assigned twice")
        updates[name] = F.expr(assignment[len(column) + 1 :])
    return updates


def _read_with_alias(database: Database, table: str, alias: str) -> DataFrame:
    df = database.read(table)
    return df.alias(bare_name(alias)) if alias else df


def _parse_condition(condition: str) -> Column:
    return F.expr(condition or "true")


def _get_constrained_tables(database: Database) -> set[str]:
    return {
        name for c in database.constraints() for name in (c.table, c.parent) if name
    }
