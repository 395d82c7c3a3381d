"""Violation checks and cascading deletes for integrity constraints, which Spark does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from graphlib import TopologicalSorter
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tablewright.operators.ordering import asc
from tablewright.operators.skew import find_hot_join_keys, salted_join
from tablewright.operators.slicing import highest, ordered_table
from tablewright.storage.scratch import stage

DELETED, UPDATED = "_deleted", "_updated"


@dataclass(frozen=True)
class ForeignKey:
    """``table.column REFERENCES parent (parent_column) ON DELETE on_delete``."""

    table: str
    column: str
    parent: str
    parent_column: str
    on_delete: Literal["cascade", "set null"] = "cascade"

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


def find_check_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per failed check, with its ``rule_name``; null results pass."""
    failed_rules = F.array(*[F.when(~check, name) for name, check in rules.items()])
    return (
        df.where(reduce(or_, [~check for check in rules.values()]))
        .withColumn("rule_name", F.explode(failed_rules))
        .where(F.col("rule_name").isNotNull())
    )


def find_key_violations(
    df: DataFrame, keys: Sequence[str], row_id: str, primary: bool = False
) -> DataFrame:
    """Return each ``row_id`` violating a unique or primary key, with ``problem`` and ``copies``.

    Keys containing a null pass a unique constraint but are reported as 'null_key' for a
    primary key.
    """
    non_null_df = df.dropna(subset=list(keys))
    duplicates_df = (
        non_null_df.groupBy(*keys).agg(F.count("*").alias("copies")).where("copies > 1")
    )
    if row_id not in keys:
        row_keys_df = non_null_df.select(row_id, *keys)
        duplicates_df = salted_join(
            row_keys_df, duplicates_df, keys, "inner", identity=[row_id]
        )
    id_expr = F.col(row_id).alias("row_id")
    violations_df = duplicates_df.select(
        id_expr, F.lit("duplicate").alias("problem"), "copies"
    )
    if not primary:
        return violations_df
    null_keys_df = df.where(reduce(or_, [F.col(key).isNull() for key in keys]))
    return violations_df.unionByName(
        null_keys_df.select(id_expr, F.lit("null_key").alias("problem")),
        allowMissingColumns=True,
    )


def find_overlapping_ranges(
    df: DataFrame, start_col: str, end_col: str, row_id: str
) -> DataFrame:
    """Return rows whose closed range overlaps another row's, violating an exclusion constraint.

    Sorted by start, a range overlaps an earlier one exactly when the running maximum of earlier
    ends reaches its start, and a later one when its end reaches the next start. This avoids a
    self-join. Ranges that are reversed or have a null bound are treated as empty and pass.
    """
    ranges_df = df.where(F.col(start_col) <= F.col(end_col))

    def get_adjacent_bounds(window: WindowSpec) -> dict[str, Column]:
        return {
            "_end_before": F.lag(end_col).over(window),
            "_next_start": F.lead(start_col).over(window),
        }

    return (
        ordered_table(ranges_df, [asc(start_col), asc(row_id)], ranges_df.count())
        .with_neighbours(get_adjacent_bounds, preceding=1, following=1)
        .with_running(_furthest=highest(F.col("_end_before")))
        .rows()
        .where(
            (F.col("_furthest") >= F.col(start_col))
            | (F.col("_next_start") <= F.col(end_col))
        )
        .select(df.columns)
    )


def find_foreign_key_violations(
    tables: Mapping[str, DataFrame], foreign_key: ForeignKey, row_id: str
) -> DataFrame:
    """Return each orphaned foreign key as ``missing_id``, with ``child_rows`` and ``first_row_id``.

    Child rows are aggregated before the join, so each key is joined once regardless of skew.
    """
    child_keys_df = (
        tables[foreign_key.table]
        .where(F.col(foreign_key.column).isNotNull())
        .groupBy(F.col(foreign_key.column).alias("missing_id"))
        .agg(F.count("*").alias("child_rows"), F.min(row_id).alias("first_row_id"))
    )
    parent_keys_df = tables[foreign_key.parent].select(
        F.col(foreign_key.parent_column).alias("missing_id")
    )
    return child_keys_df.join(parent_keys_df, "missing_id", "left_anti")


def mark_cascade(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    conditions: Mapping[str, Column],
) -> dict[str, DataFrame]:
    """Mark rows as deleted by per-table ``conditions`` and propagate ``ON DELETE`` actions.

    Returns every table with ``DELETED`` and ``UPDATED`` flags, and with foreign keys set to null
    where needed. Foreign keys that were already null or orphaned trigger no action. Cascading
    keys must not form a cycle.
    """
    cascading_fks = [fk for fk in foreign_keys if fk.on_delete == "cascade"]
    parents = {
        name: {fk.parent for fk in cascading_fks if fk.table == name} for name in tables
    }
    marked_tables: dict[str, DataFrame] = {}

    @cache
    def get_deleted_keys(parent: str, column: str) -> DataFrame:
        return stage(marked_tables[parent].where(DELETED).select(column)).rows

    def flag_orphans(child_df: DataFrame, fk: ForeignKey) -> DataFrame:
        deleted_df = get_deleted_keys(fk.parent, fk.parent_column).toDF(fk.column)
        flags_df = deleted_df.withColumn("_orphaned", F.lit(True))
        hot_keys = find_hot_join_keys(
            tables[fk.table], flags_df, deleted_df.columns, identity=()
        )
        joined_df = salted_join(
            child_df, flags_df, deleted_df.columns, "left", hot=hot_keys
        )
        return joined_df.select(*child_df.columns, "_orphaned")

    is_orphaned = F.col("_orphaned").isNotNull()
    for name in TopologicalSorter(parents).static_order():
        df = tables[name].withColumns(
            {
                DELETED: conditions.get(name, F.lit(False)).eqNullSafe(True),
                UPDATED: F.lit(False),
            }
        )
        for fk in cascading_fks:
            if fk.table == name:
                flagged_df = flag_orphans(df, fk)
                df = flagged_df.withColumn(DELETED, F.col(DELETED) | is_orphaned).drop(
                    "_orphaned"
                )
        marked_tables[name] = df

    result = dict(marked_tables)
    for fk in foreign_keys:
        if fk.on_delete == "set null":
            set_null_exprs = {
                fk.column: F.when(~is_orphaned, F.col(fk.column)),
                UPDATED: F.col(UPDATED) | is_orphaned,
            }
            flagged_df = flag_orphans(result[fk.table], fk)
            result[fk.table] = flagged_df.withColumns(set_null_exprs).drop("_orphaned")
    return result
