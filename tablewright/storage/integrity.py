"""Table constraints that are declared once and enforced on every subsequent write."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.skew import salted_join
from tablewright.storage.scratch import StagedResult, stage


class ConstraintError(ValueError):
    """Raised when a write violates constraints. ``violations`` maps their names to row counts."""

    def __init__(self, table: str, violations: dict[str, int]):
        summary = ", ".join(
            f"{name} ({count} rows)" for name, count in violations.items()
        )
        super().__init__(f"the change to {table} would break {summary}")
        self.violations = violations


@dataclass(frozen=True)
class Constraint:
    """A constraint on ``table``, with a ``name`` that is unique within its database.

    A 'check' takes a SQL ``condition`` and passes if it is true or null; the other kinds take
    ``columns``. Keys containing a null pass 'unique' and 'foreign key' but fail 'primary key'.
    A foreign key without ``on_delete`` rejects the deletion of a referenced row.
    """

    name: str
    table: str
    kind: Literal["not null", "check", "unique", "primary key", "foreign key"]
    columns: Sequence[str] = ()
    condition: str | None = None
    parent: str | None = None
    parent_columns: Sequence[str] = ()
    on_delete: Literal["cascade", "set null"] | None = None


def count_violations(
    constraints: Sequence[Constraint],
    read_table: Callable[[str], DataFrame],
    appended_df: DataFrame | None = None,
) -> dict[str, int]:
    """Count the violating rows for each failed constraint in a single Spark query.

    For an append to an already valid table, pass ``appended_df`` so that existing rows are read
    only for uniqueness checks.
    """
    count_dfs = []
    for table in {constraint.table for constraint in constraints}:
        table_constraints = [
            constraint for constraint in constraints if constraint.table == table
        ]
        candidate_df = read_table(table) if appended_df is None else appended_df
        row_checks = [
            c
            for c in table_constraints
            if c.kind in ("not null", "check", "primary key")
        ]
        if row_checks:
            violated = F.array_compact(
                F.array(*[F.when(_violation_condition(c), c.name) for c in row_checks])
            )
            count_dfs.append(candidate_df.select(F.explode(violated), F.lit(1)))
        for key in table_constraints:
            if key.kind in ("unique", "primary key"):
                violations_df = _key_counts(read_table(table), key).where("_rows > 1")
            elif key.kind == "foreign key":
                violations_df = _find_orphan_keys(
                    candidate_df, read_table(key.parent), key
                )
            else:
                continue
            count_dfs.append(violations_df.select(F.lit(key.name), "_rows"))
    if not count_dfs:
        return {}
    totals_df = (
        reduce(DataFrame.union, count_dfs)
        .toDF("name", "rows")
        .groupBy("name")
        .sum("rows")
    )
    return dict(sorted(totals_df.collect()))


def cascade_delete(
    constraints: Sequence[Constraint],
    read_table: Callable[[str], DataFrame],
    table: str,
    remaining_df: DataFrame,
) -> dict[str, DataFrame]:
    """Return each affected table's new state after a delete leaves ``remaining_df`` in ``table``.

    Orphaned keys are tracked for each foreign key with an ON DELETE action until no more are found.
    Cyclic foreign keys take one pass per level, and each pass writes only the orphaned keys.
    """
    # Apply cascades first, so that SET NULL cannot hide a row from them.
    foreign_keys = [
        c
        for action in ("cascade", "set null")
        for c in constraints
        if c.on_delete == action
    ]
    if not any(key.parent == table for key in foreign_keys):
        return {table: remaining_df}
    # Materialize so that all steps see the same rows, even with a nondeterministic predicate.
    remaining_df = stage(remaining_df).rows
    orphan_keys: dict[str, StagedResult] = {}

    def read_initial_state(name: str) -> DataFrame:
        return remaining_df if name == table else read_table(name)

    def build_next_state(name: str) -> DataFrame:
        df = read_initial_state(name)
        for key in foreign_keys:
            if key.table == name and key.name in orphan_keys:
                df = _apply_delete_action(df, key, orphan_keys[key.name].rows)
        return df

    changed, pending = {table}, {table}
    while pending:
        parent = pending.pop()
        for key in (key for key in foreign_keys if key.parent == parent):
            previous = orphan_keys.get(key.name)
            current = stage(
                _find_orphan_keys(
                    read_initial_state(key.table), build_next_state(parent), key
                )
            )
            if current.count > (previous.count if previous else 0):
                changed.add(key.table)
                pending.add(key.table)
            orphan_keys[key.name] = current
            if previous:
                previous.discard()
    return {name: build_next_state(name) for name in sorted(changed)}


def _apply_delete_action(
    df: DataFrame, key: Constraint, orphan_keys_df: DataFrame
) -> DataFrame:
    if key.on_delete == "cascade":
        return salted_join(df, orphan_keys_df, key.columns, "left_anti").to(df.schema)
    set_null_exprs = {
        name: F.when(F.isnull("_rows"), F.col(name)) for name in key.columns
    }
    return (
        salted_join(df, orphan_keys_df, key.columns, "left")
        .withColumns(set_null_exprs)
        .to(df.schema)
    )


def _find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: Constraint
) -> DataFrame:
    parent_keys_df = parent_df.select(*key.parent_columns).toDF(*key.columns)
    return _key_counts(child_df, key).join(
        parent_keys_df, parent_keys_df.columns, "left_anti"
    )


def _violation_condition(constraint: Constraint) -> Column:
    if constraint.kind == "check":
        return ~F.expr(constraint.condition)
    return reduce(or_, map(F.isnull, constraint.columns))


def _key_counts(df: DataFrame, key: Constraint) -> DataFrame:
    """Count rows per non-null key. Pre-aggregating keeps hot keys from skewing later joins."""
    non_null_df = df.dropna(subset=list(key.columns))
    return non_null_df.groupBy(*key.columns).agg(F.count("*").alias("_rows"))
