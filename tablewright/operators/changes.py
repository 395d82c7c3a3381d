"""``INSERT``, ``UPDATE``, ``DELETE``, ``MERGE`` and ``ALTER``, which Parquet tables lack.

Each function returns a DataFrame of rows or of a table's next state. ``TableStore`` commits it.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import drop_existing_keys
from tablewright.operators.ordering import Order
from tablewright.operators.skew import salted_join
from tablewright.operators.slicing import ordered_table, row_count
from tablewright.schemas import SchemaError, require_columns, require_schema
from tablewright.storage.scratch import stage


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows of a merge have the same key."""


def prepare_insert_rows(
    table: DataFrame,
    source_df: DataFrame,
    defaults: Mapping[str, object] | None = None,
    skip_existing: Sequence[str] = (),
) -> DataFrame:
    """Align ``source_df`` with the schema of ``table`` for appending, matching columns by name.

    Missing columns are filled with their default, or null; explicit nulls are preserved. Rows
    whose ``skip_existing`` key is already in the table are dropped; for a small batch the
    table's keys are scanned but not shuffled.
    """
    defaults = defaults or {}
    require_columns(table, [*source_df.columns, *defaults])
    if skip_existing:
        batch = stage(source_df)
        source_df = drop_existing_keys(batch.rows, table, skip_existing, batch.count)
    missing_cols = [name for name in table.columns if name not in source_df.columns]
    filled_df = source_df.withColumns(
        {name: F.lit(defaults.get(name)) for name in missing_cols}
    )
    return filled_df.select(
        [F.col(field.name).cast(field.dataType) for field in table.schema]
    )


def update(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows where ``condition`` is true. All expressions use the pre-update values."""
    require_columns(table, assignments)
    update_exprs = {
        name: F.when(condition, value.cast(table.schema[name].dataType)).otherwise(
            F.col(name)
        )
        for name, value in assignments.items()
    }
    return table.withColumns(update_exprs)


def delete(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is true; rows where it is null are kept."""
    return table.where(~condition.eqNullSafe(True))


def drop_conflicting_rows(
    table: DataFrame, source_df: DataFrame, unique_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """The ``rows`` that ``INSERT ... ON CONFLICT DO NOTHING`` adds to a table with these keys.

    Of new rows that share a key, their content picks one, key by key. A key that holds a null
    conflicts with nothing.
    """
    for keys in unique_keys:
        source_df = salted_join(source_df, table.select(*keys), keys, "left_anti").to(
            source_df.schema
        )
    for keys in unique_keys:
        has_null = reduce(or_, map(F.isnull, keys))
        packed_df = source_df.where(~has_null).select(
            *keys, F.struct("*").alias("_row")
        )
        deduped_df = packed_df.groupBy(*keys).agg(
            F.min_by("_row", F.to_json("_row")).alias("_row")
        )
        source_df = stage(
            source_df.where(has_null).union(deduped_df.select("_row.*"))
        ).rows
    return source_df


def upsert(
    table: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column,
) -> DataFrame:
    """Insert rows with new keys and update matches, like ``INSERT ... ON CONFLICT DO UPDATE``.

    ``assignments`` and ``condition`` can reference the existing row, and the source row as
    ``excluded``. Keys containing a null are always inserted. Duplicate source keys raise
    ``AmbiguousMergeError``.
    """
    _require_distinct_keys(source_df, keys)
    proposed_df = source_df.select(*keys, F.struct("*").alias("excluded"))
    joined_df = salted_join(table, proposed_df, keys, "left")
    updated_df = update(
        joined_df, F.col("excluded").isNotNull() & condition, assignments
    )
    inserts_df = salted_join(source_df, table.select(*keys), keys, "left_anti")
    return updated_df.drop("excluded").unionByName(inserts_df).to(table.schema)


def _require_distinct_keys(df: DataFrame, keys: Sequence[str]) -> None:
    duplicate = (
        df.dropna(subset=list(keys)).groupBy(*keys).count().where("count > 1").first()
    )
    if duplicate:
        raise AmbiguousMergeError(
            f"the source of a merge repeats a key: {duplicate.asDict()}"
        )


def merge(
    table: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    delete_when: Column | None = None,
) -> DataFrame:
    """Update, insert or delete by key, adding an ``outcome`` of 'kept', 'updated' or 'inserted'.

    ``assignments`` and ``delete_when`` are expressions over ``source_df``. Unassigned columns
    keep their values and are null in inserted rows. Duplicate source keys raise
    ``AmbiguousMergeError``.
    """
    require_columns(table, [*keys, *assignments])
    is_delete = F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
    staged_source = stage(
        source_df.select(
            *[F.col(key).cast(table.schema[key].dataType) for key in keys],
            is_delete.alias("_deletes"),
            *[value.alias(f"_new_{name}") for name, value in assignments.items()],
        )
    )
    keys = list(keys)
    _require_distinct_keys(staged_source.rows, keys)

    # Unlike a full join, a left join can broadcast a small source and avoid shuffling the table.
    has_source = F.col("_deletes").isNotNull()
    existing_df = table.join(staged_source.rows, keys, "left").withColumn(
        "outcome", F.when(has_source, "updated").otherwise("kept")
    )
    unmatched_df = drop_existing_keys(
        staged_source.rows, table, keys, staged_source.count
    )
    combined_df = existing_df.unionByName(
        unmatched_df.withColumn("outcome", F.lit("inserted")), allowMissingColumns=True
    )
    new_values = {name: F.col(f"_new_{name}") for name in assignments}
    merged_df = update(delete(combined_df, F.col("_deletes")), has_source, new_values)
    return merged_df.select(*table.columns, "outcome")


def diff_tables(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two table snapshots by unique key to find 'added', 'removed' and 'changed' rows.

    Returns the keys, the change type as ``difference`` and, for changed rows, ``changed_columns``.
    """
    require_schema(after_df.schema, before_df.schema, "the later state")
    value_cols = [name for name in before_df.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    joined_df = before_df.select(*keys, F.struct(*value_cols).alias("_old")).join(
        after_df.select(*keys, F.struct(*value_cols).alias("_new")), list(keys), "full"
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = F.concat_ws(
        ",", *[F.when(~old[name].eqNullSafe(new[name]), name) for name in value_cols]
    )
    return joined_df.where(~old.eqNullSafe(new)).select(
        *keys,
        change_type.alias("difference"),
        F.when(change_type == "changed", changed_cols).alias("changed_columns"),
    )


def alter_schema(
    table: DataFrame,
    *,
    add: Mapping[str, Column] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    retype: Mapping[str, str] | None = None,
) -> DataFrame:
    """Migrate to a new schema. All arguments refer to columns by their original names."""
    add, rename, retype = add or {}, rename or {}, retype or {}
    require_columns(table, drop)
    require_columns(table.drop(*drop), [*rename, *retype])
    retained_cols = [name for name in table.columns if name not in drop]
    new_names = [*(rename.get(name, name) for name in retained_cols), *add]
    duplicates = [
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    ]
    if duplicates:
        raise SchemaError(f"several columns would be called {duplicates}")
    exprs = [
        F.col(name).cast(retype[name]) if name in retype else F.col(name)
        for name in retained_cols
    ]
    return table.select(*exprs, *add.values()).toDF(*new_names)


def with_identity_column(
    df: DataFrame, name: str, order: Order, start: int = 1
) -> DataFrame:
    """Add consecutive ids from ``start`` in the given ``order``, regardless of partitioning."""
    staged = stage(df)
    numbered = ordered_table(staged.rows, order, staged.count).with_running(
        **{name: row_count()}
    )
    return numbered.rows().withColumn(name, F.col(name) + (start - 1))
