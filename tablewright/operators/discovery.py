"""Profile tables to discover undeclared constraints that hold exactly or approximately."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.skew import find_hot_keys
from tablewright.schemas import require_columns
from tablewright.storage.scratch import stage, temporary_tables

PAIRS_PER_TASK = 1_000_000

# Columns are encoded by index during shuffles and mapped back to their names in the report.
_SIDES = ("determinant", "dependent")
_PAIR_FIELDS = ("determinant", "value", "dependent", "dependent_value")


def find_foreign_key_candidates(
    tables: Mapping[str, DataFrame], min_percent: int = 90
) -> DataFrame:
    """Find likely foreign keys among the columns of ``tables``, which must share a data type.

    A ``parent`` column must be unique and match at least ``min_percent`` of the ``child_rows``.
    Returns child and parent as 'table.column', with the ``orphan_rows`` that would violate the
    foreign key and how many ``parent_values`` are referenced (``used_values``). Nulls are ignored.

    To avoid pairwise joins, each value is mapped to the set of columns containing it, and values
    with the same set are counted together (Kruse, Papenbrock and Naumann, BTW 2015). Every
    collected list is bounded by the number of columns.
    """
    unpivoted_df = reduce(
        DataFrame.union, [_unpivot_columns(name, df) for name, df in tables.items()]
    )
    column_counts = F.sort_array(F.collect_list(F.struct("child", "count")))
    overlaps_df = (
        unpivoted_df.groupBy("value", "child")
        .count()
        .groupBy("value")
        .agg(column_counts.alias("uses"))
        .select(F.col("uses.child").alias("holders"), F.inline("uses"))
        .groupBy("holders", "child")
        .agg(F.count("*").alias("values"), F.sum("count").alias("rows"))
        .withColumn("parent", F.explode("holders"))
        .groupBy("child", "parent")
        .agg(F.sum("values").alias("values"), F.sum("rows").alias("rows"))
    )
    is_self_pair = F.col("child") == F.col("parent")
    column_totals = {
        f"{side}_{metric}": F.max(F.when(is_self_pair, F.col(metric))).over(
            Window.partitionBy(side)
        )
        for side in ("child", "parent")
        for metric in ("rows", "values")
    }
    return (
        overlaps_df.withColumns(column_totals)
        .where(~is_self_pair & (F.col("parent_rows") == F.col("parent_values")))
        .where(100 * F.col("rows") >= min_percent * F.col("child_rows"))
        .selectExpr(
            "child",
            "parent",
            "child_rows",
            "child_rows - rows AS orphan_rows",
            "parent_values",
            "values AS used_values",
        )
    )


def find_functional_dependencies(
    df: DataFrame, columns: Sequence[str], pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Measure how closely ``determinant`` -> ``dependent`` holds for each pair of ``columns``.

    ``checked_rows`` counts rows with a non-null determinant and ``groups`` its distinct values.
    ``broken_groups`` have more than one dependent value, counting null as a value.
    ``violating_rows`` is the minimum number of rows to remove for the dependency to hold (the g3
    measure of Kivinen and Mannila, 1995). All-null columns are not reported as determinants.
    Values are compared as strings.

    All columns are read in one scan, and each pair is counted once for both directions. Spark
    would size partitions by the narrow input rows, before they are exploded into value pairs, so
    every step uses buckets of about ``pairs_per_task`` pairs. This does not affect the result.
    """
    require_columns(df, columns)
    if len(set(columns)) < max(2, len(columns)):
        raise ValueError("name two or more columns, each once")

    string_cols = {
        f"value_{i}": F.col(name).cast("string") for i, name in enumerate(columns)
    }
    cardinalities = {name: F.approx_count_distinct(name) for name in string_cols}
    indexed_cols = [(F.lit(i), F.col(name)) for i, name in enumerate(string_cols)]
    pairs = [
        _pair_struct(*left, *right) for left, right in combinations(indexed_cols, 2)
    ]
    numbered_df = df.select(
        *string_cols.values(), F.monotonically_increasing_id()
    ).toDF(*string_cols, "row")
    with temporary_tables() as keep:
        staged = stage(numbered_df, **cardinalities)
        num_buckets = max(
            staged.count * len(pairs) // pairs_per_task + 1,
            df.sparkSession.sparkContext.defaultParallelism,
        )
        # Bucket by the highest-cardinality column: rows that match on it share the most pairs,
        # which makes partial aggregation effective.
        bucket_col = max(string_cols, key=staged.measures.get)
        hot_keys = find_hot_keys(staged.rows, [bucket_col], ["row"], staged.count)
        salt = (
            [F.when(hot_keys.contain([bucket_col]), F.col("row"))] if hot_keys else []
        )
        pairs_df = _repartition_by_bucket(
            staged.rows, num_buckets, bucket_col, *salt
        ).select("lot", F.inline(F.array(*pairs)))
        name_exprs = [F.lit([*columns])[F.col(side)].alias(side) for side in _SIDES]
        report_df = (
            _compute_group_stats(pairs_df, num_buckets)
            .groupBy(*name_exprs)
            .agg(
                F.sum("size").alias("checked_rows"),
                F.count("*").alias("groups"),
                F.count_if(F.col("agreeing") < F.col("size")).alias("broken_groups"),
                F.sum(F.col("size") - F.col("agreeing")).alias("violating_rows"),
            )
        )
        return keep(stage(report_df)).rows


def _compute_group_stats(pairs_df: DataFrame, num_buckets: int) -> DataFrame:
    """Compute ``size`` and ``agreeing`` for each determinant group, in both directions.

    ``agreeing`` is the row count of the group's most frequent dependent value. Totals are
    pre-aggregated within buckets, so a frequent value is shuffled as one row per bucket.
    """
    group_keys = [*_SIDES, "value"]
    total_size = F.sum("size").alias("size")
    mode_count = F.max("agreeing").alias("agreeing")
    fields = [*map(F.col, _PAIR_FIELDS)]
    directed_pairs = F.inline(
        F.array(_pair_struct(*fields), _pair_struct(*fields[2:], *fields[:2]))
    )
    pair_counts_df = pairs_df.groupBy("lot", *_PAIR_FIELDS).agg(
        F.count("*").alias("size")
    )
    partial_df = (
        _repartition_by_bucket(pair_counts_df, num_buckets, *_PAIR_FIELDS)
        .groupBy("lot", *_PAIR_FIELDS)
        .agg(total_size)
        .select("lot", directed_pairs, "size", F.col("size").alias("agreeing"))
        .where(F.col("value").isNotNull())
        .groupBy("lot", *group_keys)
        .agg(total_size, mode_count)
    )
    return (
        _repartition_by_bucket(partial_df, num_buckets, *group_keys)
        .groupBy("lot", *group_keys)
        .agg(total_size, mode_count)
    )


def _pair_struct(*fields: Column) -> Column:
    return F.struct(*[field.alias(name) for field, name in zip(fields, _PAIR_FIELDS)])


def _repartition_by_bucket(
    df: DataFrame, num_buckets: int, *keys: Column | str
) -> DataFrame:
    """Hash rows into one partition per bucket (``lot``), so grouping by it needs no new shuffle."""
    return df.withColumn(
        "lot", F.pmod(F.hash(*keys), F.lit(num_buckets))
    ).repartitionById(num_buckets, "lot")


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    unpivoted_df = df.unpivot([], df.columns, "child", "value").dropna()
    return unpivoted_df.withColumn("child", F.concat(F.lit(f"{table_name}."), "child"))
