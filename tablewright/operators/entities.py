"""Entity resolution: merge duplicate records and remap references to the surviving record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.recursion import connected_components
from tablewright.operators.skew import salted_join


def find_survivors(
    df: DataFrame, row_id: str, identifiers: Sequence[Column]
) -> DataFrame:
    """Map each duplicate's id (``merged_id``) to the lowest id in its cluster (``survivor_id``).

    Rows match if they share any non-null identifier, and matches are transitive. Each row is
    linked only to the lowest id with the same value, so common values cause no pair explosion.
    """
    values = F.array(*[identifier.cast("string") for identifier in identifiers])
    match_keys_df = df.select(
        F.col(row_id).alias("id"), F.posexplode(values).alias("kind", "value")
    )
    match_keys_df = match_keys_df.where(F.col("value").isNotNull())
    shared_df = (
        match_keys_df.groupBy("kind", "value")
        .agg(F.min("id").alias("lowest"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    edges_df = salted_join(
        match_keys_df, shared_df, ["kind", "value"], "inner", identity=["id"]
    )
    components_df = connected_components(edges_df, "id", "lowest").where(
        "node != group_id"
    )
    return components_df.selectExpr("node AS merged_id", "group_id AS survivor_id")


def remap_references(df: DataFrame, fk_col: str, survivors_df: DataFrame) -> DataFrame:
    """Replace merged ids in ``fk_col`` with survivor ids; nulls and other values are unchanged."""
    mapping_df = survivors_df.select("merged_id", "survivor_id").toDF(
        fk_col, "_survivor"
    )
    joined_df = salted_join(df, mapping_df, [fk_col], "left")
    return joined_df.withColumn(fk_col, F.coalesce("_survivor", fk_col)).select(
        df.columns
    )
