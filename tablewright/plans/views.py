"""Materialized views: stored query results that change only when refreshed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.queries import query_store, query_tables
from tablewright.storage.store import Replace, TableStore


def create_materialized_view(
    store: TableStore, name: str, sql: str, daily_over: str | None = None
) -> None:
    """Materialize a query over the store's tables as ``name`` and save its definition.

    Set ``daily_over`` to a day-partitioned base table to refresh incrementally, recomputing only
    the changed partitions. The query must then read only that table, process each day
    independently and return the partition column.
    """
    _publish(
        store, name, query_store(store, sql), {"sql": sql, "daily_over": daily_over}
    )


def refresh_materialized_view(store: TableStore, name: str) -> None:
    """Refresh a view atomically. Readers see the old rows until the new ones are fully written."""
    metadata = store.note(f"view {name}")
    if metadata is None:
        raise LookupError(f"{name!r} is not a materialized view in {store.location}")
    base_table = metadata["daily_over"]
    if not base_table:
        _publish(store, name, query_store(store, metadata["sql"]), metadata)
        return
    changed_days = store.changed_days(base_table, metadata["base_state"])
    if changed_days:
        partition_col = F.col(store.day_column(base_table))
        is_stale = F.coalesce(partition_col.isin(changed_days - {None}), F.lit(False))
        if None in changed_days:
            is_stale |= partition_col.isNull()
        recomputed_df = query_tables(
            store.spark,
            {base_table: store.read(base_table, changed_days)},
            metadata["sql"],
        )
        _publish(
            store,
            name,
            store.read(name).where(~is_stale).unionByName(recomputed_df),
            metadata,
        )


def _publish(store: TableStore, name: str, df: DataFrame, metadata: dict) -> None:
    if metadata["daily_over"]:
        metadata = metadata | {"base_state": store.state(metadata["daily_over"])}
    store.publish(Replace(name, df), notes={f"view {name}": metadata})
