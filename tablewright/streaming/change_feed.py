"""Change data capture (CDC) sink that handles late, duplicate and out-of-order changes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.ordering import desc
from tablewright.operators.top import first_per_group
from tablewright.storage.store import Append, Replace, TableStore

_VERSION, _DELETED = "_version", "_deleted"

# Pending changes are merged into the base table once they exceed this fraction of its row count.
FOLD_SHARE = 0.2


@dataclass
class ChangeFeedSink:
    """A sink that applies the latest change per ``key``, ordered by ``time``, then ``change_id``.

    Uses merge-on-read to avoid rewriting a large table for every batch. The view ``table``
    combines the base table ``<table>_settled`` with ``<table>_pending``, where changes are appended
    until there are enough to merge into the base table. Rows are versioned and deletes leave a
    tombstone, so stale or duplicate changes have no effect. Changes that fail ``is_valid`` are
    deduplicated and written to ``<table>_quarantine``.
    """

    store: TableStore
    table: str
    change_schema: StructType
    key: str
    time: str
    change_id: str
    values: Mapping[str, Column]
    is_delete: Column
    is_valid: Column

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table from ``rows`` if it does not exist. Any change supersedes them."""
        if self.table in self.store:
            return
        null_change = F.lit(None).cast(self.change_schema).alias("change")
        empty_df = self._versioned(
            rows.sparkSession.range(0).select(null_change).select("change.*")
        )
        initial_df = empty_df.unionByName(
            rows.select(self.key, *self.values), allowMissingColumns=True
        )
        view_sql = f"""
            SELECT * EXCEPT ({_VERSION}, {_DELETED}) FROM ({self._latest_versions()})
            WHERE {_DELETED} IS NOT TRUE
        """
        writes = Replace(self._settled, initial_df), Replace(self._pending, empty_df)
        self.store.publish(*writes, views={self.table: view_sql})

    def read(self) -> DataFrame:
        """Read the table with all changes so far applied."""
        return self.store.read(self.table)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = self.is_valid.eqNullSafe(True) & F.col(self.key).isNotNull()
        quarantine_table = f"{self.table}_quarantine"
        rejected_df = batch.where(~is_valid).distinct()
        if quarantine_table in self.store:
            rejected_df = rejected_df.join(
                self.store.read(quarantine_table), self.change_id, "left_anti"
            )
        latest_df = first_per_group(
            self._versioned(batch.where(is_valid)), [self.key], [desc(_VERSION)]
        )
        self.store.publish(
            Append(self._pending, latest_df), Append(quarantine_table, rejected_df)
        )
        self._fold_if_due()
        self.store.compact(self._pending)
        self.store.compact(quarantine_table)

    @property
    def _settled(self) -> str:
        return f"{self.table}_settled"

    @property
    def _pending(self) -> str:
        return f"{self.table}_pending"

    def _versioned(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.select(
            self.key,
            *[value.alias(name) for name, value in self.values.items()],
            F.struct(self.time, self.change_id).alias(_VERSION),
            self.is_delete.alias(_DELETED),
        )

    def _latest_versions(self) -> str:
        """Build SQL for the latest version of each key, ranking only keys with pending changes."""
        settled = f"{{{self._settled}}}"
        pending = f"{{{self._pending}}}"
        key = f"`{self.key}`"
        return f"""
            SELECT * EXCEPT (_place)
            FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_VERSION} DESC) _place
                  FROM (SELECT * FROM {pending}
                        UNION ALL SELECT * FROM {settled} SEMI JOIN {pending} USING ({key})))
            WHERE _place = 1
            UNION ALL SELECT * FROM {settled} ANTI JOIN {pending} USING ({key})
        """

    def _fold_if_due(self) -> None:
        pending_df = self.store.read(self._pending)
        if pending_df.count() > FOLD_SHARE * self.store.read(self._settled).count():
            self.store.publish(
                Replace(self._settled, self.store.query(self._latest_versions())),
                Replace(self._pending, pending_df.limit(0)),
            )
