"""Sinks for event streams with at-least-once delivery and unbounded lateness.

A watermark would drop late rows, and without one Spark's state store grows indefinitely. These
sinks instead deduplicate against keys in date-partitioned tables, and each batch reads only its
own dates. Keys and results are committed atomically, so replaying a batch is idempotent.
Events with the same ``key`` must be identical, and neither ``key`` nor ``time`` may be null.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.times import floor_time
from tablewright.operators.slicing import MergeableAggregate
from tablewright.operators.timelines import merge_sessions
from tablewright.parallel import run_concurrently
from tablewright.storage.increments import (
    parse_dates,
    expand_dates,
    collect_dates,
    unseen_part,
)
from tablewright.storage.scratch import StagedResult, stage
from tablewright.storage.store import Append, Replace, TableStore

DAY = "event_date"
_NEW_EVENTS = "_new_events"


@dataclass
class IngestSink:
    """Stores each event once in ``table``, or in ``<table>_quarantine`` if ``is_bad`` is true."""

    store: TableStore
    table: str
    key: str
    time: str
    is_bad: Column

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        dated_df = batch.withColumn(DAY, F.col(self.time).cast("date"))
        is_bad = self.is_bad.eqNullSafe(True)
        events_by_table = {
            self.table: dated_df.where(~is_bad),
            f"{self.table}_quarantine": dated_df.where(is_bad),
        }
        dedup_tasks = [
            partial(unseen_part, self.store, table, events_df, self.key, DAY)
            for table, events_df in events_by_table.items()
        ]
        self.store.publish(*run_concurrently(self.store.spark, dedup_tasks))
        for table in events_by_table:
            self.store.compact(table)


@dataclass
class SummarySink(ABC):
    """Aggregates each event into ``table`` exactly once; ``<table>_seen`` tracks processed keys."""

    store: TableStore
    table: str
    key: str
    time: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen_table = f"{self.table}_seen"
        dated_df = batch.withColumn(DAY, F.col(self.time).cast("date"))
        unseen = unseen_part(self.store, seen_table, dated_df, self.key, DAY)
        new_events = stage(unseen.rows, days=collect_dates(F.col(DAY)))
        if new_events.count or self.table not in self.store:
            new_keys = replace(unseen, rows=new_events.rows.select(self.key, DAY))
            self.fold(
                new_events.rows, parse_dates(new_events.measures["days"]), new_keys
            )
            self.store.compact(seen_table)
        new_events.discard()

    @abstractmethod
    def fold(self, events_df: DataFrame, days: set[date], new_keys: Append) -> None:
        """Merge new events, which fall on ``days``, and commit the result with ``new_keys``."""


@dataclass
class SlidingWindowSink(SummarySink):
    """Maintains ``totals`` over sliding windows of ``length`` that start every ``slide``.

    Events are pre-aggregated per slide, then exploded into their windows. The table has one row
    per window regardless of event volume, so it is overwritten in full.
    """

    length: timedelta
    slide: timedelta
    totals: Mapping[str, MergeableAggregate]

    def __post_init__(self) -> None:
        if self.length % self.slide:
            raise ValueError("the length of a window must be a whole number of slides")

    def fold(self, events_df: DataFrame, days: set[date], new_keys: Append) -> None:
        slides_df = events_df.groupBy(
            floor_time(F.col(self.time), self.slide).alias("slide")
        ).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in self.totals.items()]
        )
        window_start = F.col("slide") - F.lit(self.slide) * F.col("age")
        windows_df = slides_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(self.length // self.slide - 1)))
        ).select(
            window_start.alias("window_start"),
            (window_start + F.lit(self.length)).alias("window_end"),
            *self.totals,
        )
        if self.table in self.store:
            windows_df = windows_df.unionByName(self.store.read(self.table))
        merged_df = windows_df.groupBy("window_start", "window_end").agg(
            *[
                agg.aggregate(F.col(name)).alias(name)
                for name, agg in self.totals.items()
            ]
        )
        self.store.publish(new_keys, Replace(self.table, merged_df))


@dataclass
class SessionWindowSink(SummarySink):
    """Sessionizes events per group, starting a new session after a gap longer than ``max_gap``.

    Sessions are partitioned by end date. A batch reads only partitions that could hold a session
    near its events, merges only the sessions of its own groups, and rewrites only partitions with
    a superseded session. Events with a null group key are ignored.
    """

    group_by: Sequence[str]
    max_gap: timedelta
    sums: Mapping[str, Column]

    def fold(self, events_df: DataFrame, days: set[date], new_keys: Append) -> None:
        sessions_df = events_df.dropna(subset=list(self.group_by)).select(
            *self.group_by,
            F.col(self.time).alias("first_at"),
            F.col(self.time).alias("last_at"),
            *[value.alias(name) for name, value in self.sums.items()],
            F.lit(1).alias(_NEW_EVENTS),
        )
        note_key = f"most days in one of {self.table}"
        max_span_days = self.store.note(note_key, 0)
        existing_df = None
        if self.table in self.store:
            gap_days = self.max_gap.days + 1
            candidate_df = self.store.read(
                self.table, expand_dates(days, gap_days, gap_days + max_span_days)
            )
            groups_df = sessions_df.select(*self.group_by).distinct()
            existing_df = candidate_df.join(groups_df, groups_df.columns, "left_semi")
            sessions_df = sessions_df.unionByName(
                existing_df.drop("last_date"), allowMissingColumns=True
            )
        first_day, last_day = (
            F.col(name).cast("date") for name in ("first_at", "last_at")
        )
        merged = stage(
            merge_sessions(
                sessions_df, self.group_by, self.max_gap, [*self.sums, _NEW_EVENTS]
            ),
            longest=F.max(F.datediff(last_day, first_day)),
        )
        notes = {note_key: max(max_span_days, merged.measures["longest"] or 0)}
        self.store.publish(new_keys, self._change(merged, existing_df), notes=notes)
        self.store.compact(self.table)
        merged.discard()

    def _change(self, merged: StagedResult, existing_df: DataFrame | None) -> Replace:
        """Build a change that upserts sessions with new events, removing those they supersede."""
        has_new_events = F.col(_NEW_EVENTS).isNotNull()
        updated_df = merged.rows.where(has_new_events).drop(_NEW_EVENTS)
        updated_df = updated_df.withColumn("last_date", F.col("last_at").cast("date"))
        if existing_df is None:
            return Replace(self.table, updated_df, "last_date")
        session_key = [*self.group_by, "first_at"]
        superseded_df = existing_df.join(
            merged.rows.where(~has_new_events), session_key, "left_anti"
        )
        days = parse_dates(
            superseded_df.agg(collect_dates(F.col("last_date"))).first()[0]
        )
        unchanged_df = self.store.read(self.table, days).join(
            superseded_df, session_key, "left_anti"
        )
        return Replace(
            self.table, updated_df.unionByName(unchanged_df), "last_date", days
        )
