"""Match a request stream with a response stream, regardless of arrival order or lateness.

A stream-stream join needs watermarks to emit unmatched rows, and watermarks drop late data. Both
sides are instead stored in date-partitioned tables, and a batch reads only the dates it can match.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.times import epoch_micros, to_micros
from tablewright.operators.joins import asof_join
from tablewright.storage.increments import (
    parse_dates,
    expand_dates,
    collect_dates,
    unseen_part,
)
from tablewright.storage.scratch import stage
from tablewright.storage.store import Append, Replace, TableStore
from tablewright.streaming.events import DAY

WAIT_COLUMN = "wait_us"


class EventColumns(NamedTuple):
    """Column names for an event's unique 64-bit ID and its timestamp."""

    id: str
    time: str


@dataclass
class FirstResponseSink:
    """Stores each request in ``table`` with the ID and latency of its first response.

    A response matches if it shares the request's ``keys`` and occurs at most ``max_wait`` later;
    ties are broken by lowest ID. Null keys and responses without a timestamp never match. The two
    sinks must not run concurrently. Each commits atomically, so replaying a batch is idempotent.
    """

    store: TableStore
    table: str
    keys: Sequence[str]
    request: EventColumns
    answer: EventColumns
    max_wait: timedelta

    def take_requests(self, batch: DataFrame, batch_id: int) -> None:
        """Append new requests, matched against the responses already stored."""
        new_requests = self._unseen(self.table, batch, self.request)
        if self._answers in self.store:
            days = expand_dates(new_requests.rows_by_day, 0, self.max_wait.days + 1)
            result_df = self._matched(
                new_requests.rows, self.store.read(self._answers, days)
            )
        else:
            null_bigint = F.lit(None).cast("bigint")
            result_df = new_requests.rows.withColumns(
                {self.answer.id: null_bigint, WAIT_COLUMN: null_bigint}
            )
        self.store.publish(replace(new_requests, rows=result_df))
        self.store.compact(self.table)

    def take_answers(self, batch: DataFrame, batch_id: int) -> None:
        """Append new responses and rewrite partitions where a request's first response changes."""
        responses_df = batch.dropna(subset=[*self.keys, self.answer.time])
        new_responses = self._unseen(self._answers, responses_df, self.answer)
        if self.table not in self.store:
            self.store.publish(new_responses)
            return
        requests_df = self.store.read(
            self.table,
            expand_dates(new_responses.rows_by_day, self.max_wait.days + 1, 0),
        )
        sort_key = F.when(
            F.col(WAIT_COLUMN).isNotNull(), F.struct(WAIT_COLUMN, self.answer.id)
        )
        matched_df = self._matched(
            requests_df.withColumn("_known", sort_key), responses_df
        )
        is_better_match = F.coalesce(sort_key < F.col("_known"), sort_key.isNotNull())
        updates = stage(
            matched_df.where(is_better_match).drop("_known"),
            days=collect_dates(F.col(DAY)),
        )
        days = parse_dates(updates.measures["days"])
        unchanged_df = self.store.read(self.table, days).join(
            updates.rows, self.request.id, "left_anti"
        )
        self.store.publish(
            new_responses,
            Replace(self.table, updates.rows.unionByName(unchanged_df), DAY, days),
        )
        self.store.compact(self._answers)
        updates.discard()

    @property
    def _answers(self) -> str:
        return f"{self.table}_answers"

    def _unseen(self, table: str, batch: DataFrame, columns: EventColumns) -> Append:
        day = F.col(columns.time).cast("date").alias(DAY)
        events_df = batch.select(columns.id, *self.keys, columns.time, day)
        return unseen_part(self.store, table, events_df, columns.id, DAY)

    def _matched(self, requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        """Run a forward as-of join by reversing time and ID order, avoiding a pairwise join."""
        matched_df = asof_join(
            requests_df.withColumn("_asked", -epoch_micros(F.col(self.request.time))),
            responses_df.select(
                *self.keys,
                (-epoch_micros(F.col(self.answer.time))).alias("_answered"),
                F.bitwise_not(self.answer.id).alias("_reversed_id"),
            ),
            self.keys,
            left_time="_asked",
            right_time="_answered",
            left_id=self.request.id,
            right_id="_reversed_id",
        )
        wait_us = F.col("_asked") - F.col("_answered")
        within_max_wait = wait_us <= to_micros(self.max_wait)
        response_columns = {
            self.answer.id: F.when(within_max_wait, F.bitwise_not("_reversed_id")),
            WAIT_COLUMN: F.when(within_max_wait, wait_us),
        }
        return matched_df.withColumns(response_columns).drop(
            "_asked", "_answered", "_reversed_id"
        )
