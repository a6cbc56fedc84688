"""Streaming jobs that monitor the call feed: pair totals, dialling bursts, alerts and returned calls.

These jobs do not use the state store. They write history to a log indexed by call hour, and each batch reads
only the hours around its own calls. Duplicate call records are identical in all columns and so share an hour.
They are therefore deduplicated however late they arrive, at a cost that does not grow with the feed's history.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    floor,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from callweave.functions.times import epoch_seconds
from callweave.operators import calls as call_ops
from callweave.operators import cohorts
from callweave.operators.call_backs import find_call_backs
from callweave.operators.calls import PAIR_KEYS, contact_calls
from callweave.operators.skew import HotKeys, Lookup, matching
from callweave.sources import schemas
from callweave.sources.scratch import Stored, store
from callweave.sources.slotted_log import SlottedLog
from callweave.sources.versioned import VersionedTable
from callweave.streaming.job import StreamJob

_PAIR_SCHEMA = "phone string, receiverphone string"
_SECONDS_PER_HOUR, _HOURS_PER_DAY = 3_600, 24


class _CallMonitor(StreamJob):
    def _remember(
        self, calls: DataFrame, schema: str, version: str, margin: int = 0
    ) -> tuple[DataFrame, DataFrame]:
        """Append a batch's calls to the log, keeping the columns in the DDL string ``schema``.

        Return the deduplicated calls, and calls from earlier batches in the hours within ``margin`` seconds of them.
        """
        log = SlottedLog(self.spark, f"{self.folder}/calls", schema, _HOURS_PER_DAY)
        hour = floor(epoch_seconds("called_at") / _SECONDS_PER_HOUR)
        incoming = store(
            call_ops.deduplicate_calls(calls).withColumn("slot", hour),
            hours=collect_set("slot"),
        )
        margin_hours = math.ceil(margin / _SECONDS_PER_HOUR)
        hours = {
            hour + delta
            for hour in incoming.metrics["hours"]
            for delta in range(-margin_hours, margin_hours + 1)
        }
        history = log.read(hours, before=int(version))
        log.append(incoming.rows, int(version))
        return incoming.rows.drop("slot"), history.drop("slot", "batch")

    def _first_deliveries(self, calls: DataFrame, version: str) -> DataFrame:
        """Deduplicate calls within the batch and against earlier batches."""
        incoming, history = self._remember(calls, "call_id bigint", version)
        return incoming.join(history, "call_id", "left_anti")


class PairTotals(_CallMonitor):
    """Maintains relation rows from the feed, counting each call exactly once however late it arrives."""

    @property
    def totals(self) -> VersionedTable:
        """First call, last call, number of calls and talk time per directed pair."""
        aggs = {
            "first_call_time": F.min,
            "last_call_time": F.max,
            "total_num": F.sum,
            "durations_time": F.sum,
        }
        return self._table(
            "totals",
            ", ".join([_PAIR_SCHEMA, *(f"{name} bigint" for name in aggs)]),
            *PAIR_KEYS,
            **aggs,
        )

    @property
    def quarantine(self) -> VersionedTable:
        """Invalid calls excluded from the totals, with the rejection reason."""
        return self._table(
            "quarantine", f"{schemas.CALLS.toDDL()}, reason string", "call_id"
        )

    def start(self, calls: DataFrame) -> list[StreamingQuery]:
        """Start processing a stream of call records."""

        def process_batch(batch: Stored, version: str) -> None:
            new_calls = self._first_deliveries(
                call_ops.usable_calls(batch.rows), version
            )
            self.quarantine.add(call_ops.faulty_calls(batch.rows).distinct(), version)
            self.totals.add(call_ops.pair_totals(new_calls), version)

        return [self._process("totals", calls, process_batch)]


class DiallingBursts(_CallMonitor):
    """Detects phones that dial many distinct numbers within an hour, which can indicate a faked contact list."""

    @property
    def bursts(self) -> VersionedTable:
        """Callers with many distinct receivers in a one-hour window, sliding every 30 minutes."""
        schema = "phone string, window_start timestamp_ntz, n_receivers bigint, n_calls bigint"
        return self._table("bursts", schema, "phone", "window_start")

    @property
    def too_late(self) -> VersionedTable:
        """Calls received more than the allowed delay after their start time."""
        return self._table("too_late", schemas.CALLS.toDDL(), "call_id")

    def start(
        self, calls: DataFrame, min_receivers: int = 10, max_delay_hours: int = 24
    ) -> list[StreamingQuery]:
        """Start processing a stream of call records. Each batch recomputes the (caller, window) groups it affects."""
        is_late = col("received_at") > col("called_at") + lit(
            timedelta(hours=max_delay_hours)
        )
        window_start = window("called_at", "1 hour", "30 minutes")["start"]
        group_keys = ["phone", "window_start"]

        def process_batch(batch: Stored, version: str) -> None:
            on_time_calls = batch.rows.filter(~is_late).select(
                "call_id", *PAIR_KEYS, "called_at"
            )
            log_schema = f"call_id bigint, {_PAIR_SCHEMA}, called_at timestamp_ntz"
            incoming_and_history = self._remember(
                on_time_calls, log_schema, version, margin=_SECONDS_PER_HOUR
            )
            incoming, history = (
                df.withColumn("window_start", window_start)
                for df in incoming_and_history
            )
            counts = (
                incoming.union(matching(history, incoming.select(*group_keys)))
                .distinct()
                .groupBy(*group_keys)
                .agg(
                    count_distinct("receiverphone").alias("n_receivers"),
                    count("*").alias("n_calls"),
                )
            )
            self.too_late.add(batch.rows.filter(is_late).distinct(), version)
            self.bursts.add(counts.filter(col("n_receivers") >= min_receivers), version)

        return [self._process("bursts", contact_calls(calls), process_batch)]


class FlaggedCallAlerts(_CallMonitor):
    """Raises an alert when an unflagged member calls, or is called by, a phone that is already flagged."""

    @property
    def alerts(self) -> VersionedTable:
        """One row per call that triggered an alert."""
        schema = "call_id bigint, member_phone string, flagged_phone string, called_at timestamp_ntz, outgoing boolean"
        return self._table("alerts", schema)

    def start(
        self, calls: DataFrame, accounts: DataFrame, flagged: DataFrame
    ) -> list[StreamingQuery]:
        """Start checking a stream of call records against the accounts and the risk list as of startup.

        Only calls that trigger an alert are logged, so the benign majority adds nothing to the log.
        """
        events = cohorts.first_registrations(accounts).join(
            cohorts.first_listings(flagged), "phone", "full"
        )
        status_lookup = Lookup.of(events.withColumnRenamed("phone", "id"))

        def process_batch(batch: Stored, version: str) -> None:
            hot_keys = HotKeys.find(batch.rows, *PAIR_KEYS, n_rows=batch.n_rows)
            batch_alerts = call_ops.flagged_call_alerts(
                status_lookup.attach(batch.rows, *PAIR_KEYS, hot=hot_keys)
            )
            self.alerts.add(self._first_deliveries(batch_alerts, version), version)

        return [
            self._process(
                "alerts",
                contact_calls(calls).select("call_id", *PAIR_KEYS, "called_at"),
                process_batch,
            )
        ]


class ReturnedCalls(_CallMonitor):
    """Matches unanswered calls to their return calls, as evidence of a real two-way contact."""

    @property
    def matches(self) -> VersionedTable:
        """The earliest known return call for each unanswered call."""
        return self._table(
            "matches",
            f"call_id bigint, {_PAIR_SCHEMA}, return_call_id bigint, wait_seconds bigint",
            "call_id",
        )

    def start(self, calls: DataFrame, max_wait: int = 3_600) -> list[StreamingQuery]:
        """Start processing a stream of call records. A match is updated if an earlier return call arrives late."""

        def process_batch(batch: Stored, version: str) -> None:
            log_schema = f"call_id bigint, {_PAIR_SCHEMA}, called_at timestamp_ntz, talk_seconds bigint"
            incoming, history = self._remember(
                batch.rows, log_schema, version, margin=2 * max_wait
            )
            self.matches.add(find_call_backs(incoming, history, max_wait), version)

        feed = contact_calls(calls).select(
            "call_id", *PAIR_KEYS, "called_at", "talk_seconds"
        )
        return [self._process("matches", feed, process_batch)]
