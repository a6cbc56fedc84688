"""Streaming updates of account labels from registration and risk-list events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from callweave.operators.call_graph import CLEAN, FLAGGED, earliest_event_times
from callweave.sources.versioned import VersionedTable
from callweave.streaming.job import StreamJob


class AccountLabels(StreamJob):
    """Labels each registered id as flagged or clean. Risk-list events are held in state until the account arrives."""

    @property
    def labels(self) -> VersionedTable:
        """One row per registered id, with its label and earliest registration and risk-list timestamps."""
        schema = "id bigint, label int, registered_at timestamp_ntz, flagged_at timestamp_ntz"
        return self._table("labels", schema, "id")

    def start(self, accounts: DataFrame, flagged: DataFrame) -> list[StreamingQuery]:
        """Start processing the account and risk-list streams."""
        members = earliest_event_times(accounts, flagged).filter(
            col("registered_at").isNotNull()
        )
        label = when(col("flagged_at").isNotNull(), FLAGGED).otherwise(CLEAN)
        return [self._write("labels", members.withColumn("label", label), self.labels)]
