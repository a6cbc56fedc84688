"""Streaming jobs that incrementally extend a snapshot's graph with incoming calls.

Edges are append-only, so each triangle is completed in exactly one micro-batch: the one that adds
its last edge. All counts can therefore be updated incrementally instead of being recomputed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from callweave import defaults
from callweave.functions.columns import coalesce_zero
from callweave.operators.call_graph import call_edges, canonical
from callweave.operators.calls import PAIR_KEYS, contact_calls, calls_to_edges
from callweave.operators.contacts import as_vertices, contact_pairs
from callweave.operators.network import Network, to_bidirectional_arcs
from callweave.operators.skew import HotKeys, Lookup, matching
from callweave.operators.triangles import find_triangles, explode_edges
from callweave.sources import scratch
from callweave.sources.scratch import Stored
from callweave.sources.versioned import VersionedTable
from callweave.streaming.job import INITIAL_VERSION, StreamJob
from callweave.streaming.stored_graph import StoredGraph


class NewTriangles(StreamJob):
    """Reports each triangle that incoming calls complete on top of a snapshot's call graph."""

    @property
    def graph(self) -> StoredGraph:
        """The persisted graph of all edges seen so far."""
        return StoredGraph(self.spark, f"{self.folder}/graph", "bigint")

    @property
    def triangles(self) -> VersionedTable:
        """Triangles ``a < b < c``, each with the number of its edges that are not in the snapshot."""
        return self._table("triangles", "a bigint, b bigint, c bigint, n_new_edges int")

    def start(
        self,
        calls: DataFrame,
        snapshot: DataFrame,
        min_duration: int = defaults.MIN_DURATION,
    ) -> list[StreamingQuery]:
        """Start processing a stream of call records. The snapshot is read only on the first run."""
        if not self.triangles.versions():
            with scratch.scope(self.spark):
                self.graph.add(
                    canonical(call_edges(snapshot, min_duration)), int(INITIAL_VERSION)
                )
            self.triangles.add(self.triangles.read(), INITIAL_VERSION)

        def process_batch(batch: Stored, version: str) -> None:
            delta = self.graph.add(
                calls_to_edges(batch.rows, min_duration), int(version)
            )
            if delta.max_edges:
                self.triangles.add(
                    self.graph.completed_triangles(delta, int(version)), version
                )

        return [
            self._process(
                "triangles", calls.select(*PAIR_KEYS, "talk_seconds"), process_batch
            )
        ]


class OverlapRefresh(StreamJob):
    """Incrementally updates each registered phone's overlap score over its registered contacts, with no cut-off."""

    @property
    def scores(self) -> VersionedTable:
        """One row per registered phone with contacts."""
        return self._table(
            "scores",
            "phone string, n_contacts bigint, best_overlap bigint, score double",
            "phone",
        )

    @property
    def _graph(self) -> StoredGraph:
        return StoredGraph(self.spark, f"{self.folder}/graph", "string")

    @property
    def _members(self) -> VersionedTable:
        return self._table("members", "id string")

    @property
    def _overlaps(self) -> VersionedTable:
        """Per edge between members, the number of one endpoint's contacts in the other's closed neighbourhood."""
        return self._table(
            "overlaps", "a string, b string, n_common bigint", "a", "b", n_common=F.sum
        )

    def start(
        self, calls: DataFrame, snapshot: DataFrame, registered: DataFrame
    ) -> list[StreamingQuery]:
        """Start processing a stream of call records. The other two tables are read only on the first run."""
        if not self.scores.versions():
            self._members.add(as_vertices(registered), INITIAL_VERSION)
            with scratch.scope(self.spark):
                network = self._graph.add(contact_pairs(snapshot), int(INITIAL_VERSION))
                self._raise_scores(network, find_triangles(network), INITIAL_VERSION)

        def process_batch(batch: Stored, version: str) -> None:
            delta = self._graph.add(contact_pairs(batch.rows), int(version))
            if delta.max_edges:
                self._raise_scores(
                    delta, self._graph.completed_triangles(delta, int(version)), version
                )

        return [
            self._process(
                "scores", contact_calls(calls).select(*PAIR_KEYS), process_batch
            )
        ]

    def _raise_scores(
        self, delta: Network, new_triangles: DataFrame, version: str
    ) -> None:
        """Update overlaps and scores. An edge's overlap starts at 1 and increases by 1 per triangle containing it.

        The stored tables have no hot keys and are filtered to the keys affected by the batch before any shuffle.
        """
        edge_events = delta.edges.select("a", "b").union(explode_edges(new_triangles))
        increments = Network.build(
            edge_events.groupBy("a", "b").agg(count("*").alias("n_common"))
        )
        members = Lookup.of(
            matching(self._members.read(), increments.vertices(), HotKeys())
        )
        self._overlaps.add(
            members.attach(
                increments.edges, "a", "b", how="left_semi", hot=increments.hubs
            ),
            version,
        )

        updated_keys = self._overlaps.added_by(version).select("a", "b")
        updated_overlaps = self._overlaps.read(
            narrow=partial(matching, keys=updated_keys, hot=HotKeys())
        )
        changes = (
            to_bidirectional_arcs(
                delta.edges.unionByName(updated_overlaps, allowMissingColumns=True)
            )
            .groupBy("id")
            .agg(count("batch").alias("n_added"), F.max("n_common").alias("n_common"))
            .join(members.rows, "id", "left_semi")
            .withColumnRenamed("id", "phone")
        )
        prior_scores = self.scores.read(
            version, partial(matching, keys=members.rows.toDF("phone"), hot=HotKeys())
        )
        n_contacts = coalesce_zero("n_contacts") + col("n_added")
        best_overlap = greatest("best_overlap", "n_common", lit(0))
        metrics = {
            "n_contacts": n_contacts,
            "best_overlap": best_overlap,
            "score": best_overlap / n_contacts,
        }
        self.scores.add(
            changes.join(prior_scores, "phone", "left").withColumns(metrics), version
        )
