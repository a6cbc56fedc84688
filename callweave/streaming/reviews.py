"""Streaming job that scores review requests as their files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from callweave.operators.contacts import as_vertices, first_calls, deduplicate_links
from callweave.operators.network import to_bidirectional_arcs, get_vertices
from callweave.operators.overlap import compute_request_scores
from callweave.operators.skew import matching
from callweave.sources.review_file import parse_valid_lines
from callweave.sources.scratch import Stored, materialize, new_path
from callweave.sources.versioned import VersionedTable
from callweave.streaming.job import INITIAL_VERSION, StreamJob
from callweave.streaming.stored_graph import VertexLog


class ReviewScoring(StreamJob):
    """Scores each request independently, as of its own cut-off. Invalid lines are skipped."""

    @property
    def scores(self) -> VersionedTable:
        """Request scores, deduplicated by phone and cut-off."""
        schema = "phone string, cutoff timestamp_ntz, n_contacts bigint, score double"
        return self._table("scores", schema, "phone", "cutoff")

    def start(
        self, lines: DataFrame, snapshot: DataFrame, registered: DataFrame
    ) -> list[StreamingQuery]:
        """Start scoring a stream of review lines against a snapshot and the ``registered`` phones.

        Both tables are bucketed by phone once, so a batch reads only the links among its phones and their contacts.
        """
        arcs = VertexLog(
            self.spark,
            new_path(self.spark, "arcs"),
            "id string, other string, since timestamp_ntz",
        )
        members = VertexLog(self.spark, new_path(self.spark, "members"), "id string")
        arcs.append(
            to_bidirectional_arcs(deduplicate_links(first_calls(snapshot)).dropna()),
            int(INITIAL_VERSION),
        )
        members.append(as_vertices(registered), int(INITIAL_VERSION))

        def process_batch(batch: Stored, version: str) -> None:
            request_arcs = arcs.probe(
                batch.rows.selectExpr("phone AS id"), int(version)
            )
            vertices = materialize(get_vertices(request_arcs, "id", "other"))
            subgraph_arcs = matching(
                arcs.probe(vertices, int(version)).filter("id < other"),
                vertices.toDF("other"),
            )
            links = materialize(
                subgraph_arcs.selectExpr("id AS a", "other AS b", "since")
            )
            subgraph_members = members.probe(vertices, int(version)).selectExpr(
                "id AS phone"
            )
            self.scores.add(
                compute_request_scores(links, batch.rows, subgraph_members), version
            )

        return [self._process("scores", parse_valid_lines(lines), process_batch)]
