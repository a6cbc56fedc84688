"""Build and label the call graph: vertices are numeric phone ids, and edges are pairs above a minimum talk time."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, size, when

from callweave import defaults
from callweave.functions.columns import (
    explode_projections,
    non_negative,
    coalesce_false,
    with_columns_no_pushdown,
)
from callweave.functions.phones import phone_id
from callweave.functions.times import (
    DateLike,
    parse_call_time,
    parse_text_time,
    text_time_before,
)
from callweave.operators.network import Network, get_vertices, to_undirected_edges
from callweave.operators.skew import HotKeys, Lookup
from callweave.operators.triangles import collect_opposite_edges
from callweave.sources.scratch import materialize

OUTSIDER, FLAGGED, CLEAN = 0, 1, 2


def call_edges(
    relation: DataFrame, min_duration: int = defaults.MIN_DURATION
) -> DataFrame:
    """Convert relation rows to directed edges ``(src, dst, ...)``, excluding self-loops.

    Drops rows with at most ``min_duration`` seconds of talk time, or with a phone that has no id.
    Parallel edges and all other columns are preserved.
    """
    filtered = relation.filter(col("durations_time") > min_duration)
    edges = with_columns_no_pushdown(
        filtered, src=phone_id("phone"), dst=phone_id("receiverphone")
    )
    return edges.filter("src != dst").drop("phone", "receiverphone")


def canonical(edges: DataFrame) -> DataFrame:
    """Convert directed edges to a deduplicated undirected edge list ``(a, b)`` with ``a < b``."""
    return to_undirected_edges(edges, "src", "dst")


def weighted(edges: DataFrame) -> DataFrame:
    """Return canonical edges whose ``weight`` is the maximum call count of their rows, and at least 1."""
    return to_undirected_edges(
        edges, "src", "dst", weight=greatest(F.max("total_num"), lit(1)).cast("double")
    )


def with_first_call_time(edges: DataFrame) -> DataFrame:
    """Return canonical edges with their earliest valid first call time as ``since``, dropping edges without one."""
    return to_undirected_edges(
        edges, "src", "dst", since=F.min(parse_call_time("first_call_time"))
    ).dropna(subset="since")


def two_way(edges: DataFrame) -> DataFrame:
    """Return canonical edges with call counts ``calls_ab`` and ``calls_ba``, null if that direction has no edge."""
    call_count = non_negative("total_num")
    is_forward = col("src") < col("dst")
    return to_undirected_edges(
        edges,
        "src",
        "dst",
        calls_ab=F.max(when(is_forward, call_count)),
        calls_ba=F.max(when(~is_forward, call_count)),
    )


def call_arcs(two_way_edges: DataFrame) -> DataFrame:
    """Explode each two-way edge into one ``(id, other, calls_out, calls_in)`` row per endpoint."""
    columns = "id", "other", "calls_out", "calls_in"
    return two_way_edges.select(
        explode_projections(
            columns,
            ("a", "b", "calls_ab", "calls_ba"),
            ("b", "a", "calls_ba", "calls_ab"),
        )
    )


def registrations(accounts: DataFrame) -> DataFrame:
    """Parse account rows into ``(id, registered_at)``, dropping rows without an id or a valid timestamp."""
    parsed = with_columns_no_pushdown(
        accounts, id=phone_id("phone_no"), registered_at=parse_text_time("created_at")
    )
    return parsed.select("id", "registered_at").dropna()


def listings(flagged: DataFrame) -> DataFrame:
    """Parse risk-list rows into ``(id, flagged_at)``, dropping rows without an id or a valid timestamp."""
    parsed = with_columns_no_pushdown(
        flagged, id=phone_id("phone"), flagged_at=parse_text_time("createdate")
    )
    return parsed.select("id", "flagged_at").dropna()


def member_ids(accounts: DataFrame, before: DateLike) -> DataFrame:
    """Return the distinct ``id`` values of accounts created before the cutoff date."""
    return (
        registrations(accounts.filter(text_time_before("created_at", before)))
        .select("id")
        .distinct()
    )


def earliest_event_times(accounts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return the earliest ``registered_at`` and ``flagged_at`` per ``id``. Also supports streaming DataFrames."""
    events = registrations(accounts).unionByName(
        listings(flagged), allowMissingColumns=True
    )
    return events.groupBy("id").agg(
        *(F.min(name).alias(name) for name in ("registered_at", "flagged_at"))
    )


def member_labels(
    accounts: DataFrame, flagged: DataFrame, before: DateLike
) -> DataFrame:
    """Return ``(id, label)`` for ids registered before the cutoff: FLAGGED if risk-listed before it, else CLEAN."""
    events = earliest_event_times(
        accounts.filter(text_time_before("created_at", before)),
        flagged.filter(text_time_before("createdate", before)),
    )
    label = when(col("flagged_at").isNotNull(), FLAGGED).otherwise(CLEAN)
    return events.dropna(subset="registered_at").select("id", label.alias("label"))


def with_labels(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each vertex's ``label``, defaulting to OUTSIDER for non-members."""
    return vertices.join(labels, "id", "left").fillna({"label": OUTSIDER})


def with_end_labels(
    df: DataFrame, labels: Lookup, hubs: HotKeys, *endpoints: str
) -> DataFrame:
    """Add ``label_<endpoint>`` for each vertex column in ``endpoints``."""
    return labels.attach(df, *endpoints, how="left", hot=hubs).fillna(
        {f"label_{endpoint}": OUTSIDER for endpoint in endpoints}
    )


def mark_subgraph(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add an ``in_subgraph`` flag to directed edges, true if both endpoints are in ``members``."""
    joined = Lookup.of(members.selectExpr("id", "true AS member")).attach(
        edges, "src", "dst", how="left"
    )
    return joined.select(
        *edges.columns,
        coalesce_false(col("member_src") & col("member_dst")).alias("in_subgraph"),
    )


class CallGraph(NamedTuple):
    """A directed multigraph: ``vertices (id, ...)`` and ``edges (src, dst, ...)``.

    If ``is_canonical`` is set, edges are assumed to be unique and to have ``src < dst``. This is not validated.
    """

    vertices: DataFrame
    edges: DataFrame
    is_canonical: bool = False

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "CallGraph":
        """Build a graph from ``edges (src, dst, total_num)``, using their endpoints as vertices."""
        return cls(
            get_vertices(edges, "src", "dst"), edges.select("src", "dst", "total_num")
        )

    @classmethod
    def from_canonical(cls, edges: DataFrame) -> "CallGraph":
        """Build a graph from stored edges ``(a, b)`` assumed to be canonical, avoiding the deduplication shuffle."""
        return cls(
            get_vertices(edges),
            edges.selectExpr("a AS src", "b AS dst"),
            is_canonical=True,
        )

    @classmethod
    def of_members(cls, edges: DataFrame, labels: DataFrame) -> "CallGraph":
        """Build the subgraph induced by the endpoints found in ``labels (id, label)``, in one pass over ``edges``.

        A member connected only to non-members becomes an isolated vertex.
        """
        labelled_edges = Lookup.of(labels).attach(
            edges.select("src", "dst", "total_num"), "src", "dst", how="left"
        )
        incident_edges = materialize(
            labelled_edges.dropna(how="all", subset=["label_src", "label_dst"])
        )
        endpoints = incident_edges.select(
            explode_projections(
                ("id", "label"), ("src", "label_src"), ("dst", "label_dst")
            )
        )
        internal_edges = incident_edges.dropna(subset=["label_src", "label_dst"])
        return cls(
            endpoints.dropna().distinct(),
            internal_edges.select("src", "dst", "total_num"),
        )

    def labelled(self, labels: DataFrame) -> "CallGraph":
        """Return a copy of the graph with a ``label`` on every vertex."""
        return self._replace(vertices=with_labels(self.vertices, labels))

    def subgraph(self, condition: Column) -> "CallGraph":
        """Return the subgraph induced by the vertices matching ``condition``, keeping isolated vertices."""
        vertex_lookup = Lookup.of(self.vertices.filter(condition))
        return self._replace(
            vertices=vertex_lookup.rows, edges=self._edges_within(vertex_lookup)
        )

    def restricted_to(self, ids: DataFrame) -> "CallGraph":
        """Return the subgraph induced by the vertices in ``ids``, keeping isolated vertices."""
        vertex_lookup = Lookup.of(ids.select("id"))
        return self._replace(
            vertices=self.vertices.join(vertex_lookup.rows, "id", "left_semi"),
            edges=self._edges_within(vertex_lookup),
        )

    def top_vertices(self, n: int) -> DataFrame:
        """Return the ``n`` vertices with the largest ids."""
        return self.vertices.orderBy(desc("id")).limit(n)

    def network(
        self, edge_transform: Callable[[DataFrame], DataFrame] = canonical
    ) -> Network:
        """Build a network without self-loops or parallel edges, using ``canonical``, ``weighted`` or ``two_way``."""
        if self.is_canonical and edge_transform is canonical:
            return Network.from_canonical(self.edges.selectExpr("src AS a", "dst AS b"))
        return Network.build(edge_transform(self.edges))

    def with_triangle_lists(self) -> "CallGraph":
        """Add ``n_triangles`` and ``opposite`` to the vertices; both are null for isolated vertices."""
        triangles = collect_opposite_edges(self.network())
        triangles = triangles.select(
            "id", size("opposite").cast("bigint").alias("n_triangles"), "opposite"
        )
        return self._replace(vertices=self.vertices.join(triangles, "id", "left"))

    def _edges_within(self, ids: Lookup) -> DataFrame:
        return ids.attach(self.edges, "src", "dst", how="left_semi").select(
            *self.edges.columns
        )
