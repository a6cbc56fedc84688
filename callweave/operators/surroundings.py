"""Extract the contact subgraph relevant to a set of subjects and list the triangles that contain them.

The links are scanned twice: once to find the subjects' contacts, and once to find the links among all these
phones. Only the filtered links are shuffled. Wedges are then generated at each triangle's lowest-ranked vertex,
as in ``callweave.operators.triangles``, but only if they contain a subject. A clique of k phones therefore costs
k * k / 2 per subject in it, which is the output size, rather than k * k * k / 6.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    sort_array,
    struct,
)

from callweave.functions.columns import explode_projections
from callweave.operators.contacts import (
    filter_links_before_cutoff,
    get_subject_links,
    build_subject_lookup,
    build_timed_network,
)
from callweave.operators.network import Network, union_by_name
from callweave.operators.skew import HotKeys, Lookup, estimate_table_bytes
from callweave.operators.triangles import HIGH_DEGREE_THRESHOLD
from callweave.sources.scratch import store

# Which endpoint an oriented edge counts for. An edge counts for a subject if it predates that subject's cutoff.
_FOR_HIGHER, _FOR_LOWER, _FOR_NEITHER = 0, 1, 2


@dataclass(frozen=True)
class Surroundings:
    """The subgraph of edges ``(a, b, since)`` among subjects and their contacts.

    Each vertex attribute ``x`` in ``values`` is stored on the edges as ``x_a`` and ``x_b``. The first attribute is
    ``cutoff``, which is null unless the phone is a subject.
    """

    network: Network
    values: Sequence[str]
    end_bytes: int

    @classmethod
    def find(
        cls,
        links: DataFrame,
        subjects: DataFrame,
        *attribute_dfs: DataFrame,
        where: str = "true",
        carry: Sequence[str] = (),
    ) -> "Surroundings":
        """Filter the links to the subjects' neighbourhoods, then deduplicate and materialize them.

        Each phone gets its attributes from ``attribute_dfs``. Contacts also get a ``pooled_cutoff``: the latest
        cutoff among the subjects they are a contact of. ``where`` filters the links on the endpoint attributes
        ``x_a`` and ``x_b``, and ``carry`` names the attributes to keep.
        """
        subject_lookup = build_subject_lookup(subjects)
        hubs = None
        links = filter_links_before_cutoff(links, subject_lookup)
        if not subject_lookup.small:
            # All links will be shuffled more than once, so it is cheaper to deduplicate them first.
            deduplicated = build_timed_network(links)
            links = deduplicated.edges
            hubs = deduplicated.hubs

        endpoint_cutoffs = explode_projections(
            ("id", "cutoff", "pooled_cutoff"),
            ("phone", "cutoff", "null"),
            ("contact", "null", "cutoff"),
        )
        attribute_rows = union_by_name(
            get_subject_links(links, subject_lookup, hubs).select(endpoint_cutoffs),
            *attribute_dfs,
        )
        phones = attribute_rows.groupBy("id").agg(
            *(F.max(name).alias(name) for name in attribute_rows.columns[1:])
        )
        phone_lookup = Lookup.of(
            phones.dropna(how="all", subset=["cutoff", "pooled_cutoff"])
        )

        value_columns = [
            "since",
            *(f"{name}_{endpoint}" for name in ("cutoff", *carry) for endpoint in "ab"),
        ]
        filtered_links = phone_lookup.attach(links, "a", "b", hot=hubs).filter(where)
        edges = filtered_links.groupBy("a", "b").agg(
            *(F.min(name).alias(name) for name in value_columns)
        )
        stored = store(
            edges,
            end_bytes=estimate_table_bytes(edges.select("a"))
            + estimate_table_bytes(edges.select("b")),
        )
        return cls(
            Network.from_stored(stored), ["cutoff", *carry], stored.metrics["end_bytes"]
        )

    def wedges(self) -> DataFrame:
        """Return the edge pairs from ``a`` to higher-ranked ``b`` and ``c`` that could form a subject's triangle.

        A wedge qualifies if one edge counts for its higher-ranked endpoint, or both count for ``a``. Adjacency lists
        are sorted by ``counts_for``, so each entry pairs with a contiguous range after it and no search is needed.
        """
        entry = struct("counts_for", "high.*", "since")
        grouped_edges = (
            self._upward()
            .repartition("a")
            .groupBy("a", *(f"{name}_a" for name in self.values))
        )
        adjacency_lists = grouped_edges.agg(
            sort_array(collect_list(entry)).alias("entries"),
            expr(f"int(count_if(counts_for != {_FOR_NEITHER})) AS n_counting"),
        )
        first_edges = adjacency_lists.filter("n_counting > 0").selectExpr(
            "*", "explode(sequence(0, n_counting - 1)) AS at_b"
        )
        last_c_index = f"if(entries[at_b].counts_for = {_FOR_HIGHER}, size(entries), n_counting) - 1"
        c_indices = f"explode(sequence(at_b + 1, {last_c_index})) AS at_c"
        columns = ["a", *(f"{name}_a" for name in self.values)]
        for endpoint in "bc":
            aliases = {
                "id": endpoint,
                "since": f"since_a{endpoint}",
                **{name: f"{name}_{endpoint}" for name in self.values},
            }
            columns += [
                f"entries[at_{endpoint}].{field} AS {name}"
                for field, name in aliases.items()
            ]
        return (
            first_edges.filter(f"at_b < {last_c_index}")
            .selectExpr("*", c_indices)
            .selectExpr(*columns)
        )

    def triangles(self) -> DataFrame:
        """Return the ``wedges`` closed by a third edge, with that edge's timestamp as ``since_bc``."""
        join_keys = ["first", "second"]
        hubs = self.network.hubs
        wedges = self.wedges().withColumns(
            {"first": least("b", "c"), "second": greatest("b", "c")}
        )
        # A pair's wedge count is bounded by the degree of either phone, so only a pair of hubs can be a hot key.
        hot_keys = (
            HotKeys.find(wedges, join_keys) if len(hubs.slices) > 1 else HotKeys()
        )
        return hot_keys.join(
            wedges,
            self.network.edges.select("a", "b", "since").toDF(*join_keys, "since_bc"),
            join_keys,
        ).drop(*join_keys)

    def _upward(self) -> DataFrame:
        """Orient each edge from its lower-ranked endpoint ``a`` to its higher-ranked endpoint ``high``."""
        high_degree_vertices = self.network.degrees().filter(
            col("degree") >= HIGH_DEGREE_THRESHOLD
        )
        degree_lookup = Lookup.within(
            high_degree_vertices, max_bytes=2 * self.end_bytes / HIGH_DEGREE_THRESHOLD
        )
        ranked_edges = degree_lookup.attach(
            self.network.edges, "a", "b", how="left", hot=self.network.hubs
        )
        struct_a, struct_b = (
            f"struct({endpoint} AS id, {', '.join(f'{name}_{endpoint} AS {name}' for name in self.values)})"
            for endpoint in "ab"
        )
        a_is_lower = "coalesce(degree_a, 0) <= coalesce(degree_b, 0)"
        oriented_edges = ranked_edges.selectExpr(
            f"if({a_is_lower}, {struct_a}, {struct_b}) low",
            f"if({a_is_lower}, {struct_b}, {struct_a}) high",
            "since",
        )
        return oriented_edges.selectExpr(
            "low.id AS a",
            *(f"low.{name} AS {name}_a" for name in self.values),
            f"if(since < high.cutoff, {_FOR_HIGHER}, if(since < low.cutoff, {_FOR_LOWER}, {_FOR_NEITHER})) counts_for",
            "high",
            "since",
        )
