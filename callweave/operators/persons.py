"""Entity resolution: group registered phone numbers that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from callweave.functions.columns import coalesce_false, with_columns_no_pushdown
from callweave.functions.phones import phone_id
from callweave.operators.components import connected_components
from callweave.operators.network import Network, to_undirected_edges
from callweave.operators.similarity import find_duplicate_identities
from callweave.operators.skew import HotKeys
from callweave.sources.scratch import store


def find_matching_numbers(
    snapshot: DataFrame, members: DataFrame, min_jaccard: float, min_common: int
) -> DataFrame:
    """Return ``(a, b, n_common, jaccard)`` for member ids with similar contact sets that never called each other.

    All formats of a number are normalized to one id. Numbers that call each other are unlikely to be the same person.
    """
    normalized = with_columns_no_pushdown(
        snapshot, src=phone_id("phone"), dst=phone_id("receiverphone")
    )
    network = Network.build(to_undirected_edges(normalized, "src", "dst"))
    similar_pairs = find_duplicate_identities(
        network, members.select("id"), min_jaccard, min_common
    )
    return similar_pairs.filter("NOT in_contact").selectExpr(
        "phone_a AS a", "phone_b AS b", "n_common", "jaccard"
    )


def resolve_persons(matches: Network, members: DataFrame) -> DataFrame:
    """Return ``(id, person, n_numbers, returned)`` for ``members (id, registered_at, flagged_at)``.

    Each connected component of matches is one person, identified by its earliest registered number (lowest id on
    ties). ``returned`` is true if another number of the same person was flagged before this one registered.
    """
    components = store(
        connected_components(matches, matches.vertices()).join(members, "id")
    )
    hot_keys = HotKeys.find(components.rows, "component", n_rows=components.n_rows)

    def add_component_aggregates(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return hot_keys.join(
            df, df.groupBy("component").agg(*map(expr, agg_exprs)), "component"
        )

    with_person = add_component_aggregates(
        components.rows,
        "min(struct(registered_at, id)).id AS person",
        "min(struct(flagged_at, id)) FILTER (WHERE flagged_at IS NOT NULL) AS first_listing",
    )
    resolved = add_component_aggregates(
        with_person,
        "min(flagged_at) FILTER (WHERE id != first_listing.id) AS flagged_again_at",
    ).selectExpr(
        "id",
        "person",
        "component_size",
        "if(id = first_listing.id, flagged_again_at, first_listing.flagged_at) < registered_at AS returned",
    )
    return members.join(resolved, "id", "left").select(
        "id",
        coalesce("person", "id").alias("person"),
        coalesce("component_size", lit(1)).alias("n_numbers"),
        coalesce_false("returned").alias("returned"),
    )
