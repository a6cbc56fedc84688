"""Approximate aggregations using mergeable sketches, where exact results would need much larger shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    xxhash64,
)

from callweave.functions.columns import explode_projections, coalesce_zero
from callweave.operators.hub_sketches import compact_sketch_unions
from callweave.operators.iteration import messenger, add_self_loops
from callweave.operators.network import Network
from callweave.sources.scratch import Stored, materialize, store

PERCENTILES = 1, 5, 10, 25, 50, 75, 90, 95, 99

# Log2 of the HyperLogLog register counts. The relative standard error is about 1 / sqrt(registers).
_CONTACTS_PRECISION = 13
_REACH_PRECISION = 11
_HOPS_PRECISION = 10

# Broadcasting hub sketches affects only the bytes transferred, not the register values. Each hub adds 1 KB per hop
# to the broadcast, which is worthwhile once its sketch is dense and the graph spans more than one task.
_MAX_SHARED_HUBS = 4_096
_DENSE_DEGREE = 2**_HOPS_PRECISION // 8
_MIN_ARCS_TO_BROADCAST = 25_000

# Sized to keep the quantile sketch's rank error well under 0.001.
_QUANTILE_SKETCH_SIZE = 8_192

_MERGE_GROUPS = 512


def _merge_group() -> Column:
    """Bucket the input partitions for a two-stage aggregation, so no single task merges every partition's sketch."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def contact_sketches(relation: DataFrame) -> DataFrame:
    """Return ``(phone, dt, sketch)``: a HyperLogLog sketch of each phone's contacts in each snapshot."""
    contacts = relation.filter(col("phone") != col("receiverphone")).select(
        explode_projections(
            ("phone", "contact"), ("phone", "receiverphone"), ("receiverphone", "phone")
        ),
        "dt",
    )
    # Hash first because the sketch ignores empty strings, which must still count as a contact.
    sketch = hll_sketch_agg(xxhash64("contact"), _CONTACTS_PRECISION)
    return contacts.groupBy("phone", "dt").agg(sketch.alias("sketch"))


def estimate_contacts(sketches: DataFrame) -> DataFrame:
    """Return ``(phone, n_contacts)``: the approximate distinct contact count across all snapshots in ``sketches``."""
    return sketches.groupBy("phone").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_contacts")
    )


def estimate_two_hop_reach(network: Network) -> DataFrame:
    """Return ``(id, degree, reach)``, estimating the number of vertices within two hops, including the vertex itself."""
    arcs_with_loops = add_self_loops(network.arcs(), network.vertices())
    one_hop_sketches = arcs_with_loops.groupBy("id").agg(
        hll_sketch_agg("other", _REACH_PRECISION).alias("circle")
    )
    degree = count("*")
    reach = greatest(hll_sketch_estimate(hll_union_agg("circle_other")), degree + 1)
    neighbour_sketches = network.hubs.attach(network.arcs(), one_hop_sketches, "other")
    return neighbour_sketches.groupBy("id").agg(
        degree.alias("degree"), reach.alias("reach")
    )


def estimate_hop_profile(network: Network, max_hops: int = 8) -> DataFrame:
    """Return ``(hops, n_pairs)``, estimating the number of ordered pairs of distinct vertices within each distance.

    Each vertex keeps a sketch of its reachable set and merges in its neighbours' sketches once per hop
    (Boldi, Rosa and Vigna, "HyperANF", 2011). A leaf, such as most of a dialler's receivers, needs no
    sketch: it reaches what its only neighbour reached one hop earlier. A hub's contribution to a sketch is
    stored and sent as an integer reference; see ``hub_sketches``.
    """
    degrees = store(
        network.degrees(),
        n_arcs=coalesce_zero(F.sum("degree")),
        n_leaves=count_if(col("degree") == 1),
    )
    degree_flags = degrees.rows.selectExpr(
        "id", "degree = 1 AS leaf", f"degree >= {_DENSE_DEGREE} AS busy"
    )
    non_leaves = degree_flags.filter("NOT leaf").selectExpr("id", "busy AS busy_other")
    arcs = network.hubs.join(
        network.arcs().select("id", "other"), non_leaves, "id", "left_semi"
    )
    arcs = materialize(network.hubs.attach(arcs, degree_flags, "other"))
    one_hop_sketches = (
        add_self_loops(arcs, non_leaves)
        .groupBy("id")
        .agg(
            hll_sketch_agg("other", _HOPS_PRECISION).alias("plain"),
            count_if("leaf_other").alias("leaves"),
        )
    )
    self_loops = non_leaves.join(one_hop_sketches.select("id", "leaves"), "id")

    hubs, hub_sketches = _index_hubs(degrees), []
    sketches = _store_hop_sketches(one_hop_sketches, hubs, hub_sketches)
    profile = [(1, float(degrees.metrics["n_arcs"]))]
    with messenger(
        network,
        add_self_loops(arcs.filter("NOT leaf_other"), self_loops).drop(
            "own", "leaf_other"
        ),
    ) as send:
        for hops in range(2, max_hops + 1):
            messages = send(
                sketches.rows.selectExpr(
                    "id", "if(hub IS NULL, plain, NULL) AS plain", "parts", "extras"
                )
            )
            if sketches.metrics["n_shared"]:
                hub_sketches += [
                    bytes(sketch)
                    for _, sketch in sorted(
                        sketches.rows.select("hub", "plain").dropna().collect()
                    )
                ]
                merged = _merge_high_degree(messages.filter("busy_other")).union(
                    _merge_low_degree(messages.filter("NOT busy_other"))
                )
            else:
                merged = _merge_high_degree(messages)
            next_sketches = _store_hop_sketches(merged, hubs, hub_sketches)
            n_pairs = (
                next_sketches.metrics["by_inner"]
                + sketches.metrics["by_leaves"]
                + degrees.metrics["n_leaves"]
            )
            sketches.discard()
            sketches = next_sketches
            profile.append((hops, max(n_pairs, profile[-1][1])))
    sketches.discard()
    projections = [(str(hops), f"{pairs}D") for hops, pairs in profile]
    return network.edges.sparkSession.range(0, 1, 1, 1).select(
        explode_projections(("hops", "n_pairs"), *projections)
    )


def _index_hubs(degrees: Stored) -> DataFrame:
    """Return ``(hub, id)``, assigning a zero-based index to each vertex whose sketch is broadcast."""
    n_hubs = (
        _MAX_SHARED_HUBS if degrees.metrics["n_arcs"] >= _MIN_ARCS_TO_BROADCAST else 0
    )
    top_vertices = (
        degrees.rows.filter(col("degree") >= _DENSE_DEGREE)
        .orderBy(desc("degree"), "id")
        .limit(n_hubs)
    )
    return materialize(
        top_vertices.agg(collect_list("id").alias("ids")).select(
            posexplode("ids").alias("hub", "id")
        )
    )


def _merge_high_degree(messages: DataFrame) -> DataFrame:
    """Union any number of messages per receiver, using deduplication and map-side aggregation to limit their size."""
    exploded = messages.select(
        "*", posexplode_outer(arrays_zip("parts", "extras")).alias("place", "piece")
    )
    exploded = exploded.selectExpr(
        "id", "leaves", "piece.*", "if(place > 0, NULL, plain) AS plain"
    )
    set_aggs = (collect_set(name).alias(name) for name in ("parts", "extras"))
    return exploded.groupBy("id").agg(
        hll_union_agg("plain").alias("plain"),
        F.max("leaves").alias("leaves"),
        *set_aggs,
    )


def _merge_low_degree(messages: DataFrame) -> DataFrame:
    """Like ``_merge_high_degree`` for a few messages each, which are smaller to shuffle than partial aggregates."""
    list_aggs = (
        array_distinct(flatten(collect_list(name))).alias(name)
        for name in ("parts", "extras")
    )
    by_receiver = (
        messages.select("id", "leaves", "plain", "parts", "extras")
        .repartition("id")
        .groupBy("id")
    )
    return by_receiver.agg(
        hll_union_agg("plain").alias("plain"),
        F.max("leaves").alias("leaves"),
        *list_aggs,
    )


def _store_hop_sketches(
    merged: DataFrame, hubs: DataFrame, hub_sketches: list[bytes]
) -> Stored:
    """Store a hop's sketches and reach metrics. Hub sketches become new parts, indexed from ``len(hub_sketches)``."""
    sketches = (
        compact_sketch_unions(merged, hub_sketches)
        .join(broadcast(hubs), "id", "left")
        .selectExpr(
            "id",
            "hub",
            "leaves",
            "double(hll_sketch_estimate(whole)) AS size",
            f"if(hub IS NULL, parts, array(hub + {len(hub_sketches)})) AS parts",
            "if(hub IS NULL, extras, array()) AS extras",
            "if(hub IS NULL, plain, whole) AS plain",
        )
    )
    non_leaf_reach = expr("sum(size - 1)")
    leaf_reach = expr("sum(leaves * (size - 2))")
    return store(
        sketches,
        n_shared=count("hub"),
        by_inner=coalesce_zero(non_leaf_reach),
        by_leaves=coalesce_zero(leaf_reach),
    )


def estimate_call_quantiles(
    relation: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of non-negative call durations and counts per snapshot, within a rank error of 0.001."""
    metrics = [(f"'{name}'", name) for name in ("durations_time", "total_num")]
    merged = (
        relation.select(
            "dt",
            _merge_group(),
            explode_projections(("column_name", "value"), *metrics),
        )
        .filter(col("value") >= 0)
        .groupBy("dt", "column_name", "merge_group")
        .agg(kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("dt", "column_name")
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = [
        (str(pct), f"kll_sketch_get_quantile_bigint(sketch, {pct / 100}D)")
        for pct in percentiles
    ]
    n_values = kll_sketch_get_n_bigint("sketch").alias("n_values")
    return merged.select(
        "dt",
        "column_name",
        explode_projections(("pct", "estimate"), *estimates),
        n_values,
    )


def find_hub_phones(relation: DataFrame, min_fraction: float = 0.001) -> DataFrame:
    """Return ``(dt, phone, n_occurrences)`` for the heavy hitters in each snapshot.

    Includes every phone with at least ``min_fraction`` of the caller and receiver values, and none with half that.
    A single pass builds frequent-item sketches with an error of about ``min_fraction / 10``; no phone rows are shuffled.
    """
    max_items_tracked = round(20 / min_fraction)
    top_k = round(2 / min_fraction)
    merged = (
        relation.select(
            "dt",
            _merge_group(),
            explode(array("phone", "receiverphone")).alias("phone"),
        )
        .filter(col("phone").isNotNull())
        .groupBy("dt", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(phone, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy("dt")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("n"),
        )
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {top_k})")
    frequent_phones = merged.select(
        "dt", "n", inline(top_items).alias("phone", "n_occurrences")
    )
    return frequent_phones.filter(
        col("n_occurrences") >= 0.75 * min_fraction * col("n")
    ).drop("n")
