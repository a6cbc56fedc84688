"""Track rings of flagged members across snapshots, preserving their lineage for investigations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, struct, when

from callweave import defaults
from callweave.functions.times import parse_call_time
from callweave.operators.call_graph import FLAGGED, CallGraph, call_edges, member_labels
from callweave.operators.components import connected_components
from callweave.operators.skew import lookup_join
from callweave.sources import scratch
from callweave.sources.versioned import VersionedTable

_RINGS_SCHEMA = "dt string, ring bigint, n_members bigint, n_joined bigint, n_parents bigint, parent bigint, since_dt string"


class RingTracker:
    """Tracks rings: connected components of members flagged as of each snapshot, identified by their minimum id.

    A ring's parents are the rings in the previous snapshot that share a member with it. It inherits ``since_dt``
    from its primary parent, the one with the most shared members; ties are broken by the smallest ring id.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_members: int = 3,
        min_duration: int = defaults.MIN_DURATION,
    ) -> None:
        self._spark = spark
        self._min_members = min_members
        self._min_duration = min_duration
        self.members = VersionedTable(
            spark, f"{folder}/members", "dt string, ring bigint, id bigint"
        )
        self.rings = VersionedTable(spark, f"{folder}/rings", _RINGS_SCHEMA)

    def catch_up(
        self, relation: DataFrame, accounts: DataFrame, flagged: DataFrame
    ) -> None:
        """Process snapshots newer than the latest stored one in date order, skipping invalid dates."""
        pending_dates = (
            relation.select("dt")
            .filter(col("dt") > max(self.rings.versions(), default=""))
            .distinct()
        )
        midnight = parse_call_time(concat("dt", lit("000000")).try_cast("bigint"))
        for (dt,) in sorted(
            pending_dates.filter(
                col("dt").rlike(r"\A[0-9]{8}\z") & midnight.isNotNull()
            ).collect()
        ):
            self.add(relation.filter(col("dt") == dt), accounts, flagged, dt)

    def add(
        self, snapshot: DataFrame, accounts: DataFrame, flagged: DataFrame, dt: str
    ) -> None:
        """Compute and write the rings for ``dt``, unless already stored. No earlier snapshot is read."""
        processed_dates = self.rings.versions()
        if dt in processed_dates:
            return
        with scratch.scope(self._spark):
            labels = member_labels(
                accounts, flagged, before=f"{dt[:4]}-{dt[4:6]}-{dt[6:]} 23:59:59.5"
            )
            graph = CallGraph.from_edges(call_edges(snapshot, self._min_duration))
            network = graph.restricted_to(
                labels.filter(col("label") == FLAGGED)
            ).network()
            components = connected_components(network, network.vertices())
            members = components.filter(col("component_size") >= self._min_members)
            self.members.add(
                members.withColumns({"dt": lit(dt), "ring": col("component")}), dt
            )
            self.rings.add(
                self._with_descent(
                    dt, processed_dates[-1] if processed_dates else None
                ),
                dt,
            )

    def _with_descent(self, dt: str, previous_dt: str | None) -> DataFrame:
        def read_parent_rows(table: VersionedTable, column: str) -> DataFrame:
            df = table.added_by(previous_dt) if previous_dt else table.read().limit(0)
            return df.selectExpr("ring AS parent", column)

        members_with_parent = self.members.added_by(dt).join(
            read_parent_rows(self.members, "id"), "id", "left"
        )
        overlap_counts = scratch.store(
            members_with_parent.groupBy("dt", "ring", "parent").count()
        )
        parent_candidates = lookup_join(
            overlap_counts.rows,
            read_parent_rows(self.rings, "since_dt"),
            "parent",
            "left",
            overlap_counts.n_rows,
        )
        primary_parent = F.min(
            when(col("parent").isNotNull(), struct(-col("count"), "parent", "since_dt"))
        )
        return parent_candidates.groupBy("dt", "ring").agg(
            F.sum("count").alias("n_members"),
            expr("sum(if(parent IS NULL, count, 0)) AS n_joined"),
            count("parent").alias("n_parents"),
            primary_parent["parent"].alias("parent"),
            coalesce(primary_parent["since_dt"], col("dt")).alias("since_dt"),
        )
