"""Registry with one row per flagged number, upserted from batches of listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from callweave.functions.columns import coalesce_zero
from callweave.functions.phones import phone_id
from callweave.functions.times import parse_text_time
from callweave.operators.call_graph import listings
from callweave.sources.versioned import VersionedTable


class FlagRegistry:
    """Tracks each id's first and last listing times and its distinct listing count.

    Accepted listings are logged once and deduplicated within and across batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.rejected = VersionedTable(
            spark, f"{path}/rejected", "phone string, createdate string, reason string"
        )
        self._log = VersionedTable(
            spark, f"{path}/listings", "id bigint, flagged_at timestamp_ntz"
        )
        self._register = VersionedTable(
            spark,
            f"{path}/register",
            "id bigint, first_flagged timestamp_ntz, last_flagged timestamp_ntz, n_listings bigint, "
            "inserted_by string, changed_by string",
            key=("id",),
        )

    def read(self) -> DataFrame:
        """Return the registry; ``merge_action`` shows whether the latest batch inserted, updated or kept each row."""
        latest_version = lit(max(self._register.versions(), default=None))
        action = when(col("inserted_by") == latest_version, "inserted").when(
            col("changed_by") == latest_version, "updated"
        )
        registry = self._register.read().withColumn(
            "merge_action", action.otherwise("kept")
        )
        return registry.drop("inserted_by", "changed_by")

    def upsert(self, flagged: DataFrame, delivery: str) -> None:
        """Upsert risk-list rows, writing those without an id or a valid timestamp to ``rejected``.

        ``delivery`` is the batch id, e.g. its date. Batch ids must increase lexicographically.
        """
        if delivery in self._register.versions():
            return
        rejection_reason = when(phone_id("phone").isNull(), "no_id").when(
            parse_text_time("createdate").isNull(), "bad_time"
        )
        self.rejected.add(
            flagged.withColumn("reason", rejection_reason).filter(
                col("reason").isNotNull()
            ),
            delivery,
        )
        new_listings = (
            listings(flagged)
            .distinct()
            .join(self._log.read(before=delivery), ["id", "flagged_at"], "left_anti")
        )
        self._log.add(new_listings, delivery)

        batch_stats = (
            self._log.added_by(delivery)
            .groupBy("id")
            .agg(
                F.min("flagged_at").alias("first_new"),
                F.max("flagged_at").alias("last_new"),
                count("*").alias("n_new"),
            )
        )
        changes = batch_stats.join(self._register.read(), "id", "left").select(
            "id",
            least("first_flagged", "first_new").alias("first_flagged"),
            greatest("last_flagged", "last_new").alias("last_flagged"),
            (coalesce_zero("n_listings") + col("n_new")).alias("n_listings"),
            coalesce("inserted_by", lit(delivery)).alias("inserted_by"),
            lit(delivery).alias("changed_by"),
        )
        self._register.add(changes, delivery)
