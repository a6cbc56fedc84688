"""Registration cohorts and the subjects used for overlap scoring.

Phones are compared as exact strings. A subjects table has one row per ``phone``, with its ``cutoff``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
)

from callweave.functions.columns import coalesce_false
from callweave.functions.phones import phone_id, trim_phone
from callweave.functions.times import (
    DateLike,
    timestamp_literal,
    parse_text_time,
    text_time_before,
)
from callweave.operators.network import union_by_name
from callweave.operators.skew import HotKeys, Lookup, many_to_many_join


def filter_created_between(
    accounts: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Return accounts with a valid creation time from ``start`` (inclusive) to ``end`` (exclusive)."""
    return accounts.filter(
        (col("created_at") >= timestamp_literal(start).cast("string"))
        & text_time_before("created_at", end)
    )


def registered_phones(accounts: DataFrame, before: DateLike | None = None) -> DataFrame:
    """Return distinct registered phones, optionally requiring a valid creation time earlier than ``before``."""
    if before is not None:
        accounts = accounts.filter(text_time_before("created_at", before))
    return (
        accounts.select(col("phone_no").alias("phone"))
        .filter(col("phone").isNotNull())
        .distinct()
    )


def flagged_phones(flagged: DataFrame) -> DataFrame:
    """Return each distinct ``phone`` on the risk list, regardless of listing date."""
    return flagged.select("phone").filter(col("phone").isNotNull()).distinct()


def first_registrations(accounts: DataFrame) -> DataFrame:
    """Return the earliest valid registration time per ``phone`` as ``registered_at``."""
    return _earliest_time_per_phone(accounts, "phone_no", "created_at", "registered_at")


def first_listings(flagged: DataFrame) -> DataFrame:
    """Return the earliest valid risk listing time per ``phone`` as ``flagged_at``."""
    return _earliest_time_per_phone(flagged, "phone", "createdate", "flagged_at")


def _earliest_time_per_phone(
    df: DataFrame, phone_col: str, time_col: str, output_col: str
) -> DataFrame:
    parsed = df.select(
        col(phone_col).alias("phone"), parse_text_time(time_col).alias(output_col)
    )
    return parsed.groupBy("phone").agg(F.min(output_col).alias(output_col)).dropna()


def with_flag(subjects: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add a ``flagged`` column that is true for phones on the risk list at any date. Expects one row per ``phone``."""
    flags = flagged_phones(flagged).withColumn("flagged", lit(True))
    return subjects.join(flags, "phone", "left").withColumn(
        "flagged", coalesce_false("flagged")
    )


def cohort_subjects(cohort: DataFrame, flagged: DataFrame) -> DataFrame:
    """Build subjects ``(phone, flagged, cutoff)`` from account rows, keyed by trimmed phone.

    The risk list is matched before trimming. Accounts that map to the same subject are deduplicated by
    preferring flagged accounts, then the latest.
    """
    accounts = cohort.select(
        col("phone_no").alias("phone"), parse_text_time("created_at").alias("cutoff")
    )
    phone_variants = (
        accounts.unionByName(
            flagged.selectExpr("phone", "true AS flagged"), allowMissingColumns=True
        )
        .groupBy("phone")
        .agg(
            F.max("cutoff").alias("cutoff"),
            coalesce_false(F.max("flagged")).alias("flagged"),
        )
        .filter("phone IS NOT NULL AND cutoff IS NOT NULL")
    )
    cutoff = coalesce(F.max(when(col("flagged"), col("cutoff"))), F.max("cutoff"))
    subjects = phone_variants.groupBy(trim_phone("phone").alias("phone"))
    return subjects.agg(bool_or("flagged").alias("flagged"), cutoff.alias("cutoff"))


def all_subjects(accounts: DataFrame) -> DataFrame:
    """Return subjects ``(phone, cutoff)`` for all registered phones, with the first registration as the cutoff."""
    return first_registrations(accounts).withColumnRenamed("registered_at", "cutoff")


def flagged_accounts(
    accounts: DataFrame, flagged: DataFrame, once_per_listing: bool = False
) -> DataFrame:
    """Return account rows whose phone is on the risk list, once each or, optionally, once per listing."""
    if not once_per_listing:
        return Lookup.of(_flagged_phone_keys(flagged)).join(
            accounts, "phone_no", "left_semi"
        )
    listings = Lookup.of(flagged.select(col("phone").alias("phone_no")).dropna())
    listing_hot_keys = HotKeys.find(listings.rows, "phone_no", n_rows=listings.n_rows)
    if not listing_hot_keys.slices:
        return listings.join(accounts, "phone_no")
    return many_to_many_join(
        accounts,
        listings.rows,
        "phone_no",
        HotKeys.find(accounts, "phone_no"),
        listing_hot_keys,
    )


def clean_accounts(accounts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return account rows whose phone is not on the risk list, including those with a null phone."""
    return Lookup.of(_flagged_phone_keys(flagged)).join(
        accounts, "phone_no", "left_anti"
    )


def _flagged_phone_keys(flagged: DataFrame) -> DataFrame:
    return flagged_phones(flagged).withColumnRenamed("phone", "phone_no")


def select_review_batch(
    accounts: DataFrame, flagged: DataFrame, size: int
) -> DataFrame:
    """Return the first ``size`` distinct registrations per ``cohort`` (flagged or clean), numbered by ``place``."""
    sort_keys = [asc_nulls_last(name) for name in ("created_at", "phone_no", "uuid")]
    accounts = accounts.filter(col("phone_no").isNotNull())
    hot_keys = HotKeys.find(accounts, "phone_no")
    cohort_batches = [
        hot_keys.join(accounts, _flagged_phone_keys(flagged), "phone_no", how)
        .distinct()
        .orderBy(*sort_keys)
        .limit(size)
        .withColumn("cohort", lit(cohort))
        for cohort, how in (("flagged", "left_semi"), ("clean", "left_anti"))
    ]
    row_number = F.row_number().over(Window.partitionBy("cohort").orderBy(*sort_keys))
    return union_by_name(*cohort_batches).select(
        "cohort", row_number.alias("place"), "created_at", "uuid", "phone_no"
    )


def shared_phones(accounts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return phone ids shared by multiple accounts, and flagged ids registered in a format the risk list misses."""
    phone_records = (
        accounts.select(
            col("phone_no").alias("phone"), "uuid", lit(False).alias("listing")
        )
        .unionByName(
            flagged.select("phone", lit(True).alias("listing")),
            allowMissingColumns=True,
        )
        .withColumn("id", phone_id("phone"))
        .filter(col("id").isNotNull())
    )
    phone_variants = phone_records.groupBy("id", "phone").agg(
        bool_or(~col("listing")).alias("used"), bool_or("listing").alias("listed")
    )
    variant_stats = phone_variants.groupBy("id").agg(
        count_if("used").alias("n_spellings"),
        bool_or("listed").alias("flagged"),
        (bool_or("listed") & ~bool_and("listed")).alias("evades"),
    )
    account_counts = (
        phone_records.filter(~col("listing"))
        .groupBy("id")
        .agg(count_distinct("uuid").alias("n_accounts"))
    )
    return account_counts.join(variant_stats, "id").filter(
        (col("n_accounts") >= 2) | col("evades")
    )
