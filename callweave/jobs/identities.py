"""Identity resolution job that links accounts belonging to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from callweave import defaults
from callweave.functions.columns import with_columns_no_pushdown
from callweave.functions.phones import phone_id
from callweave.functions.times import parse_text_time
from callweave.operators.call_graph import earliest_event_times
from callweave.operators.network import Network
from callweave.operators.persons import find_matching_numbers, resolve_persons
from callweave.operators.skew import lookup_join
from callweave.sources import folders, schemas, scratch
from callweave.sources.tables import read_snapshot, read_table


def resolve_identities(
    spark: SparkSession,
    relation: str,
    accounts: str,
    flagged: str,
    output: str,
    snapshot: str = defaults.LATEST_SNAPSHOT,
    min_jaccard: float = 0.5,
    min_common: int = 5,
) -> DataFrame:
    """Cluster registered numbers into persons by contact similarity, and mark re-registrations.

    Writes four tables to a new directory: ``members`` (the person for each number, also returned), ``accounts``
    (the person for each account), ``matches`` (the supporting number pairs) and ``unusable_accounts`` (rejected
    accounts with the reason).
    """
    folders.require_absent(spark, output)

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output}/{name}")

    contacts = read_snapshot(spark, relation, snapshot)
    accounts_df = read_table(spark, accounts, schemas.ACCOUNTS)
    events = earliest_event_times(
        accounts_df, read_table(spark, flagged, schemas.FLAGGED)
    )
    rejection_reason = when(isnull("id"), "no_id").when(
        parse_text_time("created_at").isNull(), "bad_time"
    )
    validated_accounts = with_columns_no_pushdown(
        accounts_df, id=phone_id("phone_no")
    ).withColumn("reason", rejection_reason)
    with scratch.scope(spark):
        members = scratch.materialize(events.dropna(subset="registered_at"))
        matches = write_and_reload(
            find_matching_numbers(contacts, members, min_jaccard, min_common), "matches"
        )
        persons = write_and_reload(
            resolve_persons(Network.build(matches.select("a", "b")), members), "members"
        )
    valid_accounts = validated_accounts.filter("reason IS NULL").drop("reason")
    write_and_reload(
        lookup_join(valid_accounts, persons.select("id", "person"), "id"), "accounts"
    )
    write_and_reload(
        validated_accounts.filter("reason IS NOT NULL").drop("id"), "unusable_accounts"
    )
    return persons
