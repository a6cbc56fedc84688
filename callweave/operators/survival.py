"""Survival analysis of the time from registration to flagging, accounting for right censoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, floor, least, product

from callweave.functions.times import (
    SECONDS_PER_DAY,
    DateLike,
    timestamp_literal,
    month_of,
    seconds_between,
)
from callweave.operators.cohorts import first_listings, first_registrations


def compute_time_to_flag(
    accounts: DataFrame, flagged: DataFrame, observed_until: DateLike
) -> DataFrame:
    """Estimate the cumulative flagged share per registration month, at each age in days with a flag event.

    A phone is at risk for as long as it was observed unflagged (Kaplan and Meier, 1958). Phones flagged before
    their first registration are excluded. The window functions run over one row per day of age, not per phone.
    """
    observation_end = timestamp_literal(observed_until)
    phones = first_registrations(accounts).join(
        first_listings(flagged), "phone", "left"
    )
    exit_time = least("flagged_at", observation_end)
    age_days = floor(
        seconds_between("registered_at", exit_time) / SECONDS_PER_DAY
    ).cast("int")
    counts_by_age = (
        phones.filter(col("registered_at") <= exit_time)
        .groupBy(month_of("registered_at").alias("month"), age_days.alias("age_days"))
        .agg(
            count("*").alias("n_leaving"),
            count_if(col("flagged_at") <= observation_end).alias("n_flagged"),
        )
    )
    month_window = Window.partitionBy("month")
    risk_table = counts_by_age.withColumn(
        "n_at_risk", F.sum("n_leaving").over(month_window.orderBy(desc("age_days")))
    )
    survival_probability = product(1 - col("n_flagged") / col("n_at_risk")).over(
        month_window.orderBy("age_days")
    )
    return risk_table.filter("n_flagged > 0").select(
        "month",
        "age_days",
        "n_at_risk",
        "n_flagged",
        (1 - survival_probability).alias("flagged_share"),
    )
