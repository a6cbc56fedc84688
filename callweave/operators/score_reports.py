"""Reconciliation and evaluation reports for a scoring run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, try_divide

from callweave.functions.columns import explode_projections, coalesce_zero
from callweave.operators.contacts import (
    count_contacts,
    get_latest_cutoffs,
    get_subject_contacts,
)
from callweave.sources.scratch import materialize

THRESHOLDS_PCT = range(0, 101, 10)


def score_pct() -> Column:
    """Return the score as a percentage, rounded down. Integer division stops float error turning 29/100 into 28."""
    return expr("100 * best_overlap div greatest(n_contacts, 1)").cast("int")


def compute_control_totals(
    links: DataFrame, requests: DataFrame, registered: DataFrame
) -> DataFrame:
    """Return one row of control totals measuring link and account coverage of the distinct ``requests``."""
    requests = materialize(requests)
    subject_contacts = materialize(
        get_subject_contacts(links, get_latest_cutoffs(requests))
    )
    per_phone = (
        count_contacts(subject_contacts, requests)
        .groupBy("phone")
        .agg(F.count("*").alias("requests"), F.sum("n_contacts").alias("links"))
    )
    contacts = subject_contacts.select(col("contact").alias("phone")).distinct()
    registered_contacts = contacts.join(registered, "phone").select(
        col("phone").alias("registered_contact")
    )
    return per_phone.unionByName(registered_contacts, allowMissingColumns=True).agg(
        coalesce_zero(F.sum("requests")).alias("n_requests"),
        F.count("phone").alias("n_phones"),
        count_if(col("links") > 0).alias("n_scored"),
        coalesce_zero(F.sum("links")).alias("n_links"),
        F.count("registered_contact").alias("n_registered_contacts"),
    )


def detect_leakage(pooled_overlaps: DataFrame) -> DataFrame:
    """Compare each subject's best overlap at its own and at pooled cutoffs, flagging any increase as leakage."""
    best = pooled_overlaps.groupBy("phone").agg(
        F.count("*").alias("n_contacts"),
        F.max("n_common_own").alias("own_overlap"),
        F.max("n_common").alias("pooled_overlap"),
    )
    return best.withColumn("leaked", col("pooled_overlap") > col("own_overlap"))


def summarize_cohorts(scores: DataFrame) -> DataFrame:
    """Return the mean score and subject counts (total, with contacts, scoring 1) for the flagged and clean cohorts."""
    return scores.groupBy("flagged").agg(
        F.count("*").alias("n_subjects"),
        count_if(col("n_contacts") > 0).alias("n_covered"),
        count_if(col("score") == 1).alias("n_full"),
        avg("score").alias("mean_score"),
    )


def build_threshold_report(scores: DataFrame) -> DataFrame:
    """Count the flagged and clean subjects each threshold would reject, with hit rate (precision) and recall."""
    is_flagged, pct = col("flagged"), col("pct")
    totals = scores.withColumn("pct", score_pct()).agg(
        *(
            count_if(is_flagged & (pct >= threshold)).alias(f"flagged_{threshold}")
            for threshold in THRESHOLDS_PCT
        ),
        *(
            count_if(~is_flagged & (pct >= threshold)).alias(f"clean_{threshold}")
            for threshold in THRESHOLDS_PCT
        ),
        count_if(is_flagged).alias("all_flagged"),
    )
    projections = [
        (str(threshold), f"flagged_{threshold}", f"clean_{threshold}")
        for threshold in THRESHOLDS_PCT
    ]
    rejected = totals.select(
        explode_projections(("threshold_pct", "n_flagged", "n_clean"), *projections),
        "all_flagged",
    )
    return rejected.withColumns(
        {
            "hit_rate": try_divide("n_flagged", col("n_flagged") + col("n_clean")),
            "recall": try_divide("n_flagged", "all_flagged"),
        }
    ).drop("all_flagged")


def compute_separation_metrics(scores: DataFrame, period_col: str) -> DataFrame:
    """Compute ``auc`` and ``ks`` per ``period_col`` to measure how well ``score`` separates flagged and clean subjects.

    The windows run over one row per distinct score. Scores are ratios of contact counts, so their
    cardinality stays low regardless of the number of subjects.
    """
    histogram = scores.groupBy(period_col, "score").agg(
        count_if("flagged").alias("flagged"), count_if(~col("flagged")).alias("clean")
    )
    period_window = Window.partitionBy(period_col)
    running_window = period_window.orderBy("score")

    def cohort_fraction(count: Column, cohort: str) -> Column:
        return try_divide(count, F.sum(cohort).over(period_window))

    cumulative_flagged = F.sum("flagged").over(running_window)
    cumulative_clean = F.sum("clean").over(running_window)
    score_stats = histogram.withColumns(
        {
            "wins": col("flagged") * (cumulative_clean - col("clean") / 2),
            "gap": F.abs(
                cohort_fraction(cumulative_flagged, "flagged")
                - cohort_fraction(cumulative_clean, "clean")
            ),
        }
    )
    return score_stats.groupBy(period_col).agg(
        F.sum("flagged").alias("n_flagged"),
        F.sum("clean").alias("n_clean"),
        try_divide(
            F.sum("wins"), F.sum("flagged").cast("double") * F.sum("clean")
        ).alias("auc"),
        F.max("gap").alias("ks"),
    )
