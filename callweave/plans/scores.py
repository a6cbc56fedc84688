"""Contact overlap reports for reviewed phones and registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callweave.functions.times import month_of
from callweave.jobs import scoring
from callweave.operators import (
    cohorts,
    contacts,
    exposure,
    overlap,
    score_reports,
    similarity,
)
from callweave.operators.contacts import normalize_phones
from callweave.plans.inputs import Inputs, Source
from callweave.sources import scratch
from callweave.sources.review_file import parse_review_requests, parse_review_subjects


def contacts_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reviewed phone's contacts before each of its cutoffs."""
    inputs = Inputs(spark, source)
    request_contacts = contacts.get_request_contacts(
        inputs.first_calls(), parse_review_requests(inputs.review_lines)
    )
    return request_contacts.select(
        "phone", "cutoff", "contact", col("since").alias("first_contact")
    )


def second_hop_pooled(spark: SparkSession, source: Source) -> DataFrame:
    """Return each registered contact's neighbourhood as of the latest cutoff among its linked reviewed phones."""
    inputs = Inputs(spark, source)
    subjects = parse_review_subjects(inputs.review_lines)
    return overlap.get_pooled_neighbourhoods(
        inputs.first_calls(), subjects, inputs.established()
    )


def overlap_run_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a scoring run's control totals: how much of the review file the snapshot and accounts cover."""
    inputs = Inputs(spark, source)
    requests = parse_review_requests(inputs.review_lines)
    return score_reports.compute_control_totals(
        inputs.first_calls(), requests, inputs.established()
    )


def overlap_leakage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Detect temporal leakage, where pooled cutoffs let later calls inflate a reviewed phone's overlap."""
    return score_reports.detect_leakage(overlap_by_contact(spark, source))


def overlap_by_contact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each reviewed phone's overlap per contact, at both the pooled cutoff and its own cutoff."""
    inputs = Inputs(spark, source)
    subjects = parse_review_subjects(inputs.review_lines)
    return overlap.compute_pooled_overlaps(
        inputs.first_calls(), subjects, inputs.established()
    )


def overlap_own_cutoff_job(spark: SparkSession, source: Source) -> DataFrame:
    """Score the month's flagged and clean cohorts as of registration time, and write the scores as text."""
    inputs = Inputs(spark, source)
    dates = (
        inputs.dates.cohort_start,
        inputs.dates.cohort_end,
        inputs.dates.latest_snapshot,
    )
    return scoring.score_cohort(
        spark, *inputs.job_tables(), scratch.new_path(spark, "cohort-scores"), *dates
    )


def second_hop_own_cutoff(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each contact's neighbourhood size and overlap with a cohort phone, as of that phone's registration."""
    return overlap.compute_neighbourhood_sizes(*Inputs(spark, source).cohort_scoring())


def overlap_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contact that determines each cohort phone's score, along with their shared contacts."""
    return overlap.get_score_evidence(*Inputs(spark, source).cohort_scoring())


def overlap_threshold_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the flagged and clean cohorts at each score threshold to help choose a rejection rule."""
    return score_reports.build_threshold_report(
        overlap.compute_own_cutoff_scores(*Inputs(spark, source).cohort_scoring())
    )


def overlap_without_hubs(spark: SparkSession, source: Source) -> DataFrame:
    """Score the cohort excluding hubs (diallers and service numbers), which make unrelated phones look connected."""
    scores = overlap.compute_scores_without_hubs(
        *Inputs(spark, source).cohort_scoring()
    )
    return scores.select("phone", "n_contacts", "n_hubs", "score")


def overlap_by_number(spark: SparkSession, source: Source) -> DataFrame:
    """Score the cohort on normalized phone numbers, so reformatting a copied contact list cannot hide overlap."""
    inputs = Inputs(spark, source)
    links = contacts.last_calls(
        normalize_phones(inputs.latest(), "phone", "receiverphone")
    )
    subjects = cohorts.cohort_subjects(
        normalize_phones(inputs.cohort(), "phone_no"),
        normalize_phones(inputs.flagged, "phone"),
    )
    registered = cohorts.registered_phones(
        normalize_phones(inputs.accounts, "phone_no")
    )
    return overlap.compute_own_cutoff_scores(links, subjects, registered).drop("cutoff")


def overlap_separation_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how well the score separates flagged from clean phones (AUC and KS) per registration month."""
    scores = Inputs(spark, source).registration_scores()
    return score_reports.compute_separation_metrics(
        scores.withColumn("month", month_of("cutoff")), "month"
    )


def approx_overlap_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a screening score for every phone in the network. Triangle counting is cheap enough to make it exact."""
    return overlap.compute_network_scores(
        Inputs(spark, source).contact_network()
    ).select("phone", "n_contacts", "score")


def flagged_exposure_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Count each phone's registered, flagged and indirectly exposed contacts as of its registration."""
    inputs = Inputs(spark, source)
    subjects = contacts.build_subject_lookup(cohorts.all_subjects(inputs.accounts))
    network = contacts.build_timed_network(
        contacts.filter_links_before_cutoff(inputs.first_calls(), subjects)
    )
    subject_links = contacts.get_subject_links(network.edges, subjects, network.hubs)
    registrations = subjects.rows.withColumnRenamed("cutoff", "registered_at")
    counts = exposure.count_exposures(
        network, subject_links, registrations, cohorts.first_listings(inputs.flagged)
    )
    return overlap.join_subject_metrics(subjects.rows.select("phone"), counts)


def hidden_flagged_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find unflagged registered phones that share multiple contacts with a flagged phone but have no edge to it."""
    inputs = Inputs(spark, source)
    return exposure.find_indirect_links(
        inputs.contact_network(), inputs.registered(), inputs.listed()
    )


def duplicate_identity_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find all pairs of registered phones with similar contact sets, which may belong to the same person."""
    inputs = Inputs(spark, source)
    return similarity.find_duplicate_identities(
        inputs.contact_network(), inputs.registered()
    )


def approx_flagged_lookalikes(spark: SparkSession, source: Source) -> DataFrame:
    """Find unflagged phones with contact sets similar to a flagged phone's. The search has no false negatives."""
    inputs = Inputs(spark, source)
    return similarity.find_flagged_lookalikes(inputs.contact_network(), inputs.listed())
