"""Reports on the raw records: data quality, account cohorts and extracts of the relation table."""

from pyspark.sql import DataFrame, SparkSession

from callweave import defaults
from callweave.operators import cohorts, contacts
from callweave.operators.quality import build_quality_report, find_snapshot_regressions
from callweave.operators.survival import compute_time_to_flag
from callweave.plans.inputs import Inputs, Source

_ACCOUNT = "created_at", "uuid", "phone_no"


def input_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the usable, repairable and invalid values in each source column."""
    inputs = Inputs(spark, source)
    return build_quality_report(inputs.relation, inputs.accounts, inputs.flagged)


def flagged_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cohort's registrations whose phone is on the risk list, with one row per matching entry."""
    inputs = Inputs(spark, source)
    return cohorts.flagged_accounts(
        inputs.cohort(), inputs.flagged, once_per_listing=True
    ).select(*_ACCOUNT)


def clean_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cohort's registrations whose phone is not on the risk list."""
    inputs = Inputs(spark, source)
    return cohorts.clean_accounts(inputs.cohort(), inputs.flagged).select(*_ACCOUNT)


def cohort_first_500(spark: SparkSession, source: Source) -> DataFrame:
    """Select a review batch of the cohort's first 500 flagged and first 500 clean registrations."""
    inputs = Inputs(spark, source)
    return cohorts.select_review_batch(
        inputs.cohort(), inputs.flagged, defaults.REVIEW_BATCH_SIZE
    )


def cohort_relation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outgoing relation rows of the cohort's flagged phones, across all snapshots."""
    inputs = Inputs(spark, source)
    flagged_phones = cohorts.registered_phones(inputs.cohort()).join(
        inputs.listed(), "phone", "left_semi"
    )
    return contacts.filter_by_caller(
        inputs.relation.select("phone", "receiverphone", "dt"), flagged_phones
    )


def shared_phone_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find numbers shared by several accounts, and flagged numbers that appear clean when formatted differently."""
    inputs = Inputs(spark, source)
    return cohorts.shared_phones(inputs.accounts, inputs.flagged)


def relation_touching_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest snapshot's relation rows whose caller or receiver is registered."""
    inputs = Inputs(spark, source)
    relation = inputs.latest().select("phone", "receiverphone", "last_call_time")
    return contacts.filter_by_registered_phones(relation, inputs.registered())


def mirrored_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Symmetrize the latest snapshot so that each row can be looked up by either phone."""
    return contacts.symmetrize_relation(Inputs(spark, source).latest())


def contact_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Report each registered phone's contacts retained, gained and lost between the first and latest snapshots."""
    inputs = Inputs(spark, source)
    baseline_snapshot = inputs.snapshot(inputs.dates.graph_snapshot)
    return contacts.contact_churn(
        baseline_snapshot, inputs.latest(), inputs.registered(), inputs.listed()
    )


def cohort_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Return the subjects of a monthly scoring run: one row per trimmed phone, with its flag status and cutoff."""
    return Inputs(spark, source).cohort_subjects()


def snapshot_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each cumulative snapshot for pairs that went missing or whose values regressed since the previous one."""
    return find_snapshot_regressions(Inputs(spark, source).relation)


def time_to_flag_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cumulative flagged share by registration month and age, to show when clean labels are reliable."""
    inputs = Inputs(spark, source)
    return compute_time_to_flag(
        inputs.accounts, inputs.flagged, inputs.dates.observed_until
    )
