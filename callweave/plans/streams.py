"""Reports that run a streaming job until it has processed all rows of the raw tables, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from callweave.plans.inputs import Inputs, Source
from callweave.sources import schemas, scratch
from callweave.streaming.call_monitors import (
    DiallingBursts,
    FlaggedCallAlerts,
    PairTotals,
    ReturnedCalls,
)
from callweave.streaming.feeds import read_parquet_stream
from callweave.streaming.growing_network import NewTriangles, OverlapRefresh
from callweave.streaming.job import await_all
from callweave.streaming.labels import AccountLabels


def _read_call_stream(inputs: Inputs) -> DataFrame:
    return read_parquet_stream(inputs.spark, inputs.path("call_records"), schemas.CALLS)


def stream_pair_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the call stream into one relation row per caller and receiver pair."""
    job = PairTotals(spark, scratch.new_path(spark, "pair-totals"))
    await_all(job.start(_read_call_stream(Inputs(spark, source))))
    return job.totals.read()


def stream_dialling_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Find one-hour sliding windows in which a phone dialled at least ten distinct numbers."""
    job = DiallingBursts(spark, scratch.new_path(spark, "dialling-bursts"))
    await_all(job.start(_read_call_stream(Inputs(spark, source))))
    return job.bursts.read()


def stream_flagged_call_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Find calls between an unflagged member and a phone already flagged at call time."""
    inputs = Inputs(spark, source)
    job = FlaggedCallAlerts(spark, scratch.new_path(spark, "call-alerts"))
    await_all(job.start(_read_call_stream(inputs), inputs.accounts, inputs.flagged))
    return job.alerts.read()


def stream_returned_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Find unanswered calls that were returned within an hour."""
    job = ReturnedCalls(spark, scratch.new_path(spark, "returned-calls"))
    await_all(job.start(_read_call_stream(Inputs(spark, source))))
    return job.matches.read()


def stream_new_triangles(spark: SparkSession, source: Source) -> DataFrame:
    """Find new triangles formed by adding streamed calls to the latest snapshot."""
    inputs = Inputs(spark, source)
    job = NewTriangles(spark, scratch.new_path(spark, "new-triangles"))
    await_all(job.start(_read_call_stream(inputs), inputs.latest()))
    return job.triangles.read()


def stream_overlap_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Return each registered phone's overlap score, seeded from the latest snapshot and updated from the stream."""
    inputs = Inputs(spark, source)
    job = OverlapRefresh(spark, scratch.new_path(spark, "overlap-refresh"))
    await_all(
        job.start(_read_call_stream(inputs), inputs.latest(), inputs.registered())
    )
    return job.scores.read()


def stream_account_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return member labels maintained from the registration and flagged phone streams."""
    inputs = Inputs(spark, source)
    job = AccountLabels(spark, scratch.new_path(spark, "account-labels"))
    accounts = read_parquet_stream(spark, inputs.path("accounts"), schemas.ACCOUNTS)
    flagged = read_parquet_stream(spark, inputs.path("flagged_phones"), schemas.FLAGGED)
    await_all(job.start(accounts, flagged))
    return job.labels.read()
