"""Tests that streaming jobs match batch results despite out-of-order rows, duplicates and mid-run failures."""

from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest

from callweave.plans import streams_sql
from callweave.plans.inputs_sql import CALLS
from callweave.sources import schemas
from callweave.sources.slotted_log import SlottedLog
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
from callweave.streaming.reviews import ReviewScoring
from callweave.streaming.stored_graph import StoredGraph
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.made_up import DirtyDataGenerator, call_time, write_rows, write_tables
from tests.running import recorded, run, build_source_options, stopped_after

STREAM_SOURCE_TABLES = {
    "calls": "call_records",
    "accounts": "accounts",
    "flagged": "flagged_phones",
}


@pytest.fixture
def feed(spark, odd_tables: str, tmp_path: Path) -> Callable[..., str]:
    """Run a command on two batches of dirty data, crash and restart on the second, and return the job directory."""

    def run_with_restart(
        command: str,
        *tables: str,
        streams: tuple[str, ...] = ("calls",),
        crash_after: int = 1,
    ) -> str:
        rows_by_table = DirtyDataGenerator().draw()
        options = {
            name: tmp_path / name for name in (*streams, "folder")
        } | build_source_options(odd_tables, *tables)
        for batch_index in (0, 1):
            for name in streams:
                write_rows(
                    tmp_path / name / f"{batch_index}.parquet",
                    STREAM_SOURCE_TABLES[name],
                    rows_by_table[STREAM_SOURCE_TABLES[name]][batch_index::2],
                )
            if batch_index:
                with stopped_after(crash_after):
                    run(command, **options)
            run(command, **options)
        return str(options["folder"])

    return run_with_restart


def test_pair_totals(spark, odd_tables, feed):
    job = PairTotals(spark, feed("stream-pair-totals"))
    assert_matches_sql(job.totals.read(), streams_sql.PAIR_TOTALS, odd_tables)
    invalid_calls_sql = (
        f"WITH {CALLS} SELECT call_id FROM calls ANTI JOIN usable_calls USING (call_id)"
    )
    assert_matches_sql(
        job.quarantine.read().select("call_id"), invalid_calls_sql, odd_tables
    )


def test_dialling_bursts(spark, odd_tables, feed):
    job = DiallingBursts(spark, feed("stream-dialling-bursts"))
    assert_matches_sql(job.bursts.read(), streams_sql.DIALLING_BURSTS, odd_tables)
    late_calls_sql = f"WITH {CALLS} SELECT call_id FROM contact_calls WHERE received_at > called_at + INTERVAL 24 HOUR"
    assert_matches_sql(
        job.too_late.read().select("call_id"), late_calls_sql, odd_tables
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (PairTotals, "totals", streams_sql.PAIR_TOTALS),
        (DiallingBursts, "bursts", streams_sql.DIALLING_BURSTS),
    ],
    ids=["totals", "bursts"],
)
def test_late_and_duplicate_calls_are_counted_once_without_state_store(
    spark, odd_tables, tmp_path, job, table, sql
):
    calls = sorted(
        DirtyDataGenerator().draw()["call_records"], key=lambda call: call[-1]
    )
    job = job(spark, f"{tmp_path}/job")
    for batch_index, batch_rows in enumerate([calls[300:], calls[:300], calls[::3]]):
        write_rows(
            tmp_path / "calls" / f"{batch_index}.parquet", "call_records", batch_rows
        )
        (query,) = job.start(
            read_parquet_stream(spark, f"{tmp_path}/calls", schemas.CALLS)
        )
        await_all([query])
        assert [progress.stateOperators for progress in query.recentProgress] == [[]]
    assert_matches_sql(getattr(job, table).read(), sql, odd_tables)


@pytest.mark.parametrize("job", [PairTotals, DiallingBursts, ReturnedCalls])
def test_batch_with_late_call_reads_only_relevant_time_partitions(spark, tmp_path, job):
    def ingest_batch(filename, days_and_hours):
        timestamps = [datetime(2017, 9, day, hour) for day, hour in days_and_hours]
        calls = [(call_time(ts), "1", "2", call_time(ts), 0, ts) for ts in timestamps]
        write_rows(tmp_path / "calls" / filename, "call_records", calls)
        await_all(
            job(spark, f"{tmp_path}/job").start(
                read_parquet_stream(spark, f"{tmp_path}/calls", schemas.CALLS)
            )
        )

    ingest_batch(
        "month.parquet", [(day, hour) for day in range(1, 29) for hour in (6, 18)]
    )
    with recorded(SlottedLog, "read") as read_results:
        ingest_batch("late.parquet", [(2, 6), (28, 18)])
    (history_df,) = read_results
    assert len(history_df.inputFiles()) == 2
    assert collect_sorted_rows(history_df, "call_id") == [
        (20170902060000,),
        (20170928180000,),
    ]


def test_new_edge_on_high_degree_node_does_not_fetch_its_other_edges(
    spark, frame, tmp_path
):
    graph = StoredGraph(spark, str(tmp_path), "bigint")
    hub_edges = [(0, neighbour) for neighbour in range(1, 2_000)]
    graph.add(
        frame("a bigint, b bigint", [*hub_edges, (7, 5_000), (5_000, 5_001)]), batch=0
    )
    with recorded(StoredGraph, "find_arcs") as lookup_results:
        new_edges = graph.add(frame("a bigint, b bigint", [(0, 5_000)]), batch=1)
        assert collect_sorted_rows(graph.completed_triangles(new_edges, batch=1)) == [
            (0, 7, 5_000, 1)
        ]
    assert [
        collect_sorted_rows(arcs_df, "id", "other") for arcs_df in lookup_results
    ] == [[], [(5_000, neighbour) for neighbour in (0, 7, 5_001)], [(7, 0)]]
    for arcs_df in lookup_results[1:]:
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(arcs_df)
        assert (
            len(
                {Path(file).parent for file in arcs_df.inputFiles() if "/arcs/" in file}
            )
            <= 2
        )


def test_flagged_call_alerts(spark, odd_tables, feed):
    job = FlaggedCallAlerts(
        spark, feed("stream-flagged-call-alerts", "accounts", "flagged")
    )
    assert_matches_sql(job.alerts.read(), streams_sql.FLAGGED_CALL_ALERTS, odd_tables)


def test_returned_calls(spark, odd_tables, feed):
    job = ReturnedCalls(spark, feed("stream-returned-calls"))
    assert_matches_sql(job.matches.read(), streams_sql.RETURNED_CALLS, odd_tables)


def test_account_labels(spark, odd_tables, feed):
    job = AccountLabels(
        spark, feed("stream-account-labels", streams=("accounts", "flagged"))
    )
    assert_matches_sql(job.labels.read(), streams_sql.ACCOUNT_LABELS, odd_tables)


def test_new_triangles(spark, odd_tables, feed):
    job = NewTriangles(spark, feed("stream-new-triangles", "relation"))
    assert_matches_sql(job.triangles.read(), streams_sql.NEW_TRIANGLES, odd_tables)


def test_overlap_refresh(spark, odd_tables, feed):
    job = OverlapRefresh(
        spark, feed("stream-overlap-refresh", "relation", "accounts", crash_after=2)
    )
    assert_matches_sql(job.scores.read(), streams_sql.OVERLAP_REFRESH, odd_tables)


def test_review_requests_are_scored_exactly_once_as_files_arrive(spark, tmp_path):
    call_time_by_pair = {
        "12": 20170801000000,
        "13": 20170805000000,
        "23": 20170810000000,
    }
    relation_rows = [
        (*pair, ts, None, 1, 0, "20171008") for pair, ts in call_time_by_pair.items()
    ]
    tables = write_tables(
        tmp_path,
        phone_relations=relation_rows,
        accounts=[("2", "u", "2017-01-01 00:00:00")],
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    options = {
        "review_files": input_dir,
        "folder": tmp_path / "job",
        **build_source_options(tables, "relation", "accounts"),
    }

    # Synthetic review requests.
    format_request = "u\t2017-08-{:02} 00:00:00\t\t\t1\n".format
    (input_dir / "first").write_text(
        format_request(1) + format_request(10) + "short line\n"
    )
    with stopped_after(1):
        run("stream-review-scoring", **options)
    (input_dir / "second").write_text(format_request(10) + format_request(11))
    run("stream-review-scoring", **options)

    scores = collect_sorted_rows(
        ReviewScoring(spark, str(options["folder"])).scores.read()
    )
    assert [(cutoff.day, n, score) for _, cutoff, n, score in scores] == [
        (1, 0, 0.0),
        (10, 2, 0.5),
        (11, 2, 1.0),
    ]


def test_running_job_updates_match_when_earlier_return_call_arrives_late(
    spark, tmp_path
):
    def write_call(call_id, pair, time_hhmmss, duration_seconds):
        call = (
            call_id,
            *pair,
            20171010000000 + time_hhmmss,
            duration_seconds,
            datetime(2017, 10, 11),
        )
        write_rows(tmp_path / "calls" / f"{call_id}.parquet", "call_records", [call])

    write_call(1, "21", 11_30_00, 60)
    job = ReturnedCalls(spark, f"{tmp_path}/job", interval="1 second")
    (query,) = job.start(
        read_parquet_stream(
            spark, f"{tmp_path}/calls", schemas.CALLS, files_per_batch=1
        )
    )
    try:
        write_call(2, "12", 10_30_00, 0)
        query.processAllAvailable()
        assert collect_sorted_rows(job.matches.read()) == [(2, "1", "2", 1, 3_600)]
        write_call(3, "21", 10_30_01, 60)
        query.processAllAvailable()
        assert collect_sorted_rows(job.matches.read()) == [(2, "1", "2", 3, 1)]
    finally:
        query.stop()
