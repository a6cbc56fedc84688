"""CLI tests for the batch jobs: output files, validation errors and reruns after an interruption."""

from collections import Counter
from pathlib import Path

import pytest

from callweave.jobs import graph_export, loading, scoring
from callweave.jobs.cohort_report import CohortReport
from callweave.jobs.flag_register import FlagRegistry
from callweave.jobs.relation_history import RelationHistory
from callweave.jobs.ring_tracking import RingTracker
from callweave.jobs.triangle_counts import TriangleCounts
from callweave.operators.sketches import estimate_contacts
from callweave.plans import (
    graph_sql,
    scores_sql,
    streams_sql,
    triangles_sql,
    upkeep_sql,
)
from callweave.plans.catalog import REPORTS
from callweave.plans.inputs_sql import ACCOUNTS
from callweave.sources.partitioned import read_stored_snapshot
from callweave.sources.versioned import VersionedTable
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.made_up import SCHEMAS, write_tables
from tests.reports.plain_tables import ReferenceTables
from tests.running import recorded, run, build_source_options, stopped_after

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic review file: one valid line, one with an invalid timestamp and one with too few fields.
REVIEW_FILE_CONTENT = (
    "u1\t2017-08-20 00:00:00\t山\t\t1\nu2\tsoon\t\t\t2\nu3,2017-08-20 00:00:00,,,3\n"
)


def _read_single_part_file(directory: Path) -> list[str]:
    (part_file,) = directory.glob("part-*")
    return part_file.read_text(encoding="utf-8").split("\n")[:-1]


def _list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def _assert_command_fails(
    capsys, message: str, command: str, **options: object
) -> None:
    with pytest.raises(SystemExit):
        run(command, **options)
    assert message in capsys.readouterr().err


@pytest.fixture
def review_file(tmp_path):
    path = tmp_path / "review.tsv"
    path.write_text(REVIEW_FILE_CONTENT, encoding="utf-8")
    return path


def test_reports_can_be_listed_and_written(spark, odd_tables, tmp_path, capsys):
    run("list-reports")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(REPORTS)
    run(
        "run-report",
        report="canonical_edges",
        tables=odd_tables,
        output=tmp_path / "edges",
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/edges"), graph_sql.CANONICAL_EDGES, odd_tables
    )


def test_reports_accept_catalog_tables_and_date_overrides(spark, odd_tables, tmp_path):
    spark.sql(f"CREATE DATABASE raw LOCATION '{tmp_path}/database'")
    for name in SCHEMAS:
        spark.read.parquet(f"{odd_tables}/{name}.parquet").write.saveAsTable(
            f"raw.{name}"
        )
    june_args = "--dates", "cohort_start=2017-06-01", "cohort_end=2017-07-01"
    run(
        "run-report",
        *june_args,
        report="cohort_subjects",
        tables="table:raw",
        output=tmp_path / "june",
    )
    expected = [
        (phone, *attributes)
        for phone, attributes in ReferenceTables(odd_tables).cohort("2017-06").items()
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/june").collect(), expected)

    run(
        "run-report",
        report="stream_pair_totals",
        tables="table:raw",
        output=tmp_path / "totals",
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/totals"), streams_sql.PAIR_TOTALS, odd_tables
    )
    with pytest.raises(ValueError, match="cannot read the dates"):
        run(
            "run-report",
            report="cohort_subjects",
            tables="table:raw",
            dates="month=2017-06",
        )


def test_cohort_rerun_overwrites_only_its_own_rows(spark, tmp_path):
    def run_cohort_report(start, end, accounts):
        source_options = build_source_options(
            write_tables(tmp_path, accounts=accounts), "relation", "accounts", "flagged"
        )
        run(
            "report-cohorts",
            **source_options,
            table=tmp_path / "report",
            start=start,
            end=end,
            snapshot="20171008",
        )
        return collect_sorted_rows(
            CohortReport(spark, f"{tmp_path}/report").read(), "month", "n_subjects"
        )

    accounts = [("1", "u", "2017-05-09 00:00:00"), ("2", "u", "2017-06-09 00:00:00")]
    run_cohort_report("2017-05-01", "2017-06-01", accounts)
    assert run_cohort_report("2017-06-01", "2017-07-01", accounts) == [
        ("2017-05", 1),
        ("2017-06", 1),
    ]
    assert run_cohort_report("2017-05-01", "2017-06-01", []) == [("2017-06", 1)]


def test_rings_merge_and_split_without_earlier_relation_rows(spark, tmp_path):
    edges_by_date = {
        "20170101": "12 23 45 56 67",
        "20170102": "12 23 34 45 56 67 78",
        "20170103": "12 23 67 78",
    }
    edges_by_date["20170230"] = "12 23"
    flagged_rows = [(str(member), "2017-01-01 23:59:59") for member in range(1, 9)]
    accounts = [(phone, "u", timestamp) for phone, timestamp in flagged_rows]
    for dt in (*edges_by_date, "20170103"):
        relation_rows = [
            (*pair, None, None, 1, 60, dt) for pair in edges_by_date[dt].split()
        ]
        tables = write_tables(
            tmp_path,
            phone_relations=relation_rows,
            accounts=accounts,
            flagged_phones=flagged_rows,
        )
        run(
            "track-rings",
            **build_source_options(tables, "relation", "accounts", "flagged"),
            folder=tmp_path / "rings",
        )
    tracker = RingTracker(spark, f"{tmp_path}/rings")
    assert tracker.members.read().count() == 7 + 8 + 6
    assert collect_sorted_rows(
        tracker.rings.read().filter("since_dt = '20170101'").drop("since_dt")
    ) == [
        ("20170101", 1, 3, 3, 0, None),
        ("20170101", 4, 4, 4, 0, None),
        ("20170102", 1, 8, 1, 2, 4),
        ("20170103", 1, 3, 0, 1, 1),
        ("20170103", 6, 3, 0, 1, 1),
    ]


def test_identity_resolution_merges_transitive_matches_and_detects_returning_users(
    spark, tmp_path
):
    first_contacts = {"1": 100, "+2": 102, "3": 104, "4": 200}
    relation_rows = [
        (phone, str(start + offset), None, None, 1, 0, "20171008")
        for phone, start in first_contacts.items()
        for offset in range(7)
    ]
    accounts = [
        (phone, "u", f"2017-0{month}-01 00:00:00")
        for phone, month in zip("31249", "12349", strict=True)
    ]
    accounts += [
        ("002", "v", "2017-09-01 00:00:00"),
        ("none", "w", "2017-01-01 00:00:00"),
        ("1", "x", "soon"),
    ]
    flagged_rows = [("1", "2017-01-15 00:00:00"), ("3", "2017-02-01 00:00:00")]
    tables = write_tables(
        tmp_path,
        phone_relations=relation_rows,
        accounts=accounts,
        flagged_phones=flagged_rows,
    )
    run(
        "resolve-identities",
        **build_source_options(tables, "relation", "accounts", "flagged"),
        output=tmp_path / "out",
    )

    members_df, matches_df, valid_df, invalid_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("members", "matches", "accounts", "unusable_accounts")
    )
    assert collect_sorted_rows(members_df) == [
        (1, 3, 3, False),
        (2, 3, 3, True),
        (3, 3, 3, False),
        (4, 4, 1, False),
        (9, 9, 1, False),
    ]
    assert collect_sorted_rows(matches_df) == [(1, 2, 5, 5 / 9), (2, 3, 5, 5 / 9)]
    assert collect_sorted_rows(valid_df.filter("person = 3"), "phone_no") == [
        ("002",),
        ("1",),
        ("2",),
        ("3",),
    ]
    assert collect_sorted_rows(invalid_df, "uuid", "reason") == [
        ("w", "no_id"),
        ("x", "bad_time"),
    ]


def test_canonical_graph_export_splits_triangle_lists_into_blocks(
    spark, frame, tmp_path, capsys
):
    pairs = [(1, 2), (1, 3), (1, 4), (2, 3), (3, 4), (4, 5)]
    frame("a bigint, b bigint", pairs).write.parquet(f"{tmp_path}/edges")
    options = {
        "canonical_edges": tmp_path / "edges",
        "output": tmp_path / "out",
        "block_size": 3,
    }
    run("export-canonical-graph", **options)
    _assert_command_fails(capsys, "already exists", "export-canonical-graph", **options)
    graph = graph_export.read_graph(spark, f"{tmp_path}/out/graph")
    expected = [(1, 0, [(2, 3), (2, 3), (3, 4)], 4), (1, 1, [(3, 4)], 4), (5, 0, [], 0)]
    assert_same_rows(graph.vertices.filter("id IN (1, 5)").collect(), expected)
    assert collect_sorted_rows(graph.edges) == pairs
    assert collect_sorted_rows(spark.read.text(f"{tmp_path}/out/lines"))[:3] == [
        ("1\t2\t3",),
        ("1\t2\t3",),
        ("1\t3\t4",),
    ]


def test_superseded_versions_are_listed_but_not_deleted(spark, tmp_path, capsys):
    for version in "123":
        VersionedTable(spark, str(tmp_path), "id bigint").replace(
            spark.range(1), version
        )
    run("list-superseded", table=tmp_path)
    assert (
        capsys.readouterr().out.split()
        == [str(version_dir) for version_dir in tmp_path.glob("v1.*")]
        != []
    )


def test_review_scoring_writes_single_file_and_rejects_existing_output(
    tmp_path, review_file, capsys
):
    relation_rows = [
        (*pair, 20170801000000, None, 1, 0, "20171008")
        for pair in ("12", "31", "14", "51", "23")
    ]
    relation_rows.append(("2", "4", 20170501000000, None, 1, 0, "20170606"))
    tables = write_tables(
        tmp_path,
        phone_relations=relation_rows,
        accounts=[("2", "u", "2017-07-31 23:59:59")],
    )
    options = {
        "review_file": review_file,
        **build_source_options(tables, "relation", "accounts"),
        "output": tmp_path / "scores",
    }
    run("score-review-file", **options)
    _assert_command_fails(capsys, "already exists", "score-review-file", **options)
    assert _read_single_part_file(tmp_path / "scores") == ["(1,0.5)"]


@pytest.mark.parametrize(
    ("command", "clock", "bound"),
    [
        ("score-review-file", "first_call_time", "2017-08-01"),
        ("score-cohort", "last_call_time", "2017-09-01"),
    ],
)
def test_scoring_job_scans_snapshot_twice_with_predicate_pushdown(
    spark, odd_tables, review_file, command, clock, bound
):
    extra_options = (
        build_source_options(odd_tables, "flagged")
        if command == "score-cohort"
        else {"review_file": review_file}
    )
    with recorded(type(spark.range(0)), "observe") as observed_dfs:
        run(
            command,
            **build_source_options(odd_tables, "relation", "accounts"),
            **extra_options,
            output=review_file.with_name("scores"),
        )
    pushed_filters = [
        line
        for df in observed_dfs
        for line in get_physical_plan(df).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert [
        f"LessThanOrEqual({clock},201708" in line
        for line in pushed_filters
        if "(dt," in line
    ] == [True, True]
    assert any(
        f"LessThan(created_at,{bound} 00:00:00)" in line for line in pushed_filters
    )


def test_cohort_score_file_contains_exact_scores(odd_tables, tmp_path, capsys):
    options = {
        **build_source_options(odd_tables, "relation", "accounts", "flagged"),
        "output": tmp_path / "scores",
    }
    _assert_command_fails(
        capsys,
        "column phone_no is missing",
        "score-cohort",
        **options | {"accounts": options["flagged"]},
    )
    run("score-cohort", **options)
    _assert_command_fails(capsys, "already exists", "score-cohort", **options)
    actual = [
        line[1:-1].rsplit(",", 1)
        for line in _read_single_part_file(tmp_path / "scores")
    ]
    expected = fetch_sql_rows(
        f"SELECT phone, score FROM ({scores_sql.OVERLAP_OWN_CUTOFF_JOB})", odd_tables
    )
    assert sorted((phone, float(score)) for phone, score in actual) == sorted(expected)


def test_batch_size_limits_both_cohorts(tmp_path):
    accounts = [(str(day), "u", f"2017-08-0{day} 00:00:00") for day in range(1, 6)]
    tables = write_tables(
        tmp_path, accounts=accounts, flagged_phones=[("4", None), ("5", None)]
    )
    run(
        "score-cohort",
        **build_source_options(tables, "relation", "accounts", "flagged"),
        output=tmp_path / "out",
        batch_size=1,
    )
    assert sorted(_read_single_part_file(tmp_path / "out")) == ["(1,0.0)", "(4,0.0)"]


def test_saved_risk_model_scores_later_registrations(
    spark, odd_tables, tmp_path, capsys
):
    options = {
        **build_source_options(odd_tables, "relation", "accounts", "flagged"),
        "model": tmp_path / "model",
    }
    run("train-risk-model", **options)
    _assert_command_fails(capsys, "already exists", "train-risk-model", **options)
    run("score-risk", **options, output=tmp_path / "risks", since="2017-09-01")
    risks_df = spark.read.parquet(f"{tmp_path}/risks").filter("risk BETWEEN 0 AND 1")
    later_registrations_sql = f"""
        WITH {ACCOUNTS} SELECT phone_no AS phone FROM registrations
        WHERE phone_no IS NOT NULL GROUP BY phone_no HAVING min(t) >= '2017-09-01'"""
    assert_matches_sql(risks_df.select("phone"), later_registrations_sql, odd_tables)


def test_writes_full_subgraph_and_exports_its_triangles(
    spark, odd_tables, tmp_path, capsys
):
    graph_path = tmp_path / "graph"
    run(
        "build-subgraph",
        **build_source_options(odd_tables, "relation", "accounts", "flagged"),
        output=graph_path,
    )
    edges_sql = f"SELECT src, dst, total_num FROM ({graph_sql.GRAPH_AND_SUBGRAPH_EDGES}) WHERE in_subgraph"
    assert_matches_sql(spark.read.parquet(f"{graph_path}/edges"), edges_sql, odd_tables)
    vertices_sql = f"FROM ({graph_sql.LABELLED_VERTICES}) WHERE label > 0"
    assert_matches_sql(
        spark.read.parquet(f"{graph_path}/vertices"), vertices_sql, odd_tables
    )

    expected = [
        line
        for (line,) in fetch_sql_rows(triangles_sql.TRIANGLE_EXPORT_JOB, odd_tables)
    ]
    run("export-triangles", graph=graph_path, output=tmp_path / "twice")
    run(
        "export-triangles",
        "--no-once-per-edge",
        graph=graph_path,
        output=tmp_path / "once",
    )
    _assert_command_fails(
        capsys,
        "already exists",
        "export-triangles",
        graph=graph_path,
        output=tmp_path / "once",
    )
    assert sorted(_read_single_part_file(tmp_path / "twice")) == sorted(expected)
    assert sorted(_read_single_part_file(tmp_path / "once")) == sorted(set(expected))


def test_subgraph_build_scans_snapshot_once(spark, odd_tables):
    with recorded(type(spark.range(0)), "observe") as observed_dfs:
        graph = graph_export.build_labelled_subgraph(
            spark, **build_source_options(odd_tables, "relation", "accounts", "flagged")
        )
    plan_lines = [
        line
        for df in (*observed_dfs, graph.vertices, graph.edges)
        for line in get_physical_plan(df).splitlines()
    ]
    assert (
        sum(line.startswith("PushedFilters") and "(dt," in line for line in plan_lines)
        == 1
    )


@pytest.mark.parametrize("report", ["flagged_cohort", "clean_cohort"])
def test_cohort_avoids_sampling_and_shuffle_when_flagged_table_is_small(
    spark, odd_tables, report
):
    with recorded(type(spark.range(0)), "sample") as samples:
        cohort_df = REPORTS[report](spark, odd_tables)
    assert not samples
    assert "hashpartitioning" not in get_physical_plan(cohort_df)


def test_triangles_are_listed_from_stored_canonical_edges(spark, odd_tables, tmp_path):
    run(
        "store-edges",
        **build_source_options(odd_tables, "relation"),
        output=tmp_path / "edges",
    )
    run(
        "list-triangles",
        canonical_edges=tmp_path / "edges",
        output=tmp_path / "triangles",
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/triangles"),
        triangles_sql.TRIANGLES_PRECANONICAL,
        odd_tables,
    )


def test_malformed_review_lines_are_quarantined_or_fail_in_strict_mode(
    spark, tmp_path, review_file
):
    options = {
        "path": review_file,
        "table": tmp_path / "table",
        "quarantine": tmp_path / "quarantine",
    }
    with pytest.raises(ValueError, match="fewer than five fields"):
        run("load-review-file", "--strict", **options)
    run("load-review-file", **options)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/table"), "uuid", "phone"
    ) == [("u1", "1")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "status"
    ) == [("bad_time",), ("short",)]


def test_roll_forward_is_idempotent_and_preserves_earlier_partitions(
    spark, odd_tables, tmp_path
):
    table_path = tmp_path / "relation"
    quarantine_path = tmp_path / "quarantine"
    run(
        "load-snapshots",
        **build_source_options(odd_tables, "relation"),
        table=table_path,
    )
    initial_files = _list_parquet_files(table_path)
    options = {
        **build_source_options(odd_tables, "calls"),
        "table": table_path,
        "quarantine": quarantine_path,
        "snapshot": "20171008",
    }
    run("roll-forward", **options, day="20171019")
    run("roll-forward", **options, day="20171019")
    with pytest.raises(ValueError, match="must come after"):
        run("roll-forward", **options, day="20171008")
    assert initial_files < _list_parquet_files(table_path)
    snapshot_df = read_stored_snapshot(spark, str(table_path), "20171019")
    assert_matches_sql(snapshot_df, upkeep_sql.RELATION_ROLL_FORWARD, odd_tables)
    rejected_rows = spark.read.parquet(str(quarantine_path)).collect()
    assert {row.reason for row in rejected_rows} == {"no_phone", "bad_time"}
    assert max(Counter(row.call_id for row in rejected_rows).values()) == 1


def test_history_merge_resumes_after_mid_snapshot_interruption(
    spark, odd_tables, tmp_path
):
    options = {**build_source_options(odd_tables, "relation"), "history": tmp_path}
    history = RelationHistory(spark, str(tmp_path))
    with stopped_after(3):
        run("merge-history", **options)
    assert collect_sorted_rows(
        history.read().select("valid_from", "valid_to").distinct()
    ) == [("20170606", None)]
    run("merge-history", **options)
    run("merge-history", **options)
    assert_matches_sql(history.read(), upkeep_sql.RELATION_HISTORY_MERGE, odd_tables)


def test_history_writes_only_changes_and_opens_new_interval_for_reappearing_pair(
    spark, frame, tmp_path
):
    unchanged_rows = [("steady", str(number), None, 5) for number in range(50)]
    snapshots = {
        "1": [("a", "b", 1, 1), ("c", "d", None, None)],
        "2": [("a", "b", 2, 9)],
        "3": [("a", "b", 2, 9)],
        "4": [("a", "b", 2, 9), ("c", "d", None, None)],
    }
    history = RelationHistory(spark, str(tmp_path))
    written_counts = []
    schema = (
        "phone string, receiverphone string, total_num bigint, durations_time bigint"
    )
    for dt, rows in snapshots.items():
        history.merge(frame(schema, unchanged_rows + rows), dt)
        written_counts.append(spark.read.parquet(f"{tmp_path}/open/v{dt}.*").count())
    assert written_counts == [52, 2, 0, 1]
    expected_updated = [("a", "b", "1", "2", 1, 1), ("a", "b", "2", None, 2, 9)]
    expected_reinserted = [
        ("c", "d", "1", "2", None, None),
        ("c", "d", "4", None, None, None),
    ]
    expected_unchanged = [(*row[:2], "1", None, *row[2:]) for row in unchanged_rows]
    assert_same_rows(
        history.read().collect(),
        expected_updated + expected_reinserted + expected_unchanged,
    )


def test_flag_upsert_is_idempotent_on_redelivery(spark, odd_tables, tmp_path):
    options = {**build_source_options(odd_tables, "flagged"), "register": tmp_path}
    registry = FlagRegistry(spark, str(tmp_path))
    with stopped_after(2):
        run("upsert-flags", **options, delivery="20171019")
    for delivery in ("20171019", "20171019", "20171020"):
        run("upsert-flags", **options, delivery=delivery)
    expected_sql = f"SELECT * REPLACE ('kept' AS merge_action) FROM ({upkeep_sql.FLAG_REGISTER_UPSERT})"
    assert_matches_sql(registry.read(), expected_sql, odd_tables)
    assert set(collect_sorted_rows(registry.rejected.read(), "reason")) == {
        ("no_id",),
        ("bad_time",),
    }


def test_triangle_count_refresh_is_idempotent(spark, odd_tables, tmp_path):
    for snapshot in ("20170807", "20171008", "20171008"):
        run(
            "refresh-triangle-counts",
            **build_source_options(odd_tables, "relation"),
            table=tmp_path,
            snapshot=snapshot,
        )
    assert_matches_sql(
        TriangleCounts(spark, str(tmp_path)).read(),
        upkeep_sql.TRIANGLE_COUNTS_REFRESH,
        odd_tables,
    )


def test_backfill_resumes_and_reprocesses_individual_months(
    spark, odd_tables, tmp_path
):
    options = {
        **build_source_options(odd_tables, "relation", "accounts"),
        "table": tmp_path,
    }
    with stopped_after(2):
        run("backfill-scores", **options)
    committed_files = {
        file
        for marker in tmp_path.glob("*/_FINISHED")
        for file in _list_parquet_files(marker.parent)
    }
    run("backfill-scores", **options)
    files_after_resume = _list_parquet_files(tmp_path)
    assert committed_files
    assert committed_files < files_after_resume

    run("backfill-scores", **options, redo="2017-06")
    assert {
        file.parent.name for file in files_after_resume ^ _list_parquet_files(tmp_path)
    } == {"month=2017-06"}
    scores_df = scoring.read_monthly_scores(spark, str(tmp_path)).select(
        "phone", "month", "n_contacts", "score"
    )
    assert_matches_sql(scores_df, upkeep_sql.OVERLAP_BACKFILL, odd_tables)


def test_contact_sketches_merge_without_earlier_source_rows(spark, tmp_path):
    for dt, contacts in (("20170606", ["", "2"]), ("20170807", ["2", "3"])):
        tables = write_tables(
            tmp_path / dt,
            phone_relations=[
                ("1", contact, None, None, 1, 0, dt) for contact in contacts
            ],
        )
        run(
            "sketch-contacts",
            **build_source_options(tables, "relation"),
            table=tmp_path / "sketches",
            days=dt,
        )
    estimates_df = estimate_contacts(
        loading.read_contact_sketches(spark, f"{tmp_path}/sketches")
    )
    assert_same_rows(estimates_df.collect(), [("1", 3), ("", 1), ("2", 1), ("3", 1)])
