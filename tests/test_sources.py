"""Tests for source readers and for scratch, partitioned and versioned table storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from callweave.operators.call_graph import call_edges, canonical
from callweave.operators.cohorts import filter_created_between
from callweave.sources import folders, schemas, scratch
from callweave.sources.partitioned import read_stored_snapshot, write_snapshots
from callweave.sources.review_file import parse_lines
from callweave.sources.tables import Tables, read_snapshot, read_table
from callweave.sources.text_files import read_lines, write_lines, write_scores
from callweave.sources.versioned import VersionedTable
from tests.comparing import get_physical_plan, collect_sorted_rows


def _relation(frame, *daily_call_counts):
    return frame(
        schemas.RELATION.toDDL(),
        [
            ("1", "2", None, None, call_count, 60, dt)
            for dt, call_count in daily_call_counts
        ],
    )


def test_schema_error_reports_all_mismatches(spark, frame, tmp_path):
    frame("phone_no bigint, uuid string, extra int", [(1, "u", 0)]).write.parquet(
        f"{tmp_path}/accounts"
    )
    with pytest.raises(
        schemas.SchemaError,
        match="phone_no is bigint, not string; column created_at is missing",
    ):
        read_table(spark, f"{tmp_path}/accounts", schemas.ACCOUNTS)


def test_read_snapshot_accepts_catalog_table(spark, frame):
    _relation(frame, ("20170606", 1), ("20171008", 2)).createOrReplaceTempView(
        "relation_view"
    )
    assert collect_sorted_rows(
        read_snapshot(spark, "table:relation_view", "20171008"), "total_num"
    ) == [(2,)]


def test_reloading_snapshot_overwrites_only_its_partition(spark, frame, tmp_path):
    table_path = f"{tmp_path}/relation"
    write_snapshots(_relation(frame, ("20170606", 1), ("20171008", 2)), table_path)
    write_snapshots(_relation(frame, ("20171008", 3)), table_path)
    assert collect_sorted_rows(
        read_table(spark, table_path, schemas.RELATION), "dt", "total_num"
    ) == [("20170606", 1), ("20171008", 3)]
    for read_fn in (read_snapshot, read_stored_snapshot):
        partition_filters = [
            line
            for line in get_physical_plan(
                read_fn(spark, table_path, "20171008")
            ).splitlines()
            if "PartitionFilters" in line
        ]
        assert "20171008" in partition_filters[0]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    def get_plan_line(df, prefix):
        (line,) = [
            line
            for line in get_physical_plan(df).splitlines()
            if line.startswith(prefix)
        ]
        return line

    tables = Tables(spark, sample_tables)
    edges_df = canonical(call_edges(tables.snapshot("20170606")))
    assert "EqualTo(dt,20170606), GreaterThan(durations_time,10)" in get_plan_line(
        edges_df, "PushedFilters"
    )
    assert "call_time" not in get_plan_line(edges_df, "ReadSchema")
    cohort_df = filter_created_between(tables.accounts, "2017-08-01", "2017-09-01")
    assert "GreaterThanOrEqual(created_at,2017-08-01 00:00:00)" in get_plan_line(
        cohort_df, "PushedFilters"
    )


def test_parse_lines_assigns_first_matching_status(frame):
    # Synthetic review lines.
    expected = {
        '"u\t2017-08-01 10:00:00\t\\\t"\t 7 \textra': (
            "ok",
            '"u',
            datetime(2017, 8, 1, 10),
            " 7 ",
        ),
        "u\tsoon\t\t\t7": ("bad_time", None, None, None),
        "u\tsoon\t\t\t": ("no_phone", None, None, None),
        "u\tsoon\t\t": ("short", None, None, None),
        "": ("short", None, None, None),
    }
    parsed_df = parse_lines(frame("line string", [(line,) for line in expected]))
    assert {row.line: row[1:] for row in parsed_df.collect()} == expected


def test_first_line_preserves_byte_order_mark(spark, frame, tmp_path):
    lines = [("\ufeffmarked",)] * 6 + [("",), ("plain",)]
    write_lines(frame("line string", lines).repartition(4), f"{tmp_path}/lines")
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/lines")) == sorted(lines)


def test_write_scores_escapes_line_breaks_in_phone(spark, frame, tmp_path):
    write_scores(
        frame("phone string, score double", [("99\r\n91", 0.5)]), f"{tmp_path}/scores"
    )
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/scores")) == [
        (r"(99\r\n91,0.5)",)
    ]


def test_scratch_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch.scope(spark):
        materialized = scratch.store(spark.range(5), total=F.sum("id"))
        file_path = Path(urlparse(materialized.rows.inputFiles()[0]).path)
        assert (materialized.n_rows, materialized.metrics) == (5, {"total": 10})
        assert file_path.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
        assert file_path.exists()
    assert not file_path.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


class TestVersionedTable:
    SCHEMA = "id int, value string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(
            spark, f"{tmp_path}/table", self.SCHEMA, key=("id",), max_parts=2
        )

    def test_compaction_preserves_upserts(self, table, frame):
        assert collect_sorted_rows(table.read()) == []
        for version, rows in enumerate(
            [[(1, "a"), (2, "b")], [(2, None)], [(3, "c")], [(1, "d")]]
        ):
            table.add(frame(self.SCHEMA, rows), str(version))
        assert collect_sorted_rows(table.read()) == [(1, "d"), (2, None), (3, "c")]
        assert collect_sorted_rows(table.read(before="1")) == [(1, "a"), (2, "b")]
        assert collect_sorted_rows(table.added_by("2")) == [(3, "c")]
        assert [Path(folder).name[:2] for folder in table.superseded()] == ["v0", "v1"]

    def test_partial_compaction_preserves_aggregated_totals(
        self, spark, frame, tmp_path
    ):
        totals = VersionedTable(
            spark, str(tmp_path), "id int, n bigint", ("id",), {"n": F.sum}, max_parts=2
        )
        for version in range(10):
            totals.add(
                frame(totals.schema, [(version, 1), (-1, version)]), str(version)
            )
        assert collect_sorted_rows(totals.read()) == [
            (-1, 45),
            *((version, 1) for version in range(10)),
        ]
        row_counts = [
            spark.read.parquet(str(folder)).count()
            for folder in sorted(tmp_path.glob("v*"))
        ]
        assert row_counts == [2, 2, 4, 2, 2, 4, 2, 2, 10, 2]

    def test_add_skips_committed_version_and_rejects_older_version(self, table, frame):
        table.add(frame(self.SCHEMA, [(1, "a")]), "2")
        table.add(frame(self.SCHEMA, [(1, "b")]), "2")
        assert collect_sorted_rows(table.read()) == [(1, "a")]
        with pytest.raises(ValueError, match="older"):
            table.add(frame(self.SCHEMA, [(1, "c")]), "1")

    def test_uncommitted_write_is_not_visible(self, table, frame, monkeypatch):
        with monkeypatch.context() as patch:
            patch.setattr(folders, "mark_finished", lambda *_: None)
            table.add(frame(self.SCHEMA, [(1, "lost")]), "1")
        assert table.versions() == []
        table.add(frame(self.SCHEMA, [(2, "kept")]), "1")
        assert collect_sorted_rows(table.read()) == [(2, "kept")]
