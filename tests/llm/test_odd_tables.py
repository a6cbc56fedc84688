"""Tests that every operator and pipeline stage handles empty tables and column name collisions."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from callweave.llm import queries
from callweave.llm.decontamination import find_contamination
from callweave.llm.licenses import scan_licenses
from callweave.llm.quality_rules import apply_rules
from callweave.llm.queries import QUERIES
from callweave.llm.secret_scan import scan_secrets
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import generate_prose, write_corpus

CONFLICTING_COLUMNS = """n_words KEPT broken_rules license dice licenses secrets spans score held_out predicted label fingerprint
    component component_id count first row block bit host shard start length offset ids n_hit item_ids removal_spans
    contaminated _id _text _copies _block _rule_0 __block _salt dotted.name""".split()


@pytest.fixture(scope="module")
def plain_corpus(tmp_path_factory):
    # The email address and password are fake.
    texts = [
        generate_prose(1, 60),
        generate_prose(2, 70) + " a@example.org password=a-made-up-value",
        generate_prose(1, 60),
        generate_prose(3, 60),
        None,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("plain"),
        documents=[
            (doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)
        ]
        * 2,
        pages=[(1, "http://example.org", "<p>text</p>")],
        benchmark=[(1, generate_prose(3, 60))],
        labels=[(1, 1, 1), (None, None, None)],
    )


@pytest.fixture(scope="module")
def clashing_corpus(spark, plain_corpus, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("clashing")
    for name in ("documents", "pages", "benchmark", "labels"):
        df = queries.read(spark, plain_corpus, name)
        extra_columns = (
            lit("mine").alias(column)
            for column in (*CONFLICTING_COLUMNS, "text", "toxic")
            if column not in df.columns
        )
        df.select("*", *extra_columns).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_extra_columns_do_not_affect_results(
    spark, plain_corpus, clashing_corpus, query
):
    assert (
        collect_sorted_rows(query(spark, clashing_corpus))
        == collect_sorted_rows(query(spark, plain_corpus))
        != []
    )


@pytest.mark.parametrize(
    "operator", [apply_rules, scan_licenses, scan_secrets, find_contamination]
)
def test_operators_overwrite_conflicting_columns_and_preserve_others(
    spark, clashing_corpus, operator
):
    documents_df, benchmark_df = (
        queries.read(spark, clashing_corpus, name)
        for name in ("documents", "benchmark")
    )
    result_df = (
        operator(documents_df, benchmark_df)
        if operator is find_contamination
        else operator(documents_df)
    )
    column_names = [name.lower() for name in result_df.columns]
    assert len(set(column_names)) == len(column_names)
    assert {name.lower() for name in documents_df.columns} <= set(column_names)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_pass_through_extra_columns(
    spark, plain_corpus, clashing_corpus, stage
):
    baseline_df, conflicting_df = (
        queries.read(spark, corpus_dir, "documents")
        for corpus_dir in (plain_corpus, clashing_corpus)
    )
    result_df = stage(spark, conflicting_df, clashing_corpus)
    extra_values = ("mine",) * (len(conflicting_df.columns) - len(baseline_df.columns))
    assert result_df.dtypes == conflicting_df.dtypes
    assert collect_sorted_rows(result_df) == [
        row + extra_values
        for row in collect_sorted_rows(stage(spark, baseline_df, plain_corpus))
    ]
