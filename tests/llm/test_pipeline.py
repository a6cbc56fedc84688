"""Tests that each pipeline stage removes the content it targets and leaves clean documents unchanged."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from callweave.llm import queries
from callweave.llm.__main__ import main
from callweave.sources import folders, scratch
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import make_edge_case_rows, generate_prose, write_corpus
from tests.running import recorded

# This token is not a real credential.
FAKE_SECRET = 'token = "made-up-for-the-test"'


def test_pipeline_handles_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    benchmark_text = generate_prose("item", 20)
    clean_docs = {doc_id: generate_prose(doc_id, 2_000) for doc_id in range(6)}
    injected_docs = {
        10: "spam " * 100,
        11: clean_docs[1],
        12: f"{clean_docs[2]} postscript",
        13: f"{generate_prose(13, 60)} {benchmark_text}",
        14: f"{generate_prose(14, 900)} {benchmark_text}",
        15: f"{generate_prose(15, 60)} {FAKE_SECRET} end",
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_docs | injected_docs).items()
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows + rows[:1], benchmark=[(1, benchmark_text)]
    )

    with recorded(scratch, "new_path") as scratch_paths:
        chunks_df = corpus_pipeline.run(spark, corpus_dir)
    assert sum(folders.exists(spark, path) for path in scratch_paths) == 1

    ids_by_doc = defaultdict(list)
    for chunk in chunks_df.orderBy("start").collect():
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    expected = clean_docs | {
        14: injected_docs[14],
        15: f'{generate_prose(15, 60)} [REDACTED]" end',
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    } == expected


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in (*make_edge_case_rows(), (1, FAKE_SECRET))
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(None, "one"), (1, None)]
    )
    documents_df = queries.read(spark, corpus_dir, "documents")
    filtered_df, deduplicated_df, decontaminated_df, redacted_df, chunks_df = (
        stage(spark, documents_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    )

    assert collect_sorted_rows(filtered_df) == sort_rows(
        row for row in rows if (row[1] or "").endswith(".")
    )
    assert deduplicated_df.count() == len(
        brute_force.cluster_by_hamming_distance(
            [brute_force.simhash(row[1]) for row in rows]
        )
    )
    assert collect_sorted_rows(decontaminated_df) == sort_rows(
        row for row in rows if row[1] != "one"
    )
    assert collect_sorted_rows(redacted_df) == sort_rows(
        [*rows[:-1], (1, '[REDACTED]"', None, None, 11)]
    )
    assert chunks_df.filter("start = 0").count() == len(rows)


def test_cli_runs_single_operator(spark, tmp_path):
    args = [
        "secret_findings",
        write_corpus(tmp_path, documents=[(1, FAKE_SECRET)]),
        f"{tmp_path}/found",
    ]
    main(args)
    assert collect_sorted_rows(spark.read.parquet(args[-1]), "doc_id", "spans") == [
        (1, "assign:0:29")
    ]
    with pytest.raises(FileExistsError):
        main(args)
