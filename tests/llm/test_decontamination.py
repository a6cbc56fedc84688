"""Tests that FM-index decontamination finds the same benchmark n-grams as a brute-force search."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrays_zip, col

from callweave.llm import queries
from callweave.llm.decontamination import find_contamination
from callweave.llm.fm_index import FmIndex
from callweave.llm.redaction import redact
from callweave.llm.suffix_array import sort_suffixes
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import make_edge_case_rows, generate_prose

property_test_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(
    st.lists(st.sampled_from([0, 1, 2, 2**22]), max_size=80),
    st.none() | st.integers(1, 7),
)
def test_suffixes_are_sorted_to_requested_depth(symbols, depth):
    order, rank = sort_suffixes(np.array(symbols, np.int64), depth)
    prefixes = [symbols[i:][:depth] for i in range(len(symbols))]
    assert order.tolist() == sorted(range(len(symbols)), key=prefixes.__getitem__)
    assert rank.tolist() == [sorted(prefixes).index(prefix) + 1 for prefix in prefixes]


@property_test_settings
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(symbols, phrase):
    symbols = [*symbols, 3]
    index = FmIndex(np.array(symbols))
    (row,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


def test_sample_overlaps_match_brute_force(spark, sample_tables, sample_rows):
    items = pq.read_table(f"{sample_tables}/benchmark.parquet").to_pylist()
    ngram_index = brute_force.index_benchmark_ngrams(
        [(item["item_id"], item["text"]) for item in items]
    )
    expected = []
    for doc_id, text in sample_rows:
        n_words, n_hit, ids, _ = brute_force.measure_contamination(text, ngram_index)
        contaminated = n_hit > 0 and 20 * n_hit >= n_words
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(ids),
                brute_force.sha256_hex(",".join(ids)),
                contaminated,
            )
        )
    result_df = queries.benchmark_overlaps(spark, sample_tables)
    assert_same_rows(result_df.drop("removal_spans").collect(), expected)
    assert any(row[-1] for row in expected)
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 700, "block_bytes": 400}], ids=["whole", "split"]
)
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(
    documents, frame, sizes
):
    long_item = generate_prose("item", 40)
    items = [
        (10, long_item),
        (9, long_item.upper()),
        (9, "ha " * 13),
        (2, "ONE"),
        (None, "same, line"),
    ]
    items += [(3, "été 😀"), (4, None), (5, "?!"), (2, "ONE"), (6, "Été 😀")]
    rng, words = random.Random(0), long_item.split()
    excerpts = [
        " ".join(words[rng.randrange(20) :][: rng.randint(11, 16)]) for _ in range(60)
    ]
    rows = [
        (i, f"é {excerpt} -- {generate_prose(i, i % 3)} {excerpts[i - 1]}")
        for i, excerpt in enumerate(excerpts)
    ]
    rows += [
        (100, " ".join(words[:7])),
        (101, " ".join(words[7:14])),
        *make_edge_case_rows(),
    ]

    result_df = find_contamination(
        documents(rows), frame("item_id bigint, text string", items), **sizes
    )
    spans = arrays_zip("removal_spans.start", "removal_spans.end")
    ngram_index = brute_force.index_benchmark_ngrams(items)
    expected = [
        (doc_id, *brute_force.measure_contamination(text, ngram_index))
        for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", spans).collect(),
        expected,
    )


def test_flags_contamination_at_five_percent_and_redacts_spans(documents, frame):
    rows = [(n_filler, "é " * n_filler + "Test Phrase!") for n_filler in (38, 39)]
    result_df = find_contamination(
        documents(rows), frame("item_id bigint, text string", [(1, "test phrase")])
    )
    redacted_df = result_df.withColumn(
        "text", redact(col("text"), col("removal_spans"), "")
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "contaminated", "text") == [
        (n, n == 38, "é " * n + "!") for n in (38, 39)
    ]
