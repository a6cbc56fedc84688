"""Tests that sequence packing preserves every document and needs little padding."""

import json
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callweave.llm import queries
from callweave.llm.differencing import partition
from callweave.llm.packing import assemble_sequences, fill_windows, pack_documents
from callweave.llm.texts import Texts
from callweave.llm.tokenization import Encoder, Vocabulary
from callweave.sources.scratch import materialize
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.made_up import make_edge_case_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize(
    "prefix_space", [False, True], ids=["cut_into_words", "whole_texts"]
)
def test_encoder_matches_reference_tokenizer(mixed_rows, tmp_path, prefix_space):
    tokenizer_config = json.loads(Path(queries.resolve_tokenizer_path()).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = prefix_space
    (tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    vocabulary = Vocabulary.read(str(tmp_path / "tokenizer.json"))
    assert (vocabulary.ranks is None) == prefix_space

    rng = random.Random(0)
    fragments = [*"   \n\n\tab'sé1.<😀  \x85\x1c", "the", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    texts += [
        f"a {chr(code_point)}b 1{chr(code_point)}2 x{chr(code_point)} y"
        for code_point in range(0x900)
    ]
    texts += [text or "" for _, text in mixed_rows]
    ids, offsets = Encoder(*vocabulary).encode(Texts.of(texts))
    expected = Tokenizer.from_str(vocabulary.definition).encode_batch_fast(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_differencing_matches_textbook_examples():
    assert sorted(load for load, _ in partition([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in partition([8, 7, 6, 5, 4], 3)) == [8, 11, 11]
    assert sorted(load for load, _ in partition([5, 5, 5, 4, 4, 3, 3, 1], 3)) == [
        9,
        10,
        11,
    ]


def test_window_count_increases_until_items_fit():
    assert len(fill_windows([6, 6, 6], capacity=10, trim_passes=0)) == 3
    assert len(fill_windows([6, 6, 6], capacity=10, trim_passes=1)) == 2


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 16), max_size=40), st.integers(0, 3))
def test_windows_contain_each_token_once_and_respect_capacity(sizes, trim_passes):
    windows = fill_windows(sizes, 16, trim_passes)
    tokens = [
        (item, start + i)
        for window in windows
        for item, start, length in window
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (item, i) for item, size in enumerate(sizes) for i in range(size)
    ]
    assert all(0 < sum(length for *_, length in window) <= 16 for window in windows)
    assert trim_passes or sum(map(len, windows)) == len(sizes)


def test_sample_chunks_cover_documents_and_sequences_contiguously(
    spark, sample_tables, sample_rows, ids_of
):
    chunks_df = queries.packed_pieces(spark, sample_tables)
    chunks = chunks_df.collect()
    expected = {doc_id: ids_of(text) for doc_id, text in sample_rows}
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (doc_lengths[chunk.doc_id], len(ids))
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids[chunk.start :][: chunk.length], "<u4")
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length

    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(sequence_lengths.values()) <= 1024
    assert sum(sequence_lengths.values()) > 0.995 * 1024 * len(sequence_lengths)
    assert "Exchange" not in get_physical_plan(chunks_df)


def test_edge_case_rows_round_trip_through_assembled_sequences(documents, ids_of):
    chunks_df = materialize(
        pack_documents(
            documents(make_edge_case_rows()),
            queries.resolve_tokenizer_path(),
            capacity=100,
            pool_bytes=1_000,
        )
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, capacity=100, pad_id=7).collect()
    }
    actual = []
    for chunk in chunks_df.collect():
        sequence = sequences[chunk.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert chunk.offset in sequence.boundaries
        assert ids[sequence.n_tokens :] == [7] * (100 - sequence.n_tokens) * (
            sequence.n_tokens.bit_count() > 1
        )
        actual += [
            (str(chunk.doc_id), chunk.start + i, ids[chunk.offset + i])
            for i in range(chunk.length)
        ]
    expected = [
        (str(doc_id), i, token)
        for doc_id, text in make_edge_case_rows()
        for i, token in enumerate(ids_of(text))
    ]
    assert sorted(actual) == sorted(expected)


def test_sequence_with_power_of_two_length_is_not_padded(documents):
    chunks_df = pack_documents(
        documents([(1, None), (2, "")]).coalesce(1), queries.resolve_tokenizer_path()
    )
    assert collect_sorted_rows(
        assemble_sequences(chunks_df), "n_tokens", "boundaries", "ids"
    ) == [(2, (0, 1), bytes(8))]
