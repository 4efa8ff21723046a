"""Tests that sequence packing preserves every token, respects all limits and adds little padding."""

from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm import queries, tokenization
from tallyframe.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    conversation_examples,
    pack_examples,
)
from tallyframe.llm.tables import tokenizer_file
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    load_sample_rows,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = [
    *"aZ9é.,')!İΣ \n\x1c\x85\xa0\u2003\u0301",
    "'S",
    "<|endoftext|>",
    "<|EndOfText|>",
]


@pytest.fixture(scope="module")
def word_file():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(word_file):
    tokenizer = Tokenizer.from_file(str(word_file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def group_contiguous_pieces(segments, key_col, offset_col):
    """Group segments by key in offset order, asserting that each group is contiguous from 0."""
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        groups[segment[key_col]].append(segment)
    for group in groups.values():
        assert [s[offset_col] for s in group] == [
            0,
            *accumulate(s.length for s in group[:-1]),
        ]
    return groups


def compute_sequence_totals(segments):
    sequences = group_contiguous_pieces(segments, "sequence_id", "offset").values()
    return np.array(
        [
            np.sum([(s.length, 1, s.loss_tokens) for s in seq], axis=0)
            for seq in sequences
        ]
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHED_WORDS", 50)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encoder = tokenization.Encoder(tokenizer_file(name))

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
        )
    )
    @example(["J\u030c"])
    @example(["<|EndOfText|>"])
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
        ] == expected

    assert_token_ids_match()


def test_query_packs_every_token_exactly_once(spark, sample_dir, ids_of):
    segments = queries.packed_sequences(spark, sample_dir).collect()
    by_document = group_contiguous_pieces(segments, "doc_id", "start")
    for doc_id, text in load_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(ids_of(text), "<u4")
        assert sum(segment.length for segment in by_document[doc_id]) == len(ids)
        for segment in by_document[doc_id]:
            assert segment.doc_tokens == len(ids)
            assert segment.ids_crc32 == crc32(
                ids[segment.start : segment.start + segment.length]
            )
    sizes = [
        sum(s.length for s in seq)
        for seq in group_contiguous_pieces(segments, "sequence_id", "offset").values()
    ]
    assert max(sizes) <= 4096 and np.mean(sizes) > 0.99 * 4096


def test_packs_documents_just_over_half_sequence_length_without_gaps(spark):
    segments = queries.pack_documents(documents(spark, ["a " * 2100] * 200)).collect()
    assert len(group_contiguous_pieces(segments, "sequence_id", "offset")) == 103


def test_unsplit_conversations_fill_token_and_loss_budgets(spark, word_file):
    # Synthetic chats: long prompts with short responses, and vice versa. Only a mix fills both budgets.
    sizes = [(39, 9)] * 60 + [(9, 39)] * 60
    turns = [
        (conv_id, turn, role, "a " * size)
        for conv_id, turn_sizes in enumerate(sizes)
        for turn, (role, size) in enumerate(zip(("user", "assistant"), turn_sizes))
    ]
    examples = conversation_examples(spark.createDataFrame(turns, TURNS_SCHEMA))
    segments = pack_examples(
        examples, word_file, 2, SequenceLimits(200, 4, 100)
    ).collect()
    assert compute_sequence_totals(segments).tolist() == [[200, 4, 100]] * 30
    assert {segment.loss_mask for segment in segments} == {
        bytes(n) + b"\1" * (50 - n) for n in (10, 40)
    }


@pytest.mark.parametrize("max_gap", [None, 0])
def test_respects_all_limits_across_multiple_pools(
    spark, sample_dir, word_file, ids_of, max_gap
):
    turns = load_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    # Synthetic edge cases: a null role and text, tied turn numbers and a duplicate row.
    turns += [(-1, 0, None, None), (-1, 1, "assistant", "a"), (-1, 1, "assistant", "b")]
    examples = conversation_examples(
        spark.createDataFrame([*turns, turns[-1]], TURNS_SCHEMA)
    )
    segments = pack_examples(
        examples, word_file, 2, SequenceLimits(1500, 3, 600), max_gap, 16
    ).collect()
    assert (compute_sequence_totals(segments).max(axis=0) <= [1500, 3, 600]).all()
    expected = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id] += [(token, role == "assistant") for token in ids_of(text)]
    assert expected == {
        conv_id: [
            pair
            for s in conv_segments
            for pair in zip(np.frombuffer(s.ids, "<u4"), s.loss_mask)
        ]
        for conv_id, conv_segments in group_contiguous_pieces(
            segments, "example_id", "start"
        ).items()
    }


def test_packing_is_independent_of_input_order(spark):
    docs = documents(
        spark, [generate_text(seed, 300) for seed in range(40)] + ["tie"] * 9
    ).coalesce(1)
    asc_docs, desc_docs = (
        docs.sortWithinPartitions("doc_id", ascending=ascending)
        for ascending in (True, False)
    )
    assert rows_equal_unordered(
        *(queries.pack_documents(df).collect() for df in (asc_docs, desc_docs))
    )


def test_edge_case_rows(odd_docs, ids_of):
    segments = queries.pack_documents(odd_docs).collect()
    expected = [
        (doc_id, len(ids_of(text))) for doc_id, text, _ in make_edge_case_rows()
    ]
    assert rows_equal_unordered(
        [(s.doc_id, s.doc_tokens) for s in segments if s.start == 0], expected
    )
    assert sum(segment.length for segment in segments) == sum(
        size for _, size in expected
    )
    assert group_contiguous_pieces(segments, "sequence_id", "offset")


def test_empty_input(no_docs):
    assert queries.pack_documents(no_docs).collect() == []


def test_concatenates_segments_in_order_and_masks_padding(spark):
    def ids_to_bytes(*values):
        return np.array(values, "<u4").tobytes()

    rows = [
        (0, 2, None, 1, ids_to_bytes(70_000), b"\1"),
        (0, 0, 5, 2, ids_to_bytes(255, 0), b"\0\1"),
    ]
    rows += [(1, 0, 5, 5, ids_to_bytes(1, 2, 3, 4, 5), b"\1" * 5)]
    numeric_fields = (
        "sequence_id BIGINT, offset BIGINT, example_id BIGINT, length BIGINT"
    )
    segments = spark.createDataFrame(
        rows, f"{numeric_fields}, ids BINARY, loss_mask BINARY"
    )
    assert sorted(assemble_sequences(segments, tokens=4, pad_id=200).collect()) == [
        (0, ids_to_bytes(255, 0, 70_000, 200), b"\0\1\1\0", [5, None], [2, 1]),
        (1, ids_to_bytes(1, 2, 3, 4, 5), b"\1" * 5, [5], [5]),
    ]
    assert assemble_sequences(segments.limit(0), tokens=4, pad_id=200).collect() == []


def test_query_packs_every_conversation_within_limits(spark, sample_dir):
    limits = queries.CONVERSATION_LIMITS
    sequences = queries.packed_conversations(spark, sample_dir).collect()
    packed_ids = {(example_id,) for row in sequences for example_id in row.example_ids}
    assert packed_ids == set(load_sample_rows(sample_dir, "conversations", "conv_id"))
    for row in sequences:
        assert len(row.ids) == 4 * len(row.loss_mask) == 4 * limits.tokens
        assert len(row.segment_lengths) <= limits.segments
        assert sum(row.loss_mask) <= limits.loss_tokens
        assert not any(row.loss_mask[sum(row.segment_lengths) :])
