"""Packing preserves every token, needs almost no padding, and outperforms best-fit decreasing on hard inputs."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hailhouse.llm import corpus, queries
from hailhouse.llm.configurations import (
    best_fit_decreasing,
    plan_sequences,
    solve_fractional,
)
from hailhouse.llm.packing import pack_pieces, assemble_sequences
from hailhouse.llm.text import as_ragged
from hailhouse.llm.tokens import (
    TOKEN_DTYPE,
    WordEncoder,
    default_tokenizer_file,
    tokenize_into_pieces,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import samples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


def tokenize_chunks(tokenizer, text):
    """Return the start offset and token IDs of each piece of the text."""
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], TOKEN_DTYPE
    )
    return [
        (max(end - 1024, 0), ids[max(end - 1024, 0) : end])
        for end in reversed(range(len(ids), 0, -1024))
    ]


def test_word_encoder_matches_reference_tokenizer(tokenizer):
    rng = random.Random(10)
    fragments = [
        *"ab Z.,\n\t'1é 　\U0001f695",
        "  ",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    ids = WordEncoder(default_tokenizer_file()).encode(as_ragged(pa.array(texts)))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.row(index).tolist() for index in range(len(texts))] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("remembered", [0, 50, 10**6])
def test_token_ids_are_independent_of_word_cache_size(
    tokenizer, monkeypatch, remembered
):
    monkeypatch.setattr("hailhouse.llm.tokens._REMEMBERED_WORDS", remembered)
    rng = random.Random(12)
    encoder = WordEncoder(default_tokenizer_file())
    prose = [samples.prose(rng, length, "de").encode() for length in (5, 20, 400, 20)]
    # The last text is deliberately invalid UTF-8.
    for text in (b"", *prose, b"", *prose[::-1], b"caf\xc3 au \xff\xfe lait"):
        ids = encoder.encode(as_ragged(pa.array([text])))
        assert (
            ids.row(0).tolist()
            == tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )


def test_rounded_lp_solution_is_near_lower_bound_and_beats_best_fit():
    demand = np.zeros(1025, np.int64)
    demand[260:500] = np.random.default_rng(11).integers(5 * 10**8, 15 * 10**8, 240)
    plan, (_, lower_bound) = plan_sequences(demand), solve_fractional(demand)
    packed_counts = sum(
        np.bincount(configuration, minlength=1025) * count
        for configuration, count in plan.items()
    )
    assert packed_counts.tolist() == demand.tolist() and max(map(sum, plan)) <= 1024
    assert (
        lower_bound
        <= sum(plan.values())
        < 1.005 * lower_bound
        < 0.95 * sum(best_fit_decreasing({}, demand.tolist()).values())
    )


def test_packed_sequences_query_packs_every_piece_contiguously(
    spark, small_city_dir, tokenizer
):
    packed_rows = collect_rows(queries.packed_sequences(spark, small_city_dir))
    expected = [
        (doc_id, piece, start, len(ids), zlib.crc32(ids))
        for doc_id, text in collect_rows(
            corpus.select_texts(corpus.documents(spark, small_city_dir))
        )
        for piece, (start, ids) in enumerate(tokenize_chunks(tokenizer, text))
    ]
    assert_same_rows((row[:5] for row in packed_rows), expected)
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        (row[5], row[6], row[3]) for row in packed_rows
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 1024
    assert len(sequence_lengths) <= 1.02 * math.ceil(sequence_lengths.total() / 1024)


def test_edge_case_rows_round_trip_through_packing(odd_docs, tokenizer):
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for _, ids, doc_ids, offsets in collect_rows(
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(odd_docs, default_tokenizer_file()))
        )
    ):
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, TOKEN_DTYPE), offsets[1:])
        ):
            actual[doc_id][piece.tobytes()] += 1
    for doc_id, text, *_ in samples.make_edge_case_rows():
        expected[doc_id].update(
            ids.tobytes() for _, ids in tokenize_chunks(tokenizer, text)
        )
    assert actual == expected


def test_handles_empty_input_and_rejects_oversized_pieces(spark, no_docs):
    assert pack_pieces(
        tokenize_into_pieces(no_docs, default_tokenizer_file())
    ).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "9 AS length"),
            capacity=8,
        )
