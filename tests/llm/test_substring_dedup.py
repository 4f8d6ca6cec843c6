"""Check induced suffix sorting and substring deduplication against brute-force references."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from hailhouse.llm import corpus, passages
from hailhouse.llm.induced_sort import sort_suffixes, encode_with_terminators
from hailhouse.llm.spill import SpillStore
from hailhouse.llm.substring_dedup import remove_repeats
from hailhouse.llm.text import as_ragged
from tests.comparing import collect_rows
from tests.llm import brute_force, samples


def assert_suffixes_sorted(strings, store, batch_rows, max_lcp=12):
    chunks = (
        encode_with_terminators(as_ragged(pa.array(strings[i : i + 4], pa.binary())))
        for i in range(0, len(strings), 4)
    )
    positions, lcp = map(
        np.concatenate, zip(*sort_suffixes(chunks, max_lcp, store, batch_rows))
    )
    suffixes = [string[pos:] for string in strings for pos in range(len(string) + 1)]
    assert positions.tolist() == sorted(
        range(len(suffixes)), key=lambda pos: (suffixes[pos], pos), reverse=True
    )
    prefixes = [suffixes[pos][:max_lcp] for pos in positions]
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


@pytest.mark.parametrize("batch_rows", [3, 40, 10_000])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\x01\xfe\xff"])
def test_suffix_and_lcp_arrays_match_brute_force(tmp_path, alphabet, batch_rows):
    rng, fibonacci = random.Random(4), [b"a", b"ab"]
    for _ in range(8):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    strings = [bytes(rng.choices(alphabet, k=rng.randrange(50))) for _ in range(8)]
    with SpillStore(f"file:{tmp_path}", 2**20) as store:
        assert_suffixes_sorted(
            [b"", *strings, b"", b"", *strings[:3], fibonacci[-1]], store, batch_rows
        )


@pytest.mark.parametrize("shortest", [1, 6, 30])
@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_skipping_short_suffixes_preserves_order_and_lcp(
    tmp_path, shortest, batch_rows
):
    rng = random.Random(7)
    strings = [
        b"",
        b"ab",
        *(bytes(rng.choices(b"aabc", k=rng.randrange(60))) for _ in range(20)),
    ] * 2
    chunks = (
        encode_with_terminators(as_ragged(pa.array(strings[i : i + 2], pa.binary())))
        for i in range(0, len(strings), 2)
    )
    with SpillStore(f"file:{tmp_path}", 2**20) as store:
        positions, lcp = map(
            np.concatenate, zip(*sort_suffixes(chunks, 12, store, batch_rows, shortest))
        )
    suffixes = [string[pos:] for string in strings for pos in range(len(string) + 1)]
    assert {
        pos for pos, suffix in enumerate(suffixes) if len(suffix) >= shortest
    } <= set(positions)
    assert len(positions) < len(suffixes)
    assert positions.tolist() == sorted(
        set(positions), key=lambda pos: (suffixes[pos], pos), reverse=True
    )
    prefixes = [suffixes[pos][:12] for pos in positions]
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


def test_sort_spills_to_disk_when_input_exceeds_memory(tmp_path):
    rng = random.Random(5)
    strings = [bytes(rng.choices(b"abc", k=200)) for _ in range(150)] * 2
    with SpillStore(f"file:{tmp_path}", memory_bytes=4000) as store:
        assert_suffixes_sorted(strings, store, batch_rows=1000)
        assert store.spilled_bytes > 100 * store.memory_bytes


def test_segmenting_block_does_not_leak_arrow_memory():
    def segment_block():
        config = passages.SegmentationConfig(100, 32, 1000)
        text = samples.prose(random.Random(8), 2000).encode()
        anchors, segments = passages._build_anchor_requests(
            config, pa.table({"doc_id": [1, 2], "start": [0, 0], "text": [text] * 2})
        )
        return len(
            passages._extract_passages(
                config, segments, anchors["place"] * anchors["repeated"]
            )
        )

    baseline_bytes = pa.total_allocated_bytes()
    assert segment_block()
    assert pa.total_allocated_bytes() <= baseline_bytes


def test_dedup_matches_brute_force_on_realistic_documents(spark, small_city_dir):
    docs = corpus.documents(spark, small_city_dir)
    assert sorted(
        collect_rows(remove_repeats(docs))
    ) == brute_force.remove_duplicate_substrings(samples.collect_texts_by_id(docs), 100)


@pytest.mark.parametrize("width", [7, 100])
def test_dedup_handles_skew_overlaps_and_minimum_length_matches(spark, width):
    rng = random.Random(6)
    frequent_text = samples.prose(rng, 120)
    shared_line = samples.prose(rng, 14)
    rare_text = "".join(rng.choices("0123456789", k=2 * width))
    texts = [
        samples.apply_random_edits(rng, frequent_text, rng.randrange(4))
        for _ in range(40)
    ]
    texts += [
        f"{samples.prose(rng, 15, 'de')}{shared_line}{samples.prose(rng, 15, 'de')}"
        for _ in range(40)
    ]
    texts += [
        rare_text,
        f"<{rare_text[:width]}>",
        f"({rare_text[width + 1 :]})",
        rare_text[: width // 2],
        rare_text[width // 2 :][: width - 1],
    ]
    texts += [
        "!" * (width + 1),
        "?" * width,
        *((f"{n}é-+*/%"[:n] * width)[: width + n] for n in range(2, 8)),
    ]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    deduped_df = remove_repeats(
        samples.documents(spark, texts.items()),
        width,
        shard_bytes=6000,
        memory_bytes=50_000,
    )
    assert sorted(collect_rows(deduped_df)) == brute_force.remove_duplicate_substrings(
        texts, width
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, odd_texts, no_docs):
    assert sorted(
        collect_rows(remove_repeats(odd_docs))
    ) == brute_force.remove_duplicate_substrings(odd_texts, 100)
    assert remove_repeats(no_docs).isEmpty()
