"""Randomized tests of the array utilities and indexes against reference implementations."""

from os.path import commonprefix

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import anchors, parcels
from linkloom.llm.arrays import Spans, distinct_hashes, sizes_to_offsets, ranges
from linkloom.llm.bit_slices import find_hamming_components
from linkloom.llm.fm_index import FMIndex
from linkloom.llm.hashing import xxh64
from linkloom.llm.run_index import RunIndex
from linkloom.llm.suffixes import build_suffix_array
from linkloom.llm.text import ALPHANUMERIC_BYTES
from tests.llm import plain
from tests.llm.samples import generate_text, make_texts

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def byte_string_lists(alphabet: bytes):
    return st.lists(
        st.lists(st.sampled_from(alphabet), max_size=40).map(bytes), max_size=6
    )


@deterministic_settings
@given(st.lists(st.binary(max_size=70)))
def test_xxh64_matches_reference(strings):
    strings = [*strings, *(bytes(range(200, 200 + size)) for size in range(40))]
    texts = make_texts(*strings)
    actual = xxh64(texts.data, texts.offsets[:-1], texts.offsets[1:])
    assert actual.tolist() == [xxhash.xxh64_intdigest(string, 42) for string in strings]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 300))))
def test_distinct_hashes_compares_all_bits(high_low_pairs):
    hashes = np.array([high << 62 | low for high, low in high_low_pairs], np.uint64)
    expected = np.unique(hashes, return_index=True, return_inverse=True)
    assert list(map(list, distinct_hashes(hashes))) == list(map(list, expected))


@deterministic_settings
@given(st.lists(st.none() | st.text("aZ9_ \t\n\x0b\x1c\x85\xa0É😀")))
def test_tokenization_respects_text_boundaries(strings):
    texts = make_texts(*strings)
    for words, split in (
        (texts.words().spaced(), plain.blank_split),
        (texts.lower().words(ALPHANUMERIC_BYTES), plain.alphanumeric_split),
    ):
        assert words.counts.tolist() == [len(split(string)) for string in strings]
        expected = [word.encode() for string in strings for word in split(string)]
        assert words.spelled().to_arrow().to_pylist() == expected


def test_spans_merge_within_a_sequence_only():
    starts, ends = np.array([(5, 7), (0, 3), (1, 2), (3, 5), (8, 9)]).T
    spans = Spans.merge(starts, ends, np.array([0, 5, 5, 9]))
    actual = [
        [tuple(span.values()) for span in row] for row in spans.to_arrow().to_pylist()
    ]
    assert actual == [[(0, 5)], [], [(0, 2), (3, 4)]] and spans.covered().tolist() == [
        5,
        0,
        3,
    ]


@deterministic_settings
@given(st.lists(st.sampled_from([1, 1, 1, 2, 70_000]), max_size=200))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@deterministic_settings
@given(byte_string_lists(b"ab\0\xff"), byte_string_lists(b"ab\0\xffz"))
def test_matching_statistics_returns_longest_matches(corpus, queries):
    lengths, positions = RunIndex(make_texts(*corpus)).matching_statistics(
        make_texts(*queries)
    )
    corpus_suffixes = [text[start:] for text in corpus for start in range(len(text))]
    query_suffixes = [query[start:] for query in queries for start in range(len(query))]
    for suffix, length, position in zip(
        query_suffixes, lengths, positions, strict=True
    ):
        assert length == max(
            (len(commonprefix([suffix, other])) for other in corpus_suffixes), default=0
        )
        assert b"|".join(corpus)[position : position + length] == suffix[:length]


@deterministic_settings
@given(byte_string_lists(b"ab"), st.integers(1, 9), st.permutations(range(6)))
def test_run_index_finds_min_value_among_texts_containing_window(
    corpus, window_size, values
):
    values = np.array(values[: len(corpus)], np.int64)
    actual = RunIndex(make_texts(*corpus)).least_holder(values, window_size)
    for position, window in enumerate(
        plain.sliding_windows(b"|".join(corpus), window_size)
    ):
        if b"|" not in window:
            assert actual[position] == min(
                v for v, text in zip(values, corpus) if window in text
            )


def test_duplicate_texts_add_few_bwt_runs():
    text = generate_text(0, 300)
    assert (
        RunIndex(make_texts(*[text] * 50)).runs <= RunIndex(make_texts(text)).runs + 3
    )


@deterministic_settings
@given(
    st.lists(st.integers(1, 5), max_size=150), st.lists(st.integers(1, 5), max_size=20)
)
def test_fm_index_locates_every_occurrence(symbols, pattern):
    symbols = [*symbols, 5]
    index = FMIndex(np.array(symbols), sample_rate=7)
    starts = np.arange(len(pattern))
    ends = np.minimum(starts + 1 + starts % 4, len(pattern))
    for start, end, *row_range in zip(
        starts, ends, *index.search(np.array(pattern), starts, ends)
    ):
        phrase = tuple(pattern[start:end])
        windows = plain.sliding_windows(symbols, len(phrase))
        expected = [
            position for position, window in enumerate(windows) if window == phrase
        ]
        assert sorted(index.locate(np.arange(row_range[0], sum(row_range)))) == expected


@pytest.mark.parametrize("radius", range(9))
def test_hamming_components_match_pairwise_clustering(radius):
    rng, buckets = np.random.default_rng(radius), []
    for size in (1, 2, 63, 64, 65, 300, 1):
        bucket = [int(rng.integers(2**64, dtype=np.uint64))]
        while len(bucket) < size:
            flips = rng.choice(
                64, rng.integers(max(1, radius - 1), radius + 2), replace=False
            )
            bucket.append(
                bucket[rng.integers(len(bucket))] ^ sum(1 << int(bit) for bit in flips)
            )
        buckets.append(sorted(set(bucket)))
    buckets.append(buckets[-2])
    fingerprints = np.array(
        [value for bucket in buckets for value in bucket], np.uint64
    )
    root_indices = find_hamming_components(
        fingerprints,
        sizes_to_offsets(np.array([len(members) for members in buckets])),
        radius,
    )
    clusterings = [
        plain.cluster_by_hamming_distance(bucket, radius) for bucket in buckets
    ]
    assert fingerprints[root_indices].tolist() == [
        roots[value] for roots in clusterings for value in sorted(roots)
    ]


@pytest.mark.parametrize(("window", "anchor"), [(1, 1), (9, 3), (9, 9), (12, 1)])
def test_equal_windows_have_equal_anchors(monkeypatch, window, anchor):
    monkeypatch.setattr(anchors, "_WINDOWS_PER_TILE", 37)
    texts = make_texts(
        *(generate_text(seed, seed * 7, ["a", "b"]) for seed in range(12))
    )
    seeds = anchors.winnow(texts.data, texts.offsets, window, anchor)
    window_starts = ranges(texts.offsets[:-1], np.maximum(texts.sizes - window + 1, 0))
    assert ranges(seeds["first"], seeds["windows"]).tolist() == window_starts.tolist()
    anchor_by_window = {}
    for key, first_start, num_windows, anchor_offset in seeds.tolist():
        for start in range(first_start, first_start + num_windows):
            actual = key, first_start + anchor_offset - start
            assert (
                anchor_by_window.setdefault(
                    texts.data[start : start + window].tobytes(), actual
                )
                == actual
            )


@pytest.mark.parametrize("senders", [1, 4096, 4097, 25_000_000])
def test_shuffle_fan_in_and_fan_out_are_bounded(senders):
    stages = parcels.plan_shuffle_stages(senders)
    assert stages[-1].groups == 1 and stages[0].ranges <= parcels.MAX_FAN
    assert senders / stages[0].groups <= parcels.MAX_FAN and len(stages) <= 3
    assert all(
        senders <= stage.ranges * stage.groups <= 1.1 * senders for stage in stages
    )
