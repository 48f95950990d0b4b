"""Tests comparing the NumPy kernels and caching tokenizer with Python reference implementations."""

import json
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursewatch.llm.tasks import chunk_batches
from coursewatch.llm.text import TermMatrix, Words
from coursewatch.llm.tokenizer import CachingTokenizer, resolve_tokenizer_path
from tests.llm import brute_force

FRAGMENTS = [
    *"a B é ß İ Σ 東 😀 7 42 . , ! ' 's 'll - < | <|endoftext|> <|startoftext|> abcdefgh".split(),
    *" \n\r\t\x0b\x1c\0\x85\xa0́   　",
    *[" ", " ", "\n"],
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=6,
)
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed_sets = Words.of(
        pa.compute.ascii_lower(pa.array(["skipped", *texts])[1:])
    ).shingle_sets(width)
    reference_sets = [brute_force.shingles(text, width) for text in texts]
    assert [len(np.intersect1d(a, b)) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_distinct_words_have_distinct_hashes():
    words = {
        "x" * prefix_length + middle + "x" * suffix_length
        for prefix_length in range(20)
        for suffix_length in range(20)
        for middle in "x\0y"
    }
    assert len(set(Words.of(pa.array([" ".join(words)])).hashes())) == len(words)


def test_terms_are_counted_per_row():
    row_indices = np.array([2, 0, 2, 2])
    terms = np.array([2**32 - 1, 5, 1, 1])
    matrix = TermMatrix.count(row_indices, terms, 4)
    assert [dict(zip(*row)) for row in matrix] == [
        Counter(terms[row_indices == n]) for n in range(4)
    ]


def test_chunk_batches_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", "", "bb", "c" * 50, "d", "e"]})
    assert [
        chunk.num_rows for chunk in chunk_batches([batch, batch[:0]], text_bytes=4)
    ] == [3, 1, 2]


@cache
def caching(name: str) -> CachingTokenizer:
    return CachingTokenizer(
        Path(resolve_tokenizer_path(name)).read_text(), cache_bytes=2000
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY)
def test_caching_tokenizer_matches_full_text_encoding(name, texts):
    token_ids, offsets = caching(name).encode(pa.array(texts))
    actual = [
        [*doc_token_ids.tolist(), 0]
        for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ]
    assert actual == [brute_force.encode_token_ids(name, text, 0) for text in texts]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    token_ids, _ = CachingTokenizer(json.dumps(config)).encode(
        pa.array(["one, two.\nthree"])
    )
    assert [*token_ids, 0] == brute_force.encode_token_ids(
        "byte_bpe_50k.json", " one, two.\nthree", 0
    )
