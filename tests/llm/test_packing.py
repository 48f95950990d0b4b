"""Tests for retrieval-based sequence packing: token coverage, padding and topic grouping."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from coursewatch.llm.bm25 import (
    FREQUENCY_SLOTS,
    Bm25Index,
    CorpusStatistics,
    count_terms,
    hash_words,
)
from coursewatch.llm.packing import explode_pieces
from coursewatch.llm.queries import build_default_packer
from tests.llm.brute_force import crc32, encode_token_ids
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal

NAME = "byte_bpe_50k.json"


def test_packs_each_token_once_with_at_most_one_partial_sequence_per_shard(spark):
    rows = [*EDGE_CASE_ROWS, *((100 + n, generate_text(n, seed=n)) for n in range(80))]
    packer = replace(build_default_packer(), window=48, shard_bytes=5000)
    sequences = packer.pack(documents(spark, rows)).collect()
    packed_tokens = Counter()
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.input_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            offset += piece.length
            piece_tokens = enumerate(token_ids[piece.offset : offset], piece.start)
            packed_tokens.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
        assert offset == sequence.n_tokens and not any(token_ids[offset:])
        assert len(token_ids) == (offset if offset.bit_count() == 1 else 48)
    encoded_docs = ((doc_id, encode_token_ids(NAME, text, 0)) for doc_id, text in rows)
    assert packed_tokens == Counter(
        (doc_id, len(token_ids), *token)
        for doc_id, token_ids in encoded_docs
        for token in enumerate(token_ids)
    )

    shard_ids = {sequence.sequence_id >> 32 for sequence in sequences}
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert 5 < len(shard_ids) >= sum(sequence.n_tokens < 48 for sequence in sequences)


def test_groups_documents_by_topic_regardless_of_partitioning(spark):
    topics = ["ba be", "ko ku", "ti ty", "wo wa"]
    docs_df = documents(
        spark, [(n, generate_text(12, n, topics[n % 4])) for n in range(120)]
    )
    packer = replace(build_default_packer(), window=128)
    pieces = explode_pieces(packer.pack(docs_df)).collect()
    topics_by_sequence = defaultdict(set)
    for piece in pieces:
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 4)
        assert piece.ids_crc32 == crc32(np.frombuffer(piece.ids, "<u4"))
    assert (
        sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values())
        <= 3
        < len(topics_by_sequence) / 5
    )
    assert_rows_equal(explode_pieces(packer.pack(docs_df.repartition(3))), pieces)


@pytest.mark.parametrize("ids", [2000, 1])
def test_large_duplicate_group_is_split_across_shards(spark, ids):
    docs_df = documents(spark, [(n % ids, "the same words") for n in range(2000)])
    pieces = explode_pieces(
        replace(build_default_packer(), shard_bytes=50_000).pack(docs_df)
    ).collect()
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 300


def test_index_ranking_matches_bm25_formula():
    texts = [generate_text(10 + n, seed=n).replace(".", "") for n in range(40)]
    term_freqs = [Counter(text.split()) for text in texts]
    total_words = sum(tf.total() for tf in term_freqs)

    def compute_bm25(tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() * 40 / total_words)
        doc_freqs = {
            word: sum(word in doc_tf for doc_tf in term_freqs) for word in term_freqs[9]
        }
        idf = {
            word: math.log(1 + (40 - n + 0.5) / (n + 0.5))
            for word, n in doc_freqs.items()
        }
        return sum(
            idf[word] * tf[word] * 2.2 / (tf[word] + length_norm) for word in idf
        )

    counts = count_terms(*hash_words(pa.array(texts)))
    index = Bm25Index(
        counts,
        CorpusStatistics(40, total_words, np.bincount(counts.terms % FREQUENCY_SLOTS)),
    )
    expected = sorted(
        (n for n in range(0, 40, 2) if compute_bm25(term_freqs[n])),
        key=lambda n: -compute_bm25(term_freqs[n]),
    )
    assert (
        index.neighbours(9, np.arange(40) % 2 == 0, query_terms=99).tolist()
        == expected
        != []
    )


def test_empty_input_yields_no_sequences_and_blank_documents_yield_eos_tokens(spark):
    assert build_default_packer().pack(documents(spark, [])).isEmpty()
    packed_df = build_default_packer().pack(documents(spark, [(1, None), (2, "")]))
    assert_rows_equal(packed_df.select("n_tokens", "input_ids"), [(2, bytes(8))])
