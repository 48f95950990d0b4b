"""A per-shard BM25 inverted index, weighted by corpus-wide statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursewatch.llm.text import (
    IS_ALPHANUMERIC_BYTE,
    TermMatrix,
    Words,
    offsets_to_segment_ids,
    expand_ranges,
    find_runs,
    stable_argsort,
    top_bits,
)

# Terms are hashed words. Document frequencies use a fixed-size table, so terms may collide.
TERM_BITS = 31
FREQUENCY_SLOTS = 1 << 20


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring ASCII case and punctuation, and per-text offsets."""
    words = Words.of(pc.ascii_lower(texts), IS_ALPHANUMERIC_BYTE)
    return words.hashes(), words.offsets


def count_terms(hashes: np.ndarray, offsets: np.ndarray) -> TermMatrix:
    return TermMatrix.count(
        offsets_to_segment_ids(offsets), top_bits(hashes, TERM_BITS), len(offsets) - 1
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics and the standard ``k1`` and ``b`` parameters."""

    documents: int
    words: int
    document_frequencies: np.ndarray
    k1: float = 1.2
    b: float = 0.75

    def weigh(self, term_counts: TermMatrix) -> np.ndarray:
        """Compute the BM25 weight of each (document, term) pair."""
        rows = offsets_to_segment_ids(term_counts.offsets)
        relative_lengths = (
            np.bincount(rows, term_counts.values) * self.documents / max(self.words, 1)
        )
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        doc_freqs = np.minimum(
            self.document_frequencies[term_counts.terms % FREQUENCY_SLOTS],
            self.documents,
        )
        idf = np.log((self.documents + 1) / (doc_freqs + 0.5))
        return (
            idf
            * term_counts.values
            * (self.k1 + 1)
            / (term_counts.values + length_norm[rows])
        )


class Bm25Index:
    """Inverted index for retrieving similar documents within a shard."""

    def __init__(self, term_counts: TermMatrix, statistics: CorpusStatistics) -> None:
        self._offsets = term_counts.offsets
        weights = statistics.weigh(term_counts)
        term_order = stable_argsort(term_counts.terms)
        self._posted_documents = offsets_to_segment_ids(term_counts.offsets)[term_order]
        self._posted_weights = weights[term_order]

        starts, lengths = find_runs(term_counts.terms[term_order])
        self._lists = np.empty((len(term_order), 2), np.int32)
        self._lists[term_order] = np.repeat(
            np.column_stack([starts, lengths]), lengths, axis=0
        )
        self._salience = np.where(self._lists[:, 1] > 1, weights, 0)

    def neighbours(
        self, seed_doc: int, eligible_mask: np.ndarray, query_terms: int
    ) -> np.ndarray:
        """Return matching eligible documents by descending score, breaking ties by shard order.

        The query is the seed document's highest-weighted terms that also occur in other documents.
        """
        seed_slice = slice(self._offsets[seed_doc], self._offsets[seed_doc + 1])
        query = self._lists[seed_slice][
            np.argsort(-self._salience[seed_slice], kind="stable")[:query_terms]
        ]
        postings = expand_ranges(query[:, 0], query[:, 1])
        postings = postings[eligible_mask[self._posted_documents[postings]]]
        scores = np.bincount(
            self._posted_documents[postings], self._posted_weights[postings]
        )
        matches = np.flatnonzero(scores > 0)
        return matches[np.argsort(-scores[matches], kind="stable")]
