"""Document quality scoring with a k-nearest-neighbours classifier in a latent semantic space.

Each text becomes a TF-IDF vector over three families of hashed terms, each normalised to the same
length: words, word shapes and word repeat distances. The last two generalise to languages and
topics that have no labels. The latent space comes from a truncated SVD of the labelled vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from coursewatch.llm.documents import texts
from coursewatch.llm.tasks import Columns, inverse_document_frequencies, map_chunks
from coursewatch.llm.text import (
    TermMatrix,
    Words,
    mix64,
    offsets_to_segment_ids,
    pack_binary,
    stable_argsort,
    top_bits,
    unpack_binary,
)

_WORD_BITS = 13
_SHAPE_BITS = 10
_DISTANCE_CLASSES = 8
_TERM_FAMILIES = np.repeat(
    [0, 1, 2], [1 << _WORD_BITS, 1 << _SHAPE_BITS, _DISTANCE_CLASSES]
)
_N_TERMS = len(_TERM_FAMILIES)

# Word shapes map each byte to its character class. Punctuation maps to itself.
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint64)
for _first, _last in ("az", "AZ", "09", "\x80\xff"):
    _BYTE_TO_SHAPE[ord(_first) : ord(_last) + 1] = ord(_first)

# Embeddings are scaled to this norm and rounded to integers. Their dot products are then exact in
# float32 regardless of summation order, so identical texts get identical scores on any machine.
_QUANTISATION_SCALE = 2048
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class KnnQualityLearner:
    """Hyperparameters and training for the k-NN quality classifier.

    Attributes:
        neighbours: Number of nearest neighbours, k. Examples tied with the k-th also vote.
        dimensions: Dimensionality of the latent space.
        max_examples: Maximum number of labelled documents to train on, sampled by id hash. This
            limits the size of the model, which is fitted on the driver and broadcast.
    """

    neighbours: int = 9
    dimensions: int = 64
    max_examples: int = 8192
    seed: int = 42

    def fit(self, docs: DataFrame, labels: DataFrame) -> "QualityModel":
        """Fit a model to ``labels`` (``doc_id``, ``quality``), computing IDF over all documents.

        Labels other than 0 and 1, and labels with no matching document, are ignored. Multiple
        labels for a document are averaged. If several texts share an id, the smallest is used.
        """
        doc_texts = texts(docs)
        idf = inverse_document_frequencies(doc_texts, count_terms, _N_TERMS)
        sampled_labels = (
            labels.filter(col("quality").isin(0, 1))
            .join(doc_texts.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .orderBy(xxhash64("doc_id", lit(self.seed)))
            .limit(self.max_examples)
        )
        examples = doc_texts.join(broadcast(sampled_labels), "doc_id").groupBy(
            "doc_id", "label"
        )

        def vectorise(chunk: pa.RecordBatch) -> Columns:
            matrix = count_terms(chunk["text"]).tf_idf(idf, _TERM_FAMILIES)
            terms = pack_binary(matrix.terms.astype(np.uint16), matrix.offsets)
            return (
                chunk["doc_id"],
                chunk["label"],
                terms,
                pack_binary(matrix.values, matrix.offsets),
            )

        schema = "doc_id long, label double, terms binary, weights binary"
        vectors = map_chunks(
            examples.agg(F.min("text").alias("text")), vectorise, schema
        )
        sample = vectors.toArrow().sort_by("doc_id")
        terms, offsets = unpack_binary(sample["terms"].combine_chunks(), np.uint16)
        weights, _ = unpack_binary(sample["weights"].combine_chunks(), np.float32)
        matrix = TermMatrix(offsets, terms, weights)
        basis = compute_latent_basis(matrix, _N_TERMS, self.dimensions, self.seed)
        targets = sample["label"].to_numpy()
        return QualityModel(
            idf,
            basis,
            _normalise_and_quantise(matrix @ basis),
            targets,
            self.neighbours,
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model: the latent projection and the embedded training examples."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` for every row, without a shuffle.

        The score is the mean of the neighbours' labels, weighted by cosine similarity. A text with
        no similar example, such as a null or empty one, gets the mean of all labels, or 0.5 if
        there are none. The score depends only on the full text, so duplicate rows score the same.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            return chunk["doc_id"], broadcast_model.value.vote(
                broadcast_model.value.embed(chunk["text"])
            )

        scores = map_chunks(texts(docs), score_chunk, "doc_id long, score double")
        return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def embed(self, chunk: pa.Array) -> np.ndarray:
        return _normalise_and_quantise(
            count_terms(chunk).tf_idf(self.idf, _TERM_FAMILIES) @ self.basis
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Score each vector by brute-force k-NN search, one block of rows at a time."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = -min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            similarities = vectors[block] @ self.examples.T
            cutoffs = np.maximum(np.partition(similarities, kth, axis=1)[:, [kth]], 1)
            row_ids, neighbour_ids = np.divmod(
                np.flatnonzero(similarities >= cutoffs), len(self.labels)
            )
            weights = similarities[row_ids, neighbour_ids].astype(float)
            total_weight = np.bincount(row_ids, weights, len(similarities))
            positive_weight = np.bincount(
                row_ids, weights * self.labels[neighbour_ids], len(similarities)
            )
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores


def count_terms(chunk: pa.Array) -> TermMatrix:
    """Count the hashed terms in each text. Every word contributes one term to each family."""
    words = Words.of(chunk)
    hashes = words.hashes()
    row_ids = offsets_to_segment_ids(words.offsets)

    shapes = np.minimum((words.ends - words.starts) // 3, 5).astype(np.uint64)
    for position in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes * np.uint64(256) + _BYTE_TO_SHAPE.take(
            words.data.take(position)
        )

    # Bucket repeat distances on a log2 scale: 1, 2-3, and so on. Class 0 means no recent occurrence.
    distances = np.zeros(len(hashes), np.int64)
    order = stable_argsort(top_bits(hashes, 31))
    previous, current = order[:-1], order[1:]
    is_repeat = (hashes[previous] == hashes[current]) & (
        row_ids[previous] == row_ids[current]
    )
    is_repeat &= current - previous < 2 ** (_DISTANCE_CLASSES - 1)
    distances[current[is_repeat]] = np.frexp((current - previous)[is_repeat])[1]

    terms = [
        top_bits(hashes, _WORD_BITS),
        top_bits(mix64(shapes), _SHAPE_BITS) + (1 << _WORD_BITS),
        distances + (_N_TERMS - _DISTANCE_CLASSES),
    ]
    return TermMatrix.count(
        np.tile(row_ids, len(terms)), np.concatenate(terms), len(chunk)
    )


def compute_latent_basis(
    matrix: TermMatrix, n_terms: int, dimensions: int, seed: int
) -> np.ndarray:
    """Compute top right singular vectors by randomised subspace iteration (Halko et al., 2011)."""

    def multiply_by_gram(vectors: np.ndarray) -> np.ndarray:
        product = np.zeros_like(vectors)
        for start in range(0, len(matrix), _BLOCK_ROWS):
            block = matrix.dense(n_terms, start, _BLOCK_ROWS)
            product += block.T @ (block @ vectors)
        return product

    subspace = np.random.default_rng(seed).standard_normal(
        (n_terms, dimensions + 16), np.float32
    )
    for _ in range(2):
        subspace = np.linalg.qr(multiply_by_gram(subspace)).Q
    _, eigenvectors = np.linalg.eigh(subspace.T @ multiply_by_gram(subspace))
    return subspace @ eigenvectors[:, ::-1][:, :dimensions]


def _normalise_and_quantise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(vectors * (_QUANTISATION_SCALE / np.maximum(norms, 1e-12)))
