"""Language identification with a nearest-centroid classifier over character n-grams.

Each text is represented as an L2-normalised TF-IDF vector of hashed character unigrams, bigrams
and trigrams from its lowercased words. Spherical k-means fits several centroids per language to
cover different scripts, registers and text lengths. Texts too far from their nearest centroid are
rejected.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    lit,
    row_number,
    when,
    xxhash64,
)

from coursewatch.llm.documents import text, texts
from coursewatch.llm.tasks import (
    Columns,
    chunk_batches,
    inverse_document_frequencies,
    map_chunks,
    map_groups,
)
from coursewatch.llm.text import TermMatrix, lengths_to_offsets

UNDETERMINED_LANGUAGE = "und"

_TERM_BITS = 14
_N_TERMS = 1 << _TERM_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class NearestCentroid:
    """Estimator for the nearest-centroid language classifier.

    Attributes:
        centroids: Maximum number of centroids per language.
        max_examples: Maximum number of distinct texts clustered per language, sampled by hash.
            Bounds the memory used by the task that fits a language.
        max_languages: Limits the size of the broadcast model. Exceeding it raises an error.
        radius_quantile: Fraction of a language's examples that its base rejection radius covers.
        slack: Extends the radius by this fraction of the remaining distance to zero similarity.
    """

    centroids: int = 4
    max_examples: int = 1000
    max_languages: int = 500
    radius_quantile: float = 0.99
    slack: float = 0.2
    seed: int = 42

    def fit(self, docs_df: DataFrame) -> "LanguageModel":
        """Fit on documents with a ``lang`` and at least one letter. The IDF uses all of them."""
        labelled_df = docs_df.select("lang", text()).filter(
            col("lang").isNotNull() & _has_letter()
        )
        text_counts = labelled_df.groupBy("lang").agg(
            count_distinct(xxhash64("text")).alias("texts")
        )
        text_counts = text_counts.limit(self.max_languages + 1).toArrow()
        if text_counts.num_rows > self.max_languages:
            raise ValueError(f"there are more than {self.max_languages} languages")
        idf = inverse_document_frequencies(labelled_df, count_grams, _N_TERMS)

        # Downsample each language to about twice max_examples to keep the window partitions small.
        sample_key = xxhash64("text", lit(self.seed)) / 2.0**64 + 0.5
        examples_df = (
            labelled_df.join(
                broadcast(docs_df.sparkSession.createDataFrame(text_counts)), "lang"
            )
            .filter(sample_key * col("texts") <= 2 * self.max_examples + 20)
            .distinct()
            .withColumn(
                "place",
                row_number().over(Window.partitionBy("lang").orderBy(sample_key)),
            )
            .filter(col("place") <= self.max_examples)
        )
        schema = "lang string, centroid binary, radius double"
        centroids_df = map_groups(
            examples_df, ["lang"], lambda group: self._cluster(group, idf), schema
        )
        rows = sorted(centroids_df.collect())
        centroids = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
        return LanguageModel(
            idf,
            np.ascontiguousarray(centroids.reshape(-1, _N_TERMS).T),
            [row.lang for row in rows],
            np.array([row.radius for row in rows]),
        )

    def _cluster(self, examples: pa.Table, idf: np.ndarray) -> Columns:
        batches = examples.sort_by("place").to_batches()
        matrix = TermMatrix.stack(
            count_grams(c["text"]).tf_idf(idf) for c in chunk_batches(batches)
        )
        vectors = matrix.dense(_N_TERMS)
        cluster_sums, assignments = spherical_k_means(vectors, self.centroids)
        norms = np.linalg.norm(cluster_sums, axis=1)

        # Leave-one-out: exclude each example from its own centroid so it scores like unseen text.
        is_member = assignments[:, None] == np.arange(len(cluster_sums))
        dot_products = vectors @ cluster_sums.T
        leave_one_out_norms = np.sqrt(
            np.maximum(norms**2 - is_member * (2 * dot_products - 1), 1)
        )
        similarities = ((dot_products - is_member) / leave_one_out_norms).max(axis=1)
        radius = 1 - (1 - self.slack) * float(
            np.quantile(similarities, 1 - self.radius_quantile)
        )
        centroids = [centroid.tobytes() for centroid in cluster_sums / norms[:, None]]
        return (
            [examples["lang"][0].as_py()] * len(cluster_sums),
            centroids,
            [radius] * len(cluster_sums),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model with one centroid per matrix column, plus its language and rejection radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``nearest``, ``score``, ``rejected`` and ``language`` for every row.

        ``nearest`` is the language of the nearest centroid, with ties broken by name, and
        ``score`` is the cosine similarity to that centroid. ``rejected`` is true if the distance
        exceeds the language's radius, in which case ``language`` is ``und``. Null texts and texts
        without letters get ``und`` in both language columns and a score of 0, as do all texts if
        the model is empty. Predictions depend only on the full text, so duplicate rows get the
        same result. No shuffle is required.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)
        predictions_df = map_chunks(
            texts(docs_df).withColumn("has_letter", _has_letter()),
            lambda chunk: broadcast_model.value._identify_chunk(chunk),
            "doc_id long, nearest string, score double, rejected boolean",
        )
        language = when(col("rejected"), UNDETERMINED_LANGUAGE).otherwise(
            col("nearest")
        )
        return predictions_df.withColumn("language", language)

    def _identify_chunk(self, chunk: pa.RecordBatch) -> Columns:
        nearest_languages = np.full(chunk.num_rows, UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(chunk.num_rows)
        is_rejected = np.ones(chunk.num_rows, bool)
        valid_indices = np.flatnonzero(
            chunk["has_letter"].to_numpy(zero_copy_only=False)
        )
        if self.languages and len(valid_indices):
            similarities = (
                count_grams(chunk["text"].take(valid_indices)).tf_idf(self.idf)
                @ self.centroids
            )
            centroid_indices = similarities.argmax(axis=1)
            nearest_languages[valid_indices] = np.array(self.languages, object)[
                centroid_indices
            ]
            scores[valid_indices] = similarities.max(axis=1).clip(0, 1)
            is_rejected[valid_indices] = (
                1 - scores[valid_indices] > self.radii[centroid_indices]
            )
        return chunk["doc_id"], nearest_languages, scores, is_rejected


def count_grams(chunk: pa.Array) -> TermMatrix:
    """Count each text's hashed character n-grams, collapsing word separators to a single space."""
    terms, counts = [], []
    for doc_text in chunk.to_pylist():
        code_points = _build_case_folding_table().take(
            np.frombuffer(f" {doc_text} ".encode("utf-32-le"), np.uint32)
        )
        is_letter = code_points != _SPACE
        code_points = code_points[np.append(True, is_letter[1:] | is_letter[:-1])]
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        ngram_hashes = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
            ) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes)
        term_counts = np.bincount(np.concatenate(ngram_hashes) >> (32 - _TERM_BITS))
        terms.append(np.flatnonzero(term_counts > 0))
        counts.append(term_counts[terms[-1]])
    offsets = lengths_to_offsets([len(doc_terms) for doc_terms in terms])
    return TermMatrix(offsets, np.concatenate(terms), np.concatenate(counts))


def spherical_k_means(
    vectors: np.ndarray, k: int, num_iterations: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector sum of each non-empty cluster and each vector's cluster assignment.

    The first ``k`` vectors are used as the initial centroids.
    """
    cluster_sums = vectors[:k]
    for _ in range(num_iterations):
        nearest_clusters = (
            vectors @ cluster_sums.T / np.linalg.norm(cluster_sums, axis=1)
        ).argmax(axis=1)
        cluster_ids, assignments = np.unique(nearest_clusters, return_inverse=True)
        cluster_sums = (nearest_clusters == cluster_ids[:, None]).astype(
            vectors.dtype
        ) @ vectors
    return cluster_sums, assignments


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


@cache
def _build_case_folding_table() -> np.ndarray:
    """Map letters and combining marks to lowercase, and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in map(chr, range(len(table))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
