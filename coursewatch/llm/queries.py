"""Named queries that each run one operator on a data directory with its production settings.

Each ``*_SQL`` constant is a DuckDB reference implementation of the query above it and is not
designed to scale. The tests check that both return the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from coursewatch.llm import pii
from coursewatch.llm.dataset import read_table
from coursewatch.llm.decontamination import ContainmentSearch
from coursewatch.llm.jaccard_join import JaccardJoin
from coursewatch.llm.language_id import NearestCentroid
from coursewatch.llm.packing import RetrievalPacker, explode_pieces
from coursewatch.llm.quality_classifier import KnnQualityLearner
from coursewatch.llm.quality_rules import evaluate_document_quality
from coursewatch.llm.secret_scan import SecretLearner
from coursewatch.llm.spans import build_span_report
from coursewatch.llm.starter_findings import generate_synthetic_findings
from coursewatch.llm.token_files import TokenFiles
from coursewatch.llm.tokenizer import resolve_tokenizer_path
from coursewatch.storage.folders import Folder


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    model = KnnQualityLearner().fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to Arrow files, then read them back and checksum each document."""
    files = TokenFiles(Folder.for_run(spark, output_dir)).write(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return files.documents().select("doc_id", "start", "n_tokens", checksum)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    pii_spans = pii.find_pii(read_table(spark, data_dir, "documents"))
    return build_span_report(pii_spans, pii.get_base_pii_kinds())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using thresholds certified for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    decision_columns = ["base_failed", "kept", "worst_rule", "severity", "tolerance"]
    return evaluate_document_quality(docs, labels).select(
        "doc_id", *signal_columns, *decision_columns
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = NearestCentroid().fit(docs.filter(~held_out)).identify(docs)
    lang_pred = col("nearest").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), lang_pred, "score", "rejected"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of exact and near duplicates."""
    components = JaccardJoin.of(read_table(spark, data_dir, "documents")).components()
    return components.select("doc_id", "n_shingles", "component_id")


_SHINGLE_SQL = """unnest(list_transform(
    range(greatest(len(words) - 4, least(len(words), 1))),
    lambda i: array_to_string(words[i + 1 : i + 5], ' ')))"""

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, {_SHINGLE_SQL} AS shingle FROM split
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS overlap
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * overlap >= 80 * (x.size + y.size - overlap)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, returning one row per document and item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ContainmentSearch().leaks(docs, benchmark).drop("row_key")


_PLAIN_WORDS_SQL = (
    r"regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9[:^ascii:]]+') AS words"
)

BENCHMARK_LEAKS_SQL = f"""
WITH held AS (
    SELECT DISTINCT doc_id, {_SHINGLE_SQL} AS shingle
    FROM (SELECT doc_id, {_PLAIN_WORDS_SQL} FROM documents)
), wanted AS (
    SELECT DISTINCT item_id, {_SHINGLE_SQL} AS shingle
    FROM (SELECT item_id, {_PLAIN_WORDS_SQL} FROM benchmark)
), sizes AS (
    SELECT item_id, count(*) AS item_shingles FROM wanted GROUP BY ALL
)
SELECT doc_id, item_id, count(*) AS n_shared, item_shingles, count(*) / item_shingles AS containment
FROM held JOIN wanted USING (shingle) JOIN sizes USING (item_id)
GROUP BY doc_id, item_id, item_shingles HAVING 100 * count(*) >= 80 * item_shingles
"""


def build_default_packer(tokenizer_dir: str | None = None) -> RetrievalPacker:
    return RetrievalPacker(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the location of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return explode_pieces(build_default_packer(tokenizer_dir).pack(docs)).drop("ids")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether a row is in ``fold``. Rows with a null id are in no fold.

    Folds are assigned by the CRC-32 of the id as a string, so any tool can reproduce them.
    """
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
