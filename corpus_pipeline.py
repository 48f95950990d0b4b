"""Resumable five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every
stage except the last preserves the input schema. Empty input produces empty output at every
stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coursewatch.llm.dataset import read_table
from coursewatch.llm.decontamination import ContainmentSearch
from coursewatch.llm.jaccard_join import drop_near_duplicates
from coursewatch.llm.packing import explode_pieces
from coursewatch.llm.quality_rules import drop_low_quality
from coursewatch.llm.queries import build_default_packer
from coursewatch.llm.secret_scan import SecretLearner
from coursewatch.llm.starter_findings import generate_synthetic_findings
from coursewatch.session import get_spark_session
from coursewatch.storage.folders import Folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Blank texts are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    return ContainmentSearch().decontaminate(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows and leaving other text unchanged."""
    return SecretLearner().fit(generate_synthetic_findings(docs)).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per segment, with its token ``ids``.

    A null or empty text yields only the end-of-document token.
    """
    return explode_pieces(build_default_packer().pack(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet under its name in ``output_dir``, which defaults to a new
    directory in ``spark.checkpoint.dir``. Rerunning with the same directory resumes from the first
    stage that has no output.
    """
    output = Folder.for_run(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the corpus's Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="the run's folder; reuse it to resume"
    )
    options = parser.parse_args()
    run(get_spark_session(), options.data, output_dir=options.output)


if __name__ == "__main__":
    main()
