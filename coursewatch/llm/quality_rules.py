"""Rule-based quality filtering with a statistical bound on the false-rejection rate.

Each rule has a nominal limit. A stratum's ``tolerance`` scales all limits together, so one test
covers the rules' combined effect. The rules and the tolerance grid are fixed in advance, so every
labelled document is held-out data. For each stratum and tolerance, an exact binomial test checks
whether the false-rejection rate could exceed the allowed rate (Angelopoulos et al., "Learn then
Test", 2021). A Bonferroni correction is applied across strata. Within a stratum, p-values only rise
as the tolerance falls, so they form a fixed-sequence test that needs no further correction.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from coursewatch.llm.documents import distinct_row_keys, row_key, without_rows
from coursewatch.llm.quality_signals import compute_quality_signals
from coursewatch.operators.joins import attach, fits_broadcast
from coursewatch.storage.scratch import materialize, materialize_to_parquet

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rule name -> (numerator column, denominator column, nominal upper limit of the ratio).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "capitals": ("n_capitals", "word_chars", 0.25),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.4),
    "repeated_words": ("n_repeat_words", "n_words", 0.4),
    "long_words": ("word_chars", "n_words", 10.0),
    "short_words": ("n_words", "word_chars", 1 / 3),
}
TOLERANCES = [2 ** (step / 4) for step in range(-4, 21)]


@dataclass(frozen=True)
class RiskControlConfig:
    """Settings that bound the share of good texts rejected in each stratum.

    With the given ``confidence``, no stratum's false-rejection rate exceeds ``max_false_rejection``.
    The guarantee applies to distinct texts that pass the base rule, and assumes that the labelled
    texts are a random sample of them. Strata with too few good labels to certify a tolerance are
    pooled and share one guarantee. If no tolerance can be certified, as in a stratum without
    labels, only the base rule applies.

    Attributes:
        stratum: The column to stratify by. Null is treated as a separate stratum.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "need 0 < max_false_rejection < 1 and 0.5 < confidence < 1"
            )


def evaluate_document_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Return the :func:`compute_quality_signals` counts and a keep/reject decision for every row.

    ``base_failed`` flags texts that are too short or mostly repetition, including null and empty
    ones. ``severity`` is the largest ratio of a metric to its nominal limit, and ``worst_rule``
    names the corresponding rule. A row is ``kept`` unless it fails the base rule or its severity
    is strictly above its stratum's ``tolerance``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values are ignored.
    Duplicate rows are each evaluated, but duplicate texts count as one labelled example. Rows with
    a null id are unlabelled. Empty input returns no rows.
    """
    metrics = _compute_quality_metrics(docs, config)
    tolerances = choose_tolerances(metrics, labels, config)
    return _join_tolerances(metrics, tolerances).withColumn(
        "kept", _passes_quality_rules()
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Return the documents that :func:`evaluate_document_quality` keeps, with all their columns.

    If the labelled ids are small enough to broadcast, no text is shuffled: tolerances are chosen
    from the labelled texts and applied map-side. Otherwise the documents are joined with their
    evaluation results, which is cheaper than computing the metrics twice. Both paths return the
    same result.
    """
    labelled_ids = labels.select("doc_id")
    if not fits_broadcast(labelled_ids):
        rejected = evaluate_document_quality(docs, labels, config).filter(~col("kept"))
        return without_rows(docs, distinct_row_keys(rejected))
    labelled_docs = docs.join(broadcast(labelled_ids), "doc_id", "left_semi")
    tolerances = choose_tolerances(
        _compute_quality_metrics(labelled_docs, config), labels, config
    )
    return apply_tolerances(docs, tolerances, config)


def apply_tolerances(
    docs: DataFrame,
    tolerances: DataFrame,
    config: RiskControlConfig = RiskControlConfig(),
) -> DataFrame:
    """Return the documents that pass the base rule and their stratum's tolerance, if it has one.

    ``tolerances`` is the output of :func:`choose_tolerances`, possibly from an earlier batch of the
    same corpus. Null and empty texts are dropped, duplicate rows are treated identically, and all
    columns are preserved.
    """
    rows = docs.select(struct("*").alias("document"), "text", _stratum_column(config))
    signals = compute_quality_signals(
        _join_tolerances(rows, tolerances), col("document"), col("tolerance")
    )
    # The explode blocks predicate pushdown, which would re-split the text for each use of a signal.
    evaluated = _add_rule_severity(signals).select(
        "document", explode(array(_passes_quality_rules())).alias("kept")
    )
    return evaluated.filter("kept").select("document.*")


def choose_tolerances(
    metrics: DataFrame, labels: DataFrame, config: RiskControlConfig
) -> DataFrame:
    """Return a certified ``tolerance`` and its test statistics for each ``stratum`` that has one.

    The guarantee holds for all certified tolerances simultaneously, so any of them is valid. This
    selects the one that misclassifies the fewest labelled texts, taking the median on ties.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    examples = (
        metrics.filter(~col("base_failed"))
        .join(valid_labels.distinct(), "doc_id")
        .select("stratum", "row_key.text_hash", "severity", "quality")
        .distinct()
    )
    is_good = col("quality") == 1
    is_rejected = col("severity") > col("tolerance")
    confusion_counts = materialize(
        examples.withColumn("tolerance", explode(lit(TOLERANCES)))
        .groupBy("stratum", "tolerance")
        .agg(
            count_if(is_good).alias("good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )

    alpha = 1 - config.confidence
    strata = confusion_counts.filter(col("tolerance") == TOLERANCES[0])
    min_good_labels = math.log(
        alpha / max(strata.count(), 1), 1 - config.max_false_rejection
    )
    pool_key = (
        when(col("good") >= min_good_labels, array("stratum"))
        .otherwise(array())
        .alias("pool")
    )
    corrected_alpha = alpha / max(strata.select(pool_key).distinct().count(), 1)

    p_value = binomial_p_value(
        col("good_rejected"), col("good"), config.max_false_rejection
    )
    errors = col("good_rejected") + col("bad_kept")
    pool_window = Window.partitionBy("pool")
    best_tolerances = (
        confusion_counts.groupBy(pool_key, "tolerance")
        .agg(
            *(F.sum(name).alias(name) for name in ("good", "good_rejected", "bad_kept"))
        )
        .withColumn("p_value", p_value)
        .filter(col("p_value") <= corrected_alpha)
        .withColumn("is_best", errors == F.min(errors).over(pool_window))
        .filter("is_best")
        .withColumn("place", row_number().over(pool_window.orderBy("tolerance")))
        .withColumn("middle", floor(count("*").over(pool_window) / 2) + 1)
        .filter(col("place") == col("middle"))
    )
    result_columns = ["tolerance", "good", "good_rejected", "bad_kept", "p_value"]
    return (
        strata.select("stratum", pool_key)
        .join(best_tolerances, "pool")
        .select("stratum", (size("pool") == 0).alias("is_pooled"), *result_columns)
    )


def binomial_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact binomial probability of at most ``failures`` at the given failure ``rate``.

    Terms are summed in log space to avoid underflow for any number of trials.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc.term + log((trials - k + 1) / k) + math.log(rate / (1 - rate))
        log_total = greatest(log_term, acc.total) + log1p(
            exp(-F.abs(log_term - acc.total))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = trials * math.log1p(-rate)
    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    log_total = aggregate(sequence(lit(1), failures), initial, add_term).total
    return exp(when(failures == 0, log_p_zero).otherwise(log_total))


def _stratum_column(config: RiskControlConfig) -> Column:
    return col(config.stratum).cast("string").alias("stratum")


def _compute_quality_metrics(docs: DataFrame, config: RiskControlConfig) -> DataFrame:
    """Return each row's id, stratum, signals and severity, materialised without the text."""
    signals = materialize_to_parquet(
        compute_quality_signals(docs, row_key(), _stratum_column(config))
    )
    return _add_rule_severity(signals.select("row_key.doc_id", "*"))


def _add_rule_severity(signals: DataFrame) -> DataFrame:
    worst = greatest(*(_rule_severity(name) for name in RULES))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.select(
        "*",
        ((col("n_words") < MIN_WORDS) | is_repetitive).alias("base_failed"),
        worst.severity.alias("severity"),
        worst.rule.alias("worst_rule"),
    )


def _join_tolerances(df: DataFrame, tolerances: DataFrame) -> DataFrame:
    """Left join the tolerances on ``stratum``, using a struct join key so that nulls match."""
    join_key = struct("stratum").alias("key")
    lookup = materialize_to_parquet(tolerances.select(join_key, "tolerance"))
    return attach(df.select("*", join_key), lookup, ["key"], "left").drop("key")


def _passes_quality_rules() -> Column:
    exceeds_tolerance = coalesce(col("severity") > col("tolerance"), lit(False))
    return ~col("base_failed") & ~exceeds_tolerance


def _rule_severity(rule: str) -> Column:
    numerator, denominator, limit = RULES[rule]
    severity = coalesce(try_divide(numerator, denominator), lit(0.0)) / limit
    return struct(severity.alias("severity"), lit(rule).alias("rule"))
