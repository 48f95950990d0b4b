"""Plans for evaluating historical model scores against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from coursewatch.evaluation import classification, decisions, roc, significance
from coursewatch.evaluation.scores import filter_valid_scores
from coursewatch.plans.definitions import build_auc_sql
from coursewatch.sources import dataset

_SCORED_CTE = """
    WITH scored AS (
        SELECT *, (score > 0.5)::INT AS prediction FROM past_scores
        WHERE model IS NOT NULL AND label IN (0, 1) AND score BETWEEN 0 AND 1)"""


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(dataset.past_scores(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each model."""
    return classification.accuracy(_read_valid_scores(spark, data_dir))


ACCURACY_SQL = f"""{_SCORED_CTE}
    SELECT model, count(*) AS scored_rows,
        count(*) FILTER (prediction = label) / count(*) AS accuracy
    FROM scored GROUP BY model"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class for each model."""
    return classification.confusion_matrix(_read_valid_scores(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""{_SCORED_CTE}
    SELECT model, label, prediction, count(score) AS row_count
    FROM (
        SELECT model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
        FROM (SELECT DISTINCT model FROM scored))
    LEFT JOIN scored USING (model, label, prediction) GROUP BY ALL"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1 for each model."""
    return classification.classification_report(_read_valid_scores(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""{_SCORED_CTE},
    classes AS (
        SELECT model, class, count(*) FILTER (label = class) AS support,
            count(*) FILTER (label = class AND prediction = class) AS hits,
            coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
            coalesce(hits / nullif(support, 0), 0) AS r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT *, unnest([0, 1]) AS class FROM scored) GROUP BY model, class),
    entries(model, entry, precision, recall, f1, support) AS (
        SELECT model, 'class_' || class, p, r, f, support FROM classes
        UNION ALL
        SELECT model, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT
        FROM classes GROUP BY model
        UNION ALL
        SELECT model, 'weighted', wavg(p, support), wavg(r, support), wavg(f, support),
            sum(support)::BIGINT
        FROM classes GROUP BY model)
    SELECT entries.*, accuracy FROM entries JOIN ({ACCURACY_SQL}) USING (model)"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return roc.roc_curve(_read_valid_scores(spark, data_dir))


ROC_CURVE_SQL = f"""{_SCORED_CTE},
    steps AS (SELECT model, score, sum(1 - label) AS fp, sum(label) AS tp FROM scored GROUP BY ALL),
    points(model, threshold, false_positives, true_positives) AS (
        SELECT model, score, (sum(fp) OVER w)::BIGINT, (sum(tp) OVER w)::BIGINT FROM steps
        WINDOW w AS (PARTITION BY model ORDER BY score DESC)
        QUALIFY row_number() OVER w = 1 OR lead([fp, tp]) OVER w IS DISTINCT FROM [fp, tp]
        UNION ALL
        SELECT DISTINCT model, NULL, 0, 0 FROM scored)
    SELECT model, row_number() OVER (m ORDER BY threshold DESC NULLS FIRST) - 1 AS point,
        threshold, false_positives, true_positives,
        false_positives / nullif(max(false_positives) OVER m, 0) AS fpr,
        true_positives / nullif(max(true_positives) OVER m, 0) AS tpr
    FROM points WINDOW m AS (PARTITION BY model)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC, both as a ranking probability and as a curve area."""
    return roc.roc_auc(_read_valid_scores(spark, data_dir))


ROC_AUC_SQL = f"{_SCORED_CTE} SELECT *, roc_auc AS curve_area FROM ({build_auc_sql('scored', 'model')})"


def curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate each model's ROC curve to show that dropping redundant points preserves AUC."""
    return roc.curve_area(roc_curve(spark, data_dir))


CURVE_AREA_SQL = f"SELECT model, curve_area FROM ({ROC_AUC_SQL})"


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.002 without sorting the scores."""
    return roc.approx_roc_auc(_read_valid_scores(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a leaderboard of models ranked by accuracy."""
    return decisions.build_model_leaderboard(_read_valid_scores(spark, data_dir))


MODEL_LEADERBOARD_SQL = f"""
    SELECT model, scored_rows, accuracy, roc_auc,
        (rank() OVER (ORDER BY accuracy DESC))::INT AS place
    FROM ({ACCURACY_SQL}) JOIN ({ROC_AUC_SQL}) USING (model)"""


def best_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cutoff that maximises each model's accuracy and compare it with the default 0.5."""
    return decisions.find_best_cutoff(_read_valid_scores(spark, data_dir))


BEST_CUTOFF_SQL = f"""{_SCORED_CTE},
    cutoffs AS (SELECT model, score AS cutoff FROM scored UNION SELECT model, 0.5 FROM scored)
    SELECT model, cutoff, count(*) FILTER ((score > cutoff)::INT = label) / count(*) AS accuracy,
        count(*) FILTER (score > cutoff) AS predicted_completers,
        count(*) FILTER (prediction = label) / count(*) AS default_accuracy
    FROM cutoffs JOIN scored USING (model) GROUP BY model, cutoff
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY accuracy DESC, cutoff) = 1"""


def targeting_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative dropout capture rate and lift by risk decile."""
    return decisions.compute_targeting_lift(_read_valid_scores(spark, data_dir))


TARGETING_LIFT_SQL = f"""{_SCORED_CTE},
    ranked AS (
        SELECT *, row_number() OVER (m ORDER BY score, user_id, label) AS place,
            count(*) OVER m AS n, nullif(sum(1 - label) OVER m, 0) AS all_failures
        FROM scored WINDOW m AS (PARTITION BY model))
    SELECT model, tenths::INT AS tenths, count(*) AS targeted, sum(1 - label)::BIGINT AS failures,
        failures / targeted AS hit_rate, failures / all_failures AS captured,
        hit_rate / (all_failures / n) AS lift
    FROM (SELECT *, unnest(range(1, 11)) AS tenths FROM ranked)
    WHERE place <= ceil(n * tenths / 10) GROUP BY model, tenths, n, all_failures"""


def model_lead_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model pairs on shared users, with the standard error of the AUC difference."""
    return significance.compute_pairwise_significance(
        _read_valid_scores(spark, data_dir)
    )


def _placement_value_sql(score_col: str) -> str:
    def midrank_sql(partition_keys: str) -> str:
        tie_count = f"count(*) OVER (PARTITION BY {partition_keys}, {score_col})"
        return f"(rank() OVER (PARTITION BY {partition_keys} ORDER BY {score_col}) + {tie_count} / 2)"

    pair_keys = "model_a, model_b"
    class_keys = "model_a, model_b, label"
    other_class_count = f"count(*) OVER (PARTITION BY {pair_keys}) - count(*) OVER (PARTITION BY {class_keys})"
    return f"abs(1 - label - ({midrank_sql(pair_keys)} - {midrank_sql(class_keys)}) / nullif({other_class_count}, 0))"


MODEL_LEAD_SIGNIFICANCE_SQL = f"""{_SCORED_CTE},
    kept AS (
        FROM scored
        QUALIFY row_number() OVER (
            PARTITION BY model, user_id ORDER BY score DESC, label DESC) = 1),
    shared AS (
        SELECT a.model AS model_a, b.model AS model_b, label,
            a.score AS score_a, b.score AS score_b,
            a.prediction = label AS a_right, b.prediction = label AS b_right
        FROM kept a JOIN kept b USING (user_id, label) WHERE a.model < b.model)
    SELECT model_a, model_b, count(*) AS users,
        count(*) FILTER (a_right AND NOT b_right) AS only_a_right,
        count(*) FILTER (b_right AND NOT a_right) AS only_b_right,
        avg(a) AS auc_a, avg(b) AS auc_b,
        sqrt(var_samp(a - b) FILTER (label = 1) / sum(label)
            + var_samp(a - b) FILTER (label = 0) / sum(1 - label)) AS auc_diff_error
    FROM (SELECT *, {_placement_value_sql("score_a")} AS a, {_placement_value_sql("score_b")} AS b FROM shared)
    GROUP BY model_a, model_b"""
