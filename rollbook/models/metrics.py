"""Model evaluation and metrics reporting."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, try_divide

from rollbook.sources import files
from rollbook.sources.tables import publish

# Number of score bins. Probabilities less than 1 / SCORE_STEPS apart may be treated as ties.
SCORE_STEPS = 100_000

log = logging.getLogger(__name__)


def report_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Write a model's single row of metrics to the ``metrics`` table and log it."""
    path = files.join(output_dir, "metrics")
    log.info("%s: %s", path, publish(metrics, path).first().asDict())


def compute_roc_auc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the ``positives`` and ``negatives`` counts and the ROC AUC.

    ``auc`` is the probability that a positive outscores a negative, with ties counting half. It is
    null if either class is absent. Scores are binned first to bound the window at SCORE_STEPS rows.
    """
    bins = predictions.groupBy(
        floor(col(probability_col) * SCORE_STEPS).alias("step")
    ).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - col("negatives") / 2
    )
    positives, negatives = (
        coalesce(F.sum(c), lit(0)) for c in ("positives", "negatives")
    )
    u_statistic = F.sum(col("positives") * col("beaten"))
    return bins.withColumn("beaten", negatives_below).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )
