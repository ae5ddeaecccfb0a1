"""Linear regression model that predicts each employee's next salary."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from rollbook.functions.dates import DAYS_PER_YEAR, days_between
from rollbook.models.metrics import report_metrics
from rollbook.models.raises import (
    MAX_LOG_RAISE,
    career_window,
    is_plausible_raise,
    raise_history,
)
from rollbook.plans.workforce import REPORT_DATE
from rollbook.sources import files
from rollbook.sources.inputs import read_table
from rollbook.sources.origins import reserve_output
from rollbook.sources.tables import publish
from rollbook.sources.workspace import materialize

# Years of history at which an employee's own raise rate and the overall rate have equal weight.
PRIOR_YEARS = 0.5
# Minimal regularisation to keep the normal equations solvable on small training sets.
RIDGE_PENALTY = 1e-6


def next_salary_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Predict the first salary after ``as_of`` for each employee who has one, given its date.

    Fits a linear model to log raises up to ``as_of``, so no later salary leaks into training.
    Reports the median relative error of both the model and a no-raise baseline.
    """
    subdir = f"next_salary_model/as_of={as_of}"
    output_root = reserve_output(
        spark, data_dir, output_dir, "next_salary_model", ["salaries"], [subdir]
    )
    output_dir = files.join(output_root, subdir)
    history = materialize(
        _steps_with_next(read_table(spark, data_dir, "salaries"), as_of)
    )
    history = history.withColumns(
        {
            "features": _features(),
            "label": log(col("actual_salary") / _trusted_salary()),
        }
    )
    train_df = history.filter(
        (col("next_date") <= as_of) & is_plausible_raise(col("label"))
    )
    test_df = history.filter(col("next_date") > as_of)
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", lit(0.0))
    else:
        model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(train_df)
        test_df = model.transform(test_df)

    log_raise = greatest(least("prediction", lit(MAX_LOG_RAISE)), lit(-MAX_LOG_RAISE))
    predictions = test_df.select(
        "emp_no",
        col("salary").alias("last_salary"),
        "next_date",
        "actual_salary",
        (_trusted_salary() * exp(log_raise)).alias("predicted_salary"),
    )
    predictions = publish(predictions, files.join(output_dir, "predictions"))
    metrics = predictions.agg(
        count("*").alias("people"),
        _median_relative_error("predicted_salary").alias("model_error"),
        _median_relative_error("last_salary").alias("baseline_error"),
    )
    report_metrics(metrics, output_dir)
    return predictions


def _steps_with_next(salaries: DataFrame, as_of: date) -> DataFrame:
    lead_cols = {
        "next_date": lead("from_date").over(career_window()),
        "actual_salary": lead("salary").over(career_window()),
    }
    history = raise_history(salaries).withColumns(lead_cols)
    return history.filter((col("from_date") <= as_of) & col("next_date").isNotNull())


def _trusted_salary() -> Column:
    """Return the current salary, or the previous one if the increase is implausibly large."""
    outlier_log_raise = when(
        col("log_raise") >= MAX_LOG_RAISE, col("log_raise")
    ).otherwise(0.0)
    return col("salary") / exp(outlier_log_raise)


def _features() -> Column:
    """Build features from time to the next raise, the smoothed raise rate and the last residual."""
    years_to_raise = days_between("from_date", "next_date") / DAYS_PER_YEAR
    smoothed_years = col("years_observed") + PRIOR_YEARS
    expected_raise = try_divide("gained", "years_observed") * col("years")
    residual = when(
        is_plausible_raise(col("log_raise")), col("log_raise") - expected_raise
    )
    return array_to_vector(
        array(
            years_to_raise,
            years_to_raise * col("gained") / smoothed_years,
            years_to_raise * PRIOR_YEARS / smoothed_years,
            coalesce(residual, lit(0.0)),
        )
    )


def _median_relative_error(prediction_col: str) -> Column:
    actual = col("actual_salary")
    return percentile_approx(F.abs(col(prediction_col) - actual) / actual, 0.5)
