"""Employee attrition risk scoring."""

from calendar import monthrange
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    least,
    lit,
    log,
    log1p,
    max_by,
    try_divide,
    when,
)

from rollbook.functions.dates import DAYS_PER_YEAR, days_between, is_valid_on
from rollbook.models.metrics import compute_roc_auc, report_metrics
from rollbook.models.raises import raise_history
from rollbook.plans.workforce import REPORT_DATE
from rollbook.sources import files
from rollbook.sources.inputs import read_tables
from rollbook.sources.origins import reserve_output
from rollbook.sources.tables import publish
from rollbook.sources.workspace import materialize

HORIZON_YEARS = 3
RIDGE_PENALTY = 1e-3
TOLERANCE = 1e-4


def attrition_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
    years: int = HORIZON_YEARS,
) -> DataFrame:
    """Predict each current employee's probability of having no assignment in ``years`` years.

    Trains a logistic regression on the staff snapshot from ``years`` years before ``as_of``. Its
    outcomes are known by ``as_of``, so no future data leaks into training. The output column
    ``has_left`` is the actual outcome, used only to evaluate how well the scores rank leavers.
    """
    job = "attrition_risk_model"
    input_tables = ["dept_emp", "salaries", "employees"]
    partition_path = f"{job}/as_of={as_of}"
    base_dir = reserve_output(
        spark, data_dir, output_dir, job, input_tables, [partition_path], years=years
    )
    output_dir = files.join(base_dir, partition_path)
    tables = read_tables(spark, data_dir, *input_tables)
    label_dates = {_add_years(as_of, -years): as_of, as_of: _add_years(as_of, years)}
    snapshots = materialize(_build_staff_snapshots(label_dates, *tables)).withColumns(
        {"features": _features(), "label": col("has_left").cast("double")}
    )
    scored = _score(
        snapshots.filter(col("day") < as_of), snapshots.filter(col("day") == as_of)
    )
    scores = publish(
        scored.select("emp_no", "has_left", "risk"), files.join(output_dir, "scores")
    )
    report_metrics(compute_roc_auc(scores, "has_left", "risk"), output_dir)
    return scores


def _add_years(day: date, years: int) -> date:
    year = day.year + years
    return date(year, day.month, min(day.day, monthrange(year, day.month)[1]))


def _build_staff_snapshots(
    label_dates: dict[date, date],
    dept_emp: DataFrame,
    salaries: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Build point-in-time snapshots of active employees with their history and attrition label.

    ``label_dates`` maps each snapshot date to the date on which ``has_left`` is evaluated.
    """
    date_map = create_map(
        *[lit(day) for date_pair in label_dates.items() for day in date_pair]
    )

    def explode_by_snapshot(history: DataFrame) -> DataFrame:
        exploded = history.select("*", explode(date_map).alias("day", "later_day"))
        return exploded.filter(col("from_date") <= col("later_day"))

    has_started = col("from_date") <= col("day")
    active_staff = (
        explode_by_snapshot(dept_emp)
        .groupBy("emp_no", "day")
        .agg(
            count_if(is_valid_on("day")).alias("posts"),
            F.min(when(has_started, col("from_date"))).alias("first_start"),
            (count_if(is_valid_on("later_day")) == 0).alias("has_left"),
        )
        .filter(col("posts") > 0)
    )
    pay_columns = ("salary", "gained", "years_observed")
    latest_pay = (
        explode_by_snapshot(
            raise_history(salaries.filter(col("from_date") <= max(label_dates)))
        )
        .filter(has_started)
        .groupBy("emp_no", "day")
        .agg(*[max_by(name, "from_date").alias(name) for name in pay_columns])
    )
    hire_dates = employees.select("emp_no", "hire_date")
    return active_staff.join(latest_pay, ["emp_no", "day"], "left").join(
        hire_dates, "emp_no", "left"
    )


def _features() -> Column:
    """Build the feature vector: tenure, salary, salary growth rate and missing-value indicators."""
    log_tenure = log1p(
        days_between(least("hire_date", "first_start"), "day") / DAYS_PER_YEAR
    )
    nullable_features = [log("salary"), try_divide("gained", "years_observed")]
    return array_to_vector(
        array(
            log_tenure,
            *[coalesce(feature, lit(0.0)) for feature in nullable_features],
            *[feature.isNull().cast("double") for feature in nullable_features],
        )
    )


def _score(train_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Add ``risk``, falling back to the smoothed base rate if training data lacks either class."""
    n_employees, n_leavers = train_df.agg(count("*"), count_if("has_left")).first()
    if n_leavers in (0, n_employees):
        return current_df.withColumn("risk", lit((n_leavers + 1) / (n_employees + 2)))
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=TOLERANCE).fit(train_df)
    return model.transform(current_df).withColumn(
        "risk", vector_to_array("probability")[1]
    )
