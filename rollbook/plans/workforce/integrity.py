"""Data quality checks on the history tables. Review the results before relying on the reports."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from rollbook.operators.duplicates import count_per_key
from rollbook.operators.joins import snapshot_as_of
from rollbook.plans.workforce import REPORT_DATE
from rollbook.sources import files
from rollbook.sources.inputs import read_table, read_tables
from rollbook.sources.origins import reserve_output
from rollbook.sources.tables import publish_all

# Maps each rule to a SQL expression that counts its violations in a group of identical rows.
PERIOD_RULES = {
    "unknown_employee": "if(is_employee, 0, copies)",
    "missing_bound": "if(from_date IS NULL OR to_date IS NULL, copies, 0)",
    "reversed_period": "if(to_date < from_date, copies, 0)",
    "before_hire": "if(from_date < hire_date, copies, 0)",
    "surplus_copy": "copies - 1",
}
RULES = {
    "salaries": PERIOD_RULES | {"missing_salary": "if(salary IS NULL, copies, 0)"},
    "dept_emp": PERIOD_RULES,
    "dept_manager": PERIOD_RULES,
}


def _unpivot_violations(count_exprs: Mapping[str, str]) -> Column:
    stack_args = ", ".join(f"'{rule}', {expr}" for rule, expr in count_exprs.items())
    return F.expr(f"stack({len(count_exprs)}, {stack_args})").alias(
        "rule", "violations"
    )


def find_history_violations(
    history: DataFrame, employees: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Return each distinct invalid row once per failed ``rule``, with its ``violations`` count."""
    employee_lookup = employees.select(
        "emp_no", "hire_date", lit(True).alias("is_employee")
    )
    return (
        count_per_key(history, history.columns)
        .join(employee_lookup, "emp_no", "left")
        .select(*history.columns, _unpivot_violations(rules))
        .filter(col("violations") > 0)
    )


def hr_integrity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations per rule in the three history tables and store the invalid rows.

    The report includes rules with zero violations. Invalid rows are written to
    ``faults/<table>``.
    """
    input_tables = ["employees", *RULES]
    output_dir = reserve_output(
        spark, data_dir, output_dir, "hr_integrity_report", input_tables, ["faults"]
    )
    violations_dir = files.join(output_dir, "faults")
    employees = read_table(spark, data_dir, "employees")
    histories = {name: read_table(spark, data_dir, name) for name in RULES}
    violations = publish_all(
        violations_dir,
        {
            name: find_history_violations(histories[name], employees, RULES[name])
            for name in RULES
        },
    )
    summaries = [
        _summarize_violations(name, histories[name], violations[name]) for name in RULES
    ]
    return reduce(DataFrame.union, summaries)


def _summarize_violations(
    name: str, history: DataFrame, violations: DataFrame
) -> DataFrame:
    total_exprs = {
        rule: f"coalesce(sum(if(rule = '{rule}', violations, 0)), 0)"
        for rule in RULES[name]
    }
    return violations.select(_unpivot_violations(total_exprs)).select(
        lit(name).alias("table_name"),
        "*",
        history.agg(count("*")).scalar().alias("rows_checked"),
    )


def miscounted_staff(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find employees that the current salary reports omit or count more than once.

    Those reports count an employee once per pair of current assignment and current salary record.
    ``problem`` is ``unpaid`` or ``unassigned`` if either is missing, otherwise ``counted_often``.
    """
    dept_emp, salaries = read_tables(spark, data_dir, "dept_emp", "salaries")
    current_assignments = snapshot_as_of(dept_emp, as_of).select(
        "emp_no", lit(True).alias("is_post")
    )
    current_salaries = snapshot_as_of(salaries, as_of).select("emp_no", lit(False))
    assignment_count = col("assignments")
    salary_count = col("pay_records")
    problem = (
        when(salary_count == 0, "unpaid")
        .when(assignment_count == 0, "unassigned")
        .when(assignment_count + salary_count > 2, "counted_often")
    )
    return (
        current_assignments.union(current_salaries)
        .groupBy("emp_no")
        .agg(
            count_if("is_post").alias("assignments"),
            count_if(~col("is_post")).alias("pay_records"),
        )
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
    )
