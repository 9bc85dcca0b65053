"""Department salary metrics, computed with aggregations so they scale to any department size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.numbers import ratio, rounded_percent
from rxmill.operators.joins import join_null_safe, with_group_aggregates


def nth_salary_earners(employees: DataFrame, n: int) -> DataFrame:
    """Return employees with their department's ``n``-th highest distinct salary, highest first.

    Null salaries rank last, and employees with a null department form their own group.
    """
    join_keys = ["department_id", "salary"]
    salary_window = Window.partitionBy("department_id").orderBy(
        F.desc_nulls_last("salary")
    )
    ranked_salaries = (
        employees.select(join_keys)
        .distinct()
        .withColumn("place", F.row_number().over(salary_window))
    )
    return (
        join_null_safe(
            employees,
            ranked_salaries.where(F.col("place") == n),
            join_keys,
            "left_semi",
        )
        .select("department_id", "name", "salary")
        .orderBy(F.desc_nulls_last("salary"), "department_id", "name")
    )


def salary_report(employees: DataFrame) -> DataFrame:
    """Return each employee's share of department payroll, flagging large shares and top earners.

    ``optimization_potential`` is ``NO`` only when the share is non-null and below 50%.
    """
    salary = F.col("salary")
    payroll = F.col("total_salary_per_department")
    aggregates = F.sum(salary).alias("total_salary_per_department"), F.max(
        salary
    ).alias("top_salary")
    is_below_half = ratio(salary, payroll) < 0.5
    is_top_earner = salary == F.col("top_salary")
    return with_group_aggregates(employees, ["department_id"], *aggregates).select(
        *employees.columns,
        payroll,
        F.concat(rounded_percent(salary, payroll, 1), F.lit("%")).alias(
            "salary_percentage"
        ),
        F.when(is_below_half, "NO").otherwise("YES").alias("optimization_potential"),
        F.when(is_top_earner, "HIGHEST")
        .otherwise("NORMAL")
        .alias("highest_salary_per_department"),
    )
