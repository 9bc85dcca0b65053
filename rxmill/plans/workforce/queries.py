"""Workforce reports, each computed directly from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rxmill.functions.text import is_palindrome
from rxmill.plans.workforce import attendance, salaries
from rxmill.sources.tables import EMPLOYEE, PUNCH_LOG


def staff_second_salary(
    spark: SparkSession, data_dir: str, place: int = 2
) -> DataFrame:
    """Return employees with their department's ``place``-th highest distinct salary (default 2)."""
    return salaries.nth_salary_earners(EMPLOYEE.read(spark, data_dir), place)


def staff_second_salary_below_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with the highest salary below their department's maximum, ignoring nulls."""
    non_null_df = EMPLOYEE.read(spark, data_dir).dropna(
        subset=["department_id", "salary"]
    )
    return salaries.nth_salary_earners(non_null_df, 2)


def staff_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's share of department payroll, flagging large shares and top earners."""
    return salaries.salary_report(EMPLOYEE.read(spark, data_dir))


def staff_name_palindromes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee with a flag indicating whether their name is a palindrome."""
    palindrome_flag = is_palindrome("name").alias("is_palindrome")
    return EMPLOYEE.read(spark, data_dir).select("s_no", "name", palindrome_flag)


def punch_inside_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees who are clocked in according to their latest punch."""
    return attendance.get_clocked_in_employees(PUNCH_LOG.read(spark, data_dir))


def punch_visit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's duration in whole hours, between consecutive IN and OUT punches."""
    return attendance.visit_hours(PUNCH_LOG.read(spark, data_dir))


def punch_total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total hours each employee spent in the office."""
    return attendance.total_hours(PUNCH_LOG.read(spark, data_dir))


def punch_missed_punches(
    spark: SparkSession, data_dir: str, double_tap_seconds: int = 120
) -> DataFrame:
    """Count each employee's missed punches and double taps, for correction before payroll."""
    return attendance.find_missed_punches(
        PUNCH_LOG.read(spark, data_dir), double_tap_seconds
    )


def punch_daily_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak office occupancy and the time it was first reached."""
    return attendance.daily_peak_occupancy(PUNCH_LOG.read(spark, data_dir))
