"""Test salary and attendance reports against hand-computed results."""

from datetime import date, datetime, timedelta

from rxmill.plans.workforce import attendance, queries, salaries
from rxmill.sources.inline import inline_table
from rxmill.sources.tables import EMPLOYEE, PUNCH_LOG
from tests.support.compare import assert_same_rows, collect_rows

MONDAY = datetime(2024, 3, 4)


def make_employees_df(spark, *dept_payrolls):
    rows = [
        (0, "", dept_id, salary)
        for dept_id, payroll in enumerate(dept_payrolls)
        for salary in payroll
    ]
    return inline_table(spark, rows, EMPLOYEE.schema)


def make_punches_df(spark, *rows):
    """Build a punch log from (employee ID, hours since Monday 00:00, status) tuples."""
    punches = [
        (employee_id, MONDAY + timedelta(hours=hours), status)
        for employee_id, hours, status in rows
    ]
    return inline_table(
        spark, [(i, *row) for i, row in enumerate(punches)], PUNCH_LOG.schema
    )


def test_salary_report_flags_payroll_share_of_at_least_half(spark):
    report_df = salaries.salary_report(
        make_employees_df(spark, [120, 80], [7, 7], [0], [None])
    )
    assert_same_rows(
        report_df.select("salary", *report_df.columns[-3:]),
        [
            (120, "60.0%", "YES", "HIGHEST"),
            (80, "40.0%", "NO", "NORMAL"),
            (7, "50.0%", "YES", "HIGHEST"),
            (7, "50.0%", "YES", "HIGHEST"),
            (0, None, "YES", "HIGHEST"),
            (None, None, "YES", "NORMAL"),
        ],
    )


def test_second_highest_salaries_are_sorted_descending(spark):
    employees_df = make_employees_df(
        spark, [9, 9, 5, 5, 1], [7, 7], [3, None], [20, 10]
    )
    earners_df = salaries.nth_salary_earners(employees_df, 2).drop("name")
    assert collect_rows(earners_df) == [(3, 10), (0, 5), (0, 5), (2, None)]


def test_second_salary_reports_match_on_non_null_values(spark, awkward_dir):
    earners_df = queries.staff_second_salary(spark, awkward_dir)
    non_null_df = earners_df.dropna(subset=["department_id", "salary"])
    assert_same_rows(
        non_null_df, queries.staff_second_salary_below_max(spark, awkward_dir)
    )


def test_visit_requires_consecutive_in_and_out_punches(spark):
    repeated_punches = [(1, 8, "IN"), (1, 9, "IN"), (1, 11.99, "OUT"), (1, 12.5, "OUT")]
    interrupted_punches = [
        (2, 8, "IN"),
        (2, 9, "DENIED"),
        (2, 10, "OUT"),
        (2, 30, "IN"),
    ]
    punches_df = make_punches_df(spark, *repeated_punches, *interrupted_punches)
    assert collect_rows(attendance.visit_hours(punches_df)) == [(1, 2)]
    assert collect_rows(
        attendance.get_clocked_in_employees(punches_df).select("employee_id")
    ) == [(2,)]


def test_peak_occupancy_splits_visits_at_midnight_and_excludes_end_time(spark):
    punches_df = make_punches_df(
        spark, (1, 22, "IN"), (1, 72, "OUT"), (2, 10, "IN"), (2, 22, "OUT")
    )
    assert_same_rows(
        attendance.daily_peak_occupancy(punches_df),
        [
            (date(2024, 3, 4), "Mon", 1, datetime(2024, 3, 4, 10)),
            (date(2024, 3, 5), "Tue", 1, datetime(2024, 3, 5)),
            (date(2024, 3, 6), "Wed", 1, datetime(2024, 3, 6)),
        ],
    )
