"""DuckDB SQL equivalents of the workforce queries, run against views named after the input tables."""

SECOND_SALARY = """
SELECT department_id, name, salary FROM employee
QUALIFY dense_rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) = 2
"""

SALARY_BELOW_MAXIMUM = """
SELECT department_id, name, salary FROM employee own
WHERE 1 = (
    SELECT count(DISTINCT other.salary) FROM employee other
    WHERE other.department_id = own.department_id AND other.salary > own.salary
)
"""

SALARY_REPORT = """
WITH staff AS (
    SELECT *, sum(salary) OVER department AS payroll, max(salary) OVER department AS top_salary
    FROM employee WINDOW department AS (PARTITION BY department_id)
), shares AS (
    SELECT *, (2000 * abs(salary::HUGEINT) + abs(payroll)) // nullif(2 * abs(payroll), 0)
                  * sign(salary) * sign(payroll) AS tenths
    FROM staff
)
SELECT s_no, name, department_id, salary, payroll::BIGINT AS total_salary_per_department,
       (tenths::DECIMAL(18, 0) * 0.1)::VARCHAR || '%' AS salary_percentage,
       if(salary / nullif(payroll, 0) < 0.5, 'NO', 'YES') AS optimization_potential,
       if(salary = top_salary, 'HIGHEST', 'NORMAL') AS highest_salary_per_department
FROM shares
"""

NAME_PALINDROMES = """
SELECT s_no, name, letters = list_reverse(letters) AS is_palindrome
FROM (SELECT *, regexp_extract_all(name, '(?s).') AS letters FROM employee)
"""

LATEST_PUNCHES = """
SELECT DISTINCT ON (employee_id) employee_id, punch_time, status FROM punch_log
ORDER BY employee_id, punch_time DESC NULLS LAST, id DESC
"""

CLOCKED_IN_EMPLOYEES = f"SELECT * FROM ({LATEST_PUNCHES}) WHERE status = 'IN'"

_VISITS = """
WITH punches AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY punch_time, id) AS nth
    FROM (SELECT DISTINCT * FROM punch_log)
)
SELECT a.employee_id, a.punch_time AS arrived, b.punch_time AS departed
FROM punches a
JOIN punches b ON a.employee_id IS NOT DISTINCT FROM b.employee_id AND a.nth + 1 = b.nth
WHERE a.status = 'IN' AND b.status = 'OUT'
"""

VISIT_HOURS = f"""
SELECT employee_id, date_sub('hour', arrived, departed) AS time_spend_in_office FROM ({_VISITS})
"""

TOTAL_HOURS = f"""
SELECT employee_id, sum(time_spend_in_office)::BIGINT AS total_hours FROM ({VISIT_HOURS})
GROUP BY ALL
"""

DAILY_PEAK_OCCUPANCY = f"""
WITH visits AS ({_VISITS}), moments AS (
    SELECT arrived AS moment FROM visits
    UNION
    SELECT unnest(range(date_trunc('day', arrived), departed, INTERVAL 1 DAY)) FROM visits
), readings AS (
    SELECT moment::DATE AS day, moment, count(*) AS inside
    FROM moments JOIN visits ON arrived <= moment AND moment < departed GROUP BY ALL
)
SELECT DISTINCT ON (day) day, strftime(day, '%a') AS weekday, inside AS peak_inside,
       moment AS peak_time
FROM readings ORDER BY day, inside DESC, moment
"""

MISSED_PUNCHES = """
WITH repeats AS (
    SELECT employee_id, status, punch_time <= lag(punch_time) OVER badge + INTERVAL 2 MINUTE AS tap
    FROM (SELECT DISTINCT * FROM punch_log WHERE COLUMNS(*) IS NOT NULL AND status IN ('IN', 'OUT'))
    WINDOW badge AS (PARTITION BY employee_id ORDER BY punch_time, id)
    QUALIFY status = lag(status) OVER badge
)
SELECT employee_id, count(*) FILTER (status = 'OUT' AND NOT tap) AS missed_ins,
       count(*) FILTER (status = 'IN' AND NOT tap) AS missed_outs,
       count(*) FILTER (tap) AS double_taps
FROM repeats GROUP BY ALL
"""
