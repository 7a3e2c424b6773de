"""Workforce jobs over ``employees``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import workforce as ops
from tally.session import run_folder
from tally.sources.files import write_reports
from tally.sources.tables import read_table


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def department_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.department_stats(_emp(spark, root))


def age_group_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.age_group_stats(_emp(spark, root))


def employment_type_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.employment_type_stats(_emp(spark, root))


def workforce_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.workforce_summary(_emp(spark, root))


def department_age_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ops.department_age_matrix(_emp(spark, root))


def run_workforce_analysis(spark: SparkSession, data_root: str, out_root: str) -> DataFrame:
    """Write the department, age-group and employment-type reports, and return
    the one-row summary with display-formatted figures."""
    emp = _emp(spark, data_root)
    write_reports({"department_stats": ops.department_stats(emp),
                   "age_group_stats": ops.age_group_stats(emp),
                   "employment_type_stats": ops.employment_type_stats(emp)}, out_root)
    return ops.display_summary(ops.workforce_summary(emp))


def workforce_analysis(spark: SparkSession, root: str) -> DataFrame:
    return run_workforce_analysis(spark, root, run_folder(spark, "workforce_analysis"))


EMPLOYEES = "employees_once AS (SELECT DISTINCT ON (employee_id) * FROM employees)"
AGE_GROUP = "CASE WHEN age < 30 THEN 'Young' WHEN age < 40 THEN 'Middle' ELSE 'Senior' END"

DEPARTMENT_STATS_SQL = f"""
WITH {EMPLOYEES}
SELECT department, count(*) AS employee_count, avg(age) AS avg_age, avg(salary) AS avg_salary
FROM employees_once GROUP BY department"""

AGE_GROUP_STATS_SQL = f"""
WITH {EMPLOYEES}
SELECT {AGE_GROUP} AS age_group, count(*) AS count, avg(salary) AS avg_salary
FROM employees_once GROUP BY 1"""

EMPLOYMENT_TYPE_STATS_SQL = f"""
WITH {EMPLOYEES}
SELECT employment_type, count(*) AS count, avg(salary) AS avg_salary FROM employees_once GROUP BY 1"""

WORKFORCE_SUMMARY_SQL = f"""
WITH {EMPLOYEES}
SELECT count(*) AS total_employees, avg(salary) AS avg_salary, avg(age) AS avg_age FROM employees_once"""

DEPARTMENT_AGE_MATRIX_SQL = f"""
WITH {EMPLOYEES}
SELECT department, {AGE_GROUP} AS age_group, count(*) AS employees, avg(salary) AS avg_salary
FROM employees_once GROUP BY 1, 2"""

WORKFORCE_ANALYSIS_SQL = f"""
WITH {EMPLOYEES},
s AS (SELECT count(*) AS total_employees, avg(salary) AS avg_salary, avg(age) AS avg_age FROM employees_once)
SELECT total_employees, avg_salary, avg_age,
  format('{{:,.2f}}', avg_salary) AS avg_salary_text, format('{{:.1f}}', avg_age) AS avg_age_text
FROM s"""
