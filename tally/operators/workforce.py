"""Workforce reports over ``employees``. Rows repeating an employee_id are
copies of one employee and count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.exprs import ordered_buckets

AGE_BANDS = ((30, "Young"), (40, "Middle"))
AGE_BAND_REST = "Senior"


def distinct_employees(emp: DataFrame) -> DataFrame:
    """One row per employee_id (repeated rows are copies)."""
    return emp.dropDuplicates(["employee_id"])


def with_age_group(emp: DataFrame) -> DataFrame:
    """age_group: Young below 30, Middle below 40, else (or NULL age) Senior."""
    return emp.withColumn("age_group", ordered_buckets(F.col("age"), AGE_BANDS, AGE_BAND_REST))


def department_stats(emp: DataFrame) -> DataFrame:
    """Largest department first."""
    return (distinct_employees(emp).groupBy("department").agg(
        F.count(F.lit(1)).alias("employee_count"), F.avg("age").alias("avg_age"),
        F.avg("salary").alias("avg_salary"))
        .orderBy(F.desc("employee_count")))


def age_group_stats(emp: DataFrame) -> DataFrame:
    """Bands in text order (Middle, Senior, Young)."""
    return (with_age_group(distinct_employees(emp)).groupBy("age_group").agg(
        F.count(F.lit(1)).alias("count"), F.avg("salary").alias("avg_salary"))
        .orderBy("age_group"))


def employment_type_stats(emp: DataFrame) -> DataFrame:
    """Most common type first."""
    return (distinct_employees(emp).groupBy("employment_type").agg(
        F.count(F.lit(1)).alias("count"), F.avg("salary").alias("avg_salary"))
        .orderBy(F.desc("count")))


def workforce_summary(emp: DataFrame) -> DataFrame:
    """One row; a single aggregation instead of one action per figure."""
    return distinct_employees(emp).agg(
        F.count(F.lit(1)).alias("total_employees"), F.avg("salary").alias("avg_salary"),
        F.avg("age").alias("avg_age"))


def department_age_matrix(emp: DataFrame) -> DataFrame:
    """Headcount and mean salary per department and age band."""
    return with_age_group(distinct_employees(emp)).groupBy("department", "age_group").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("salary").alias("avg_salary"))


def display_summary(summary: DataFrame) -> DataFrame:
    """Summary with display texts: salary with thousands separators and two
    decimals, age with one decimal (both rounded half-even)."""
    return summary.select(
        "total_employees", "avg_salary", "avg_age",
        F.format_number("avg_salary", 2).alias("avg_salary_text"),
        F.format_number("avg_age", 1).alias("avg_age_text"))
