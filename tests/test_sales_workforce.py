"""Sales, workforce and word-count jobs against their DuckDB statements."""

import pytest
from helpers import check_against_sql, duck

from tally.plans import sales, text, workforce

CASES = [
    (sales, "category_summary", sales.CATEGORY_SUMMARY_SQL),
    (sales, "region_summary", sales.REGION_SUMMARY_SQL),
    (sales, "category_sales", sales.CATEGORY_SALES_SQL),
    (sales, "region_sales", sales.REGION_SALES_SQL),
    (sales, "high_value_sales", sales.HIGH_VALUE_SALES_SQL),
    (sales, "sales_daily_category_trend", sales.SALES_DAILY_CATEGORY_TREND_SQL),
    (sales, "sales_etl", sales.SALES_ETL_SQL),
    (sales, "sales_exploration", sales.SALES_EXPLORATION_SQL),
    (sales, "csv_report_export", sales.CSV_REPORT_EXPORT_SQL),
    (workforce, "department_stats", workforce.DEPARTMENT_STATS_SQL),
    (workforce, "age_group_stats", workforce.AGE_GROUP_STATS_SQL),
    (workforce, "employment_type_stats", workforce.EMPLOYMENT_TYPE_STATS_SQL),
    (workforce, "workforce_summary", workforce.WORKFORCE_SUMMARY_SQL),
    (workforce, "department_age_matrix", workforce.DEPARTMENT_AGE_MATRIX_SQL),
    (workforce, "workforce_analysis", workforce.WORKFORCE_ANALYSIS_SQL),
    (text, "word_count", text.WORD_COUNT_SQL),
]
IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("module,name,sql", CASES, ids=IDS)
def test_matches_sql_small(spark, small, module, name, sql):
    check_against_sql(getattr(module, name)(spark, small), small, sql, name)


@pytest.mark.parametrize("module,name,sql", CASES, ids=IDS)
def test_matches_sql_odd_rows(spark, odd, module, name, sql):
    check_against_sql(getattr(module, name)(spark, odd), odd, sql, name)


def test_sorted_reports_are_ordered(spark, small):
    counts = [r[1] for r in sales.category_sales(spark, small).collect()]
    assert counts == sorted(counts, reverse=True)
    means = [r[2] for r in sales.region_sales(spark, small).collect()]
    known = [m for m in means if m is not None]
    assert known == sorted(known, reverse=True) and means[: len(known)] == known
    groups = [r[0] for r in workforce.age_group_stats(spark, small).collect()]
    assert groups == sorted(groups)


def test_report_audit_counts_written_rows(spark, odd):
    got = {r["report"]: (r["files"], r["rows"]) for r in sales.report_audit(spark, odd).collect()}
    con = duck(odd)
    cats = con.sql("SELECT count(*) FROM (SELECT DISTINCT category FROM sales_feed)").fetchall()[0][0]
    regs = con.sql("SELECT count(*) FROM (SELECT DISTINCT region FROM sales_feed)").fetchall()[0][0]
    assert got["category_summary"][1] == cats and got["region_summary"][1] == regs
    assert all(files >= 1 for files, _ in got.values())


def test_report_audit_rejects_missing_folder(spark, tmp_path):
    from tally.sources.files import audit_reports
    with pytest.raises(Exception):
        audit_reports(spark, str(tmp_path / "absent"), sales.ETL_SCHEMAS).collect()


def test_single_file_export(spark, odd, tmp_path):
    import glob
    out = str(tmp_path / "region")
    back = sales.export_region_summary_csv(spark, odd, out, single_file=True)
    assert len(glob.glob(out + "/part-*")) == 1
    check_against_sql(back, odd, sales.REGION_SUMMARY_SQL, "single file")


def test_word_count_whitespace_rules(spark):
    # Made-up lines covering tabs, repeated and surrounding white space, empty and NULL text.
    from tally.operators.text import word_count
    rows = [("  a\tb  a ",), ("",), (None,), ("\x0bA\x0c a\r\nb",), ("é é",)]
    got = dict(word_count(spark.createDataFrame(rows, "text string")).collect())
    assert got == {"a": 3, "b": 2, "A": 1, "é": 1, "é": 1}
