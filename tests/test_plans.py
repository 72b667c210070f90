"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from cdnlens.plans import log_jobs, people, reports, sensors_words


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_day_top_k_limits_before_the_shuffle(spark, data_root):
    plan = plan_text(reports.top_urls_per_day(spark, f"{data_root}/sf0.001"))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan[plan.index("Exchange hashpartitioning(day"):]
    assert plan.count("WindowGroupLimit") == 2 and partial >= 0


def test_day_filter_and_columns_reach_the_scan(spark, data_root):
    plan = plan_text(reports.daily_url_traffic(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,20250307)]" in plan
    assert "ReadSchema: struct<day:string,url:string,size:bigint>" in plan
    assert "partial_sum(size" in plan


def test_whole_table_top_k_is_distributed(spark, data_root):
    plan = plan_text(log_jobs.raw_logs_to_daily_traffic(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject(limit=20" in plan
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        log_jobs.raw_logs_to_daily_traffic,
        log_jobs.late_lines_by_day,
        log_jobs.raw_line_rejects,
        log_jobs.extract_log_fields,
        log_jobs.parse_log_records,
        log_jobs.flag_malformed_records,
        people.young_people_from_text,
        sensors_words.comma_word_count,
    ],
)
def test_parsers_split_each_line_once_in_the_jvm(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan
    line_splits = plan.count("split(rtrim(value")
    assert line_splits == 1, line_splits
