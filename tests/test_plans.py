"""Physical plans: shuffles, pruning and where Python runs."""

import contextlib
import io
import re

import pytest

from tideline import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange\s*$", plan, re.M))


@pytest.mark.parametrize("name,most", [
    ("word_count", 1), ("window_category_stats", 1), ("latest_value_per_key_window", 1),
    ("category_stats_hourly", 1), ("analyze_text", 1), ("trending_terms_batch", 2),
    ("language_mix_per_window", 2), ("message_window_counts_batch", 3)])
def test_shuffle_count(spark, sf001, name, most):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert shuffles(plan) <= most, plan


@pytest.mark.parametrize("name", ["trending_terms_batch", "analyze_text", "post_rejects", "word_count",
                                  "window_category_stats", "message_dedup_by_id", "author_sessions",
                                  "pair_value_intervals", "top_terms_per_window"])
def test_no_python_in_built_in_jobs(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.trending_terms_batch(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    posts_schema = [s for s in schemas if "payload" in s][0]
    assert "author_id" not in posts_schema


def test_top_k_is_cut_before_the_ranking_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_of(jobs.top_terms_per_window(spark, sf001))


def test_lexicon_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(jobs.analyze_text(spark, sf001))


def test_each_scan_parses_a_measurement_line_once(spark, sf001):
    plan = plan_of(jobs.reading_outliers(spark, sf001))
    scans = len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M))
    assert plan.count("try_cast(regexp_replace(") == scans
