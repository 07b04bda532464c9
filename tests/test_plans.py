"""Physical plans: built-in expressions only, pruned scans, per-task top-k before shuffles."""

import contextlib
import io

import pytest

from marquee.plans import careers, cleaning, ordering, popularity, search

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [cleaning.run_clean_movies, cleaning.run_crew_features, careers.run_cast_experience,
                                 popularity.run_crew_running_count, ordering.run_sort_and_index,
                                 search.run_filter_contains, search.run_name_history_join])
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(cleaning.run_fx_convert(spark, sf_small))
    assert "ReadSchema: struct<imdb_title_id:string,budget:string>" in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_per_title_is_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(careers.run_cast_experience(spark, sf_small))
    assert plan.count("WindowGroupLimit") >= 2
