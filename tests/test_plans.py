"""Plan checks: built-in expressions stay in the JVM, scans are pruned, hot keys are split."""

import re

import pytest

from tidewater.operators import scan
from tidewater.plans import cells, routing, sensor, words

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sensor.window_topn, sensor.sliding_window, sensor.tumbling_reduce,
                                 words.word_count, routing.parse_delimited, routing.full_history_join,
                                 routing.interval_join, cells.cell_upsert, cells.cell_delete,
                                 ])
def test_expression_jobs_have_no_python(spark, sf001, job):
    assert not PYTHON_NODES.search(plan(job(spark, sf001)))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(sensor.window_topn(spark, sf001))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(vc)]" in p
    assert "ReadSchema: struct<id:string,ts:bigint,vc:int>" in p
    p = plan(cells.row_range_scan(spark, sf001))
    lines = p.splitlines()
    partial = max(i for i, line in enumerate(lines) if "partial_max" in line)
    filt = [i for i, line in enumerate(lines) if "Filter" in line and ">= 1001" in line]
    assert filt and filt[0] > partial and "FileScan" in lines[filt[0] + 1]


def test_small_broadcast_sides_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(routing.full_history_join(spark, sf001))


def test_lines_get_their_words_without_a_join(spark, sf001):
    assert "Join" not in plan(words.split_words_lateral(spark, sf001))
