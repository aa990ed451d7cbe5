"""Related shows on hand-made viewing rows, and how their pairs are dealt over tasks."""

import re

import duckdb
import pytest
from compare import diff_rows

from churnwise.operators import related_shows as RS

# Made up for the test: d and e have the same viewers, one row comes twice, some rows lack a show or a viewer.
VIEWS = [
    *[("a", f"v{i}") for i in range(6)], *[("b", f"v{i}") for i in range(2, 7)], *[(s, f"v{i}") for s in "de" for i in (1, 2, 8)],
    ("a", "v1"), ("c", "v9"), ("", "v9"), ("", ""), (None, "v1"), (None, "v10"), ("a", None), (None, None),
]


def views(spark, rows):
    return spark.createDataFrame(rows, "container_id string, uuid string")


@pytest.mark.parametrize("rows,per_task", [(VIEWS * 2, 3), ([], RS.ROWS_PER_TASK)], ids=["odd", "empty"])
def test_odd_rows_match_the_sql(spark, monkeypatch, rows, per_task):
    monkeypatch.setattr(RS, "ROWS_PER_TASK", per_task)
    con = duckdb.connect()
    con.register("video_sessions", views(spark, rows).toArrow())
    assert diff_rows(RS.related_shows(views(spark, rows)), con, RS.RELATED_SHOWS_SQL, digits=6) == ([], [])


def test_tasks_that_make_pairs_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(RS, "ROWS_PER_TASK", 10)
    for times in (1, 4):
        plan = RS.related_shows(views(spark, VIEWS * times))._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"hashpartitioning\(uuid#\d+, (\d+)\), REPARTITION_BY_NUM", plan)) == {str(-(-len(VIEWS) * times // 10))}
