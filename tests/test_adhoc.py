"""Read-only ad-hoc SQL: what is refused, parameter binding and the display cap."""

import pytest
from pyspark.errors import ParseException

from small_book import book
from quire.plans.adhoc import QueryRefused, adhoc_sql, preview


@pytest.fixture(scope="module")
def t(spark):
    return book(spark)


def test_refusal_runs_nothing(spark, t):
    with pytest.raises(QueryRefused):
        adhoc_sql(spark, t, "WITH x AS (SELECT 1) INSERT INTO task SELECT * FROM task")
    assert adhoc_sql(spark, t, "SELECT count(*) AS n FROM task").first()["n"] == 15


def test_runs_select_with_parameters_and_keeps_order(spark, t):
    df = adhoc_sql(spark, t, "SELECT id, status FROM project WHERE status = ? ORDER BY id DESC;", ["active"])
    assert [r.id for r in df.collect()] == [3, 1]
    grouped = adhoc_sql(spark, t, "-- projects per status\nSELECT status, count(*) AS n FROM project GROUP BY status")
    assert dict((r.status, r.n) for r in grouped.collect()) == {"active": 2, "cancelled": 1, "paused": 1}


def test_repos_read_as_arrays(spark, t):
    df = adhoc_sql(spark, t, "SELECT p.id, r.pos, r.url FROM project p, LATERAL posexplode(p.repos) AS r(pos, url) "
                             "ORDER BY p.id, r.pos")
    assert [(r.id, r.pos) for r in df.collect()] == [(1, 0), (3, 0), (3, 1)]


def test_engine_errors_pass_through(spark, t):
    with pytest.raises(Exception) as info:
        adhoc_sql(spark, t, "SELECT no_such_column FROM task")
    assert not isinstance(info.value, QueryRefused)


def test_separator_inside_text_is_text(spark, t):
    assert adhoc_sql(spark, t, "SELECT count(*) AS n FROM task WHERE title <> 'a;b'").first()["n"] == 15


def test_typing_errors_are_shown_as_such(spark, t):
    with pytest.raises(ParseException):
        adhoc_sql(spark, t, "SELECT (id FROM task")


def test_java_calls_and_session_commands_are_refused(spark, t):
    for sql in ("SELECT reflect('java.lang.System', 'setProperty', 'a', 'b')", "SET a = b", "SHOW TABLES"):
        with pytest.raises(QueryRefused):
            adhoc_sql(spark, t, sql)


def test_views_of_the_caller_stay(spark, t):
    spark.range(3).createOrReplaceTempView("task")
    adhoc_sql(spark, t, "SELECT 1 AS n FROM task").collect()
    assert spark.table("task").count() == 3
    spark.catalog.dropTempView("task")


@pytest.mark.parametrize("rows,truncated", [(200, False), (201, True)])
def test_preview_cap(spark, rows, truncated):
    p = preview(spark.range(rows))
    assert (p.row_count, p.truncated, p.rows.count()) == (rows, truncated, 200)


def test_null_and_integer_parameters(spark, t):
    df = adhoc_sql(spark, t, "SELECT count(*) AS n FROM task WHERE (? IS NULL OR project_id = ?) AND id > ?",
                   [None, None, 10])
    assert df.first()["n"] == 5


@pytest.mark.parametrize("sql", [
    "SELECT 1 AS n; -- done", "/* a ; /* b */ */ select 1 AS n ;\n/* end */", "SELECT count(*) - 14 AS n FROM task WHERE title <> 'reflect (x)'",
    "SELECT 1 AS n WHERE '--' <> ';' AND \"/*\" <> '*/'", "WITH `a;b` AS (SELECT 1 AS n) SELECT /*+ COALESCE(1) */ n FROM `a;b`;",
    "SELECT 1 AS n WHERE 'it\\'s; --' <> ''",
])
def test_comments_and_quoted_text_do_not_matter(spark, t, sql):
    assert [r.n for r in adhoc_sql(spark, t, sql).collect()] == [1]
