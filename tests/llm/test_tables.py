"""Written tables of a job: what lies on disk once the job's result is there."""

from __future__ import annotations

from pathlib import Path

from hearth.llm import tables


def test_steps_of_a_concluded_table_are_deleted(spark):
    def folder(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    before, made = tables.written(spark, spark.range(5), "before"), []

    def job():
        inner = tables.concluded(spark, lambda: tables.written(spark, before, "inner-step"), "inner")
        made.extend([folder(inner), folder(tables.written(spark, inner, "step"))])
        return inner.selectExpr("id + 1 AS id")

    result = tables.concluded(spark, job, "result")
    assert sorted(r.id for r in result.collect()) == [1, 2, 3, 4, 5]
    assert not any(path.exists() for path in made)
    assert before.count() == 5
