"""Go-live work over time, rebuilt from its dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.predicates import pre_go_live, severe, task_done, unresolved_issue
from procurelens.operators.constraints import union_all
from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.sources.tables import as_tables

COUNTS = (
    "planned_task_count",
    "completed_task_count",
    "undecided_change_request_count",
    "unresolved_issue_count",
    "unresolved_severe_issue_count",
)


def monday(day: Column) -> Column:
    """The first Monday on or after a day: the first report that shows what happened on it."""
    return F.next_day(F.date_sub(day, 1), "Mon")


def readiness_burndown(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Tasks, change requests and issues as they stood on every Monday from the first
    detected issue to the reporting date.

    A record adds 1 in the week in which it begins to count and takes it away in the
    week in which it stops.  Running sums over the weeks give the counts, so records
    are read once, however many weeks there are."""
    t = as_tables(source, root)

    def changes(rows: DataFrame, name: str, day: Column, by: int = 1) -> DataFrame:
        dated = rows.select(monday(day).alias("as_of_date")).where("as_of_date IS NOT NULL")
        return dated.groupBy("as_of_date").agg((F.count(F.lit(1)) * by).alias("change")).withColumn("name", F.lit(name))

    def while_open(rows: DataFrame, name: str, begin: str, end: str) -> list[DataFrame]:
        ended = rows.where(F.col(end).isNotNull())
        return [changes(rows, name, F.col(begin)), changes(ended, name, F.greatest(begin, end), -1)]

    tasks = t.project_tasks.where(pre_go_live())
    resolved = (F.col("issue_status") == "resolved") & F.col("resolved_date").isNotNull()
    until = F.when(F.col("issue_status") == "resolved", F.col("resolved_date"))
    issues = t.data_quality_issues.where(unresolved_issue() | resolved).withColumn("until", until)
    grid = t.data_quality_issues.agg(monday(F.min("detected_date")).alias("first")).where(
        F.col("first") <= F.lit(p.reporting_date)
    )
    weeks = grid.select(F.explode(F.sequence("first", F.lit(p.reporting_date), F.expr("INTERVAL 7 DAYS"))).alias("as_of_date"))
    every = union_all(
        [
            weeks.select("as_of_date", F.lit(0).cast("long").alias("change"), F.lit(None).cast("string").alias("name")),
            changes(tasks.where("task_status <> 'cancelled'"), COUNTS[0], F.col("planned_finish_date")),
            changes(tasks.where(task_done()), COUNTS[1], F.col("actual_finish_date")),
            *while_open(t.change_requests, COUNTS[2], "requested_date", "decision_date"),
            *while_open(issues, COUNTS[3], "detected_date", "until"),
            *while_open(issues.where(severe("severity")), COUNTS[4], "detected_date", "until"),
        ]
    )
    upto = Window.orderBy("as_of_date")  # one row a week
    per_week = every.groupBy("as_of_date").agg(
        F.max(F.col("name").isNull()).alias("wanted"),
        *[F.sum(F.when(F.col("name") == name, F.col("change")).otherwise(0)).alias(name) for name in COUNTS],
    )
    return (
        per_week.select("as_of_date", "wanted", *[F.sum(name).over(upto).alias(name) for name in COUNTS])
        .where("wanted")
        .drop("wanted")
    )
