"""Go-live readiness of the ERP rollout: tasks, change requests and data
quality issues.

The one-row gate is computed from the three tables stacked into one frame
and folded by a single global aggregation; per-phase figures are one
``groupBy`` over the same stack, left-joined to the fixed six-phase list so
every phase appears, zero-filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from procurelens.functions.numeric import count_where, mean_1dp, mean_1dp_sql, rate_pct, rate_pct_sql
from procurelens.functions.predicates import (
    open_change_request,
    pre_go_live,
    severe,
    task_blocking,
    task_done,
    unresolved_issue,
)
from procurelens.sources.schemas import PHASES
from procurelens.sources.tables import Tables, as_tables

CR_STATUSES = (
    ("submitted", "submitted"),
    ("under_review", "under review"),
    ("approved", "approved"),
    ("implemented", "implemented"),
    ("deferred", "deferred"),
    ("rejected", "rejected"),
    ("cancelled", "cancelled"),
)


def phase_list(spark: SparkSession) -> DataFrame:
    """The six phases with their sequence number (a fixed six-row table)."""
    schema = StructType([StructField("phase_sequence", IntegerType()), StructField("activate_phase", StringType())])
    return spark.createDataFrame([(i + 1, p) for i, p in enumerate(PHASES)], schema)


def change_request_phase_summary(source, root: str | None = None) -> DataFrame:
    """Change request counts by status for each of the six phases, zero-filled.

    Requests in a phase outside the six are ignored."""
    t = as_tables(source, root)
    status = F.col("status")
    counts = t.change_requests.groupBy("activate_phase").agg(
        F.count(F.lit(1)).cast("long").alias("total_request_count"),
        *[count_where(status == value).alias(f"{name}_request_count") for name, value in CR_STATUSES],
        count_where(open_change_request()).alias("open_request_count"),
        count_where(open_change_request() & severe("priority")).alias("high_critical_open_request_count"),
    )
    measures = [c for c in counts.columns if c != "activate_phase"]
    out = phase_list(t.spark).join(counts, "activate_phase", "left")
    return out.select(
        "activate_phase", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures]
    ).orderBy(F.array_position(F.array(*[F.lit(p) for p in PHASES]), F.col("activate_phase")))


def _readiness_stack(t: Tables) -> DataFrame:
    tasks = t.project_tasks.filter(pre_go_live()).select(
        F.lit("task").alias("kind"),
        task_done().alias("done"),
        (F.col("critical_flag") == 1).alias("critical"),
        task_blocking().alias("blocking"),
    )
    requests = t.change_requests.select(
        F.lit("request").alias("kind"),
        open_change_request().alias("open"),
        (open_change_request() & severe("priority")).alias("open_severe"),
        (open_change_request() & (F.col("priority") == "critical")).alias("open_critical"),
    )
    issue_status = F.col("issue_status")
    issues = t.data_quality_issues.select(
        F.lit("issue").alias("kind"),
        (issue_status == "cancelled").alias("cancelled"),
        unresolved_issue().alias("unresolved"),
        (unresolved_issue() & severe("severity")).alias("unresolved_severe"),
        (unresolved_issue() & (F.col("severity") == "critical")).alias("unresolved_critical"),
        (issue_status == "resolved").alias("resolved"),
        (issue_status == "accepted risk").alias("accepted_risk"),
        ((issue_status == "accepted risk") & severe("severity")).alias("accepted_risk_severe"),
    )
    return tasks.unionByName(requests, allowMissingColumns=True).unionByName(issues, allowMissingColumns=True)


READINESS_COLUMNS = (
    "pre_go_live_task_count",
    "completed_pre_go_live_task_count",
    "pre_go_live_task_completion_rate_pct",
    "critical_pre_go_live_task_count",
    "incomplete_critical_pre_go_live_task_count",
    "blocking_critical_pre_go_live_task_count",
    "total_change_request_count",
    "open_change_request_count",
    "high_critical_open_change_request_count",
    "critical_open_change_request_count",
    "total_data_quality_issue_count",
    "non_cancelled_data_quality_issue_count",
    "cancelled_data_quality_issue_count",
    "unresolved_data_quality_issue_count",
    "unresolved_high_critical_data_quality_issue_count",
    "unresolved_critical_data_quality_issue_count",
    "resolved_data_quality_issue_count",
    "accepted_risk_data_quality_issue_count",
    "high_critical_accepted_risk_data_quality_issue_count",
    "data_quality_resolution_rate_pct",
    "data_quality_disposition_rate_pct",
    "go_live_readiness_classification",
)


def project_readiness_summary(source, root: str | None = None) -> DataFrame:
    """The one-row go-live gate.

    'not ready' with any blocking critical pre-go-live task, open critical
    change request or unresolved critical issue; else 'at risk' with any
    incomplete critical task, open high or critical request, unresolved high
    or critical issue, or high or critical accepted risk; else 'ready'.
    """
    t = as_tables(source, root)
    s = _readiness_stack(t)
    kind = F.col("kind")
    task, request, issue = kind == "task", kind == "request", kind == "issue"
    folded = s.agg(
        count_where(task).alias("pre_go_live_task_count"),
        count_where(task & F.col("done")).alias("completed_pre_go_live_task_count"),
        count_where(task & F.col("critical")).alias("critical_pre_go_live_task_count"),
        count_where(task & F.col("critical") & ~F.col("done")).alias("incomplete_critical_pre_go_live_task_count"),
        count_where(task & F.col("blocking")).alias("blocking_critical_pre_go_live_task_count"),
        count_where(request).alias("total_change_request_count"),
        count_where(request & F.col("open")).alias("open_change_request_count"),
        count_where(request & F.col("open_severe")).alias("high_critical_open_change_request_count"),
        count_where(request & F.col("open_critical")).alias("critical_open_change_request_count"),
        count_where(issue).alias("total_data_quality_issue_count"),
        count_where(issue & ~F.col("cancelled")).alias("non_cancelled_data_quality_issue_count"),
        count_where(issue & F.col("cancelled")).alias("cancelled_data_quality_issue_count"),
        count_where(issue & F.col("unresolved")).alias("unresolved_data_quality_issue_count"),
        count_where(issue & F.col("unresolved_severe")).alias("unresolved_high_critical_data_quality_issue_count"),
        count_where(issue & F.col("unresolved_critical")).alias("unresolved_critical_data_quality_issue_count"),
        count_where(issue & F.col("resolved")).alias("resolved_data_quality_issue_count"),
        count_where(issue & F.col("accepted_risk")).alias("accepted_risk_data_quality_issue_count"),
        count_where(issue & F.col("accepted_risk_severe")).alias(
            "high_critical_accepted_risk_data_quality_issue_count"
        ),
    )
    c = F.col
    folded = (
        folded.withColumn(
            "pre_go_live_task_completion_rate_pct",
            rate_pct(c("completed_pre_go_live_task_count"), c("pre_go_live_task_count")),
        )
        .withColumn(
            "data_quality_resolution_rate_pct",
            rate_pct(c("resolved_data_quality_issue_count"), c("non_cancelled_data_quality_issue_count")),
        )
        .withColumn(
            "data_quality_disposition_rate_pct",
            rate_pct(
                c("resolved_data_quality_issue_count") + c("accepted_risk_data_quality_issue_count"),
                c("non_cancelled_data_quality_issue_count"),
            ),
        )
    )
    not_ready = (
        (c("blocking_critical_pre_go_live_task_count") > 0)
        | (c("critical_open_change_request_count") > 0)
        | (c("unresolved_critical_data_quality_issue_count") > 0)
    )
    at_risk = (
        (c("incomplete_critical_pre_go_live_task_count") > 0)
        | (c("high_critical_open_change_request_count") > 0)
        | (c("unresolved_high_critical_data_quality_issue_count") > 0)
        | (c("high_critical_accepted_risk_data_quality_issue_count") > 0)
    )
    folded = folded.withColumn(
        "go_live_readiness_classification",
        F.when(not_ready, "not ready").when(at_risk, "at risk").otherwise("ready"),
    )
    return folded.select(*READINESS_COLUMNS)


PHASE_WORKLOAD_COLUMNS = (
    "activate_phase",
    "task_count",
    "completed_task_count",
    "average_completion_pct",
    "incomplete_critical_task_count",
    "total_request_count",
    "open_request_count",
    "high_critical_open_request_count",
    "unresolved_dq_issue_count",
    "unresolved_high_critical_dq_issue_count",
)


def phase_workload_with_sequence(source, root: str | None = None) -> DataFrame:
    """Per phase, in phase order: task progress, incomplete critical tasks,
    change request load and unresolved issues, with the phase sequence.

    An issue takes the phase of its related task; issues whose task is not
    found are left out here (they still count in the readiness summary).
    """
    t = as_tables(source, root)
    tasks = t.project_tasks.select(
        "activate_phase",
        F.lit("task").alias("kind"),
        task_done().alias("done"),
        (F.col("critical_flag") == 1).alias("critical"),
        (F.col("completion_percent") * 100).cast("long").alias("completion_hundredths"),
    )
    requests = t.change_requests.select(
        "activate_phase",
        F.lit("request").alias("kind"),
        open_change_request().alias("open"),
        (open_change_request() & severe("priority")).alias("open_severe"),
    )
    task_phase = t.project_tasks.select(F.col("task_id").alias("related_task_id"), "activate_phase")
    issues = t.data_quality_issues.join(task_phase, "related_task_id", "inner").select(
        "activate_phase",
        F.lit("issue").alias("kind"),
        unresolved_issue().alias("unresolved"),
        (unresolved_issue() & severe("severity")).alias("unresolved_severe"),
    )
    stack = tasks.unionByName(requests, allowMissingColumns=True).unionByName(issues, allowMissingColumns=True)
    kind = F.col("kind")
    task, request, issue = kind == "task", kind == "request", kind == "issue"
    per_phase = stack.groupBy("activate_phase").agg(
        count_where(task).alias("task_count"),
        count_where(task & F.col("done")).alias("completed_task_count"),
        F.sum(F.when(task, F.col("completion_hundredths"))).alias("_completion_total"),
        count_where(task & F.col("critical") & ~F.col("done")).alias("incomplete_critical_task_count"),
        count_where(request).alias("total_request_count"),
        count_where(request & F.col("open")).alias("open_request_count"),
        count_where(request & F.col("open_severe")).alias("high_critical_open_request_count"),
        count_where(issue & F.col("unresolved")).alias("unresolved_dq_issue_count"),
        count_where(issue & F.col("unresolved_severe")).alias("unresolved_high_critical_dq_issue_count"),
    )
    out = phase_list(t.spark).join(per_phase, "activate_phase", "left")
    counts = [c for c in PHASE_WORKLOAD_COLUMNS if c.endswith("_count")]
    for name in counts:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    out = out.withColumn(
        "average_completion_pct", mean_1dp(F.col("_completion_total"), F.col("task_count"), scale=100)
    )
    return out.select("phase_sequence", *PHASE_WORKLOAD_COLUMNS).orderBy("phase_sequence")


def phase_workload(source, root: str | None = None) -> DataFrame:
    """The six phase rows, zero-filled, in phase order."""
    return phase_workload_with_sequence(source, root).select(*PHASE_WORKLOAD_COLUMNS)


ACTION_COLUMNS = (
    "action_source",
    "action_id",
    "activate_phase",
    "priority_or_severity",
    "action_status",
    "action_description",
)
SEVERITY_ORDER = ("critical", "high", "medium", "low")


def actions_with_blockers(source, root: str | None = None) -> DataFrame:
    """Open go-live actions with ``hard_blocker_flag``: 1 when the action alone
    makes the project not ready."""
    t = as_tables(source, root)
    tasks = t.project_tasks.filter((F.col("critical_flag") == 1) & pre_go_live() & ~task_done()).select(
        F.lit("critical task").alias("action_source"),
        F.col("task_id").alias("action_id"),
        "activate_phase",
        F.lit("critical").alias("priority_or_severity"),
        F.col("task_status").alias("action_status"),
        F.col("task_name").alias("action_description"),
        F.col("task_status").isin("blocked", "delayed", "cancelled").alias("_hard"),
    )
    requests = t.change_requests.filter(open_change_request()).select(
        F.lit("open change request").alias("action_source"),
        F.col("change_request_id").alias("action_id"),
        "activate_phase",
        F.col("priority").alias("priority_or_severity"),
        F.col("status").alias("action_status"),
        F.col("change_title").alias("action_description"),
        (F.col("priority") == "critical").alias("_hard"),
    )
    task_phase = t.project_tasks.select(F.col("task_id").alias("related_task_id"), F.col("activate_phase"))
    risks = (
        t.data_quality_issues.filter(
            severe("severity") & F.col("issue_status").isin("open", "in progress", "accepted risk")
        )
        .join(task_phase, "related_task_id", "left")
        .select(
            F.lit("data quality risk").alias("action_source"),
            F.col("data_quality_issue_id").alias("action_id"),
            F.coalesce(F.col("activate_phase"), F.lit("unassigned")).alias("activate_phase"),
            F.col("severity").alias("priority_or_severity"),
            F.col("issue_status").alias("action_status"),
            F.col("issue_description").alias("action_description"),
            ((F.col("severity") == "critical") & unresolved_issue()).alias("_hard"),
        )
    )
    rows = tasks.unionByName(requests).unionByName(risks)
    rank = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("priority_or_severity"))
    return (
        rows.withColumn("hard_blocker_flag", F.when(F.col("_hard"), 1).otherwise(0).cast("int"))
        .withColumn("_rank", F.when(rank > 0, rank))
        .orderBy(F.col("_rank").asc_nulls_last(), "action_source", "action_id")
        .select(*ACTION_COLUMNS, "hard_blocker_flag")
    )


def action_register(source, root: str | None = None) -> DataFrame:
    """Open go-live actions: incomplete critical pre-go-live tasks, open change
    requests and severe data quality risks, most severe first."""
    return actions_with_blockers(source, root).select(*ACTION_COLUMNS)


# Reference SQL (DuckDB) for the readiness views.
_PHASES_SQL = "(VALUES " + ", ".join(f"({i + 1}, '{p}')" for i, p in enumerate(PHASES)) + ") AS ph(seq, activate_phase)"

CHANGE_REQUEST_PHASE_SUMMARY_SQL = f"""
SELECT ph.activate_phase,
    CAST(count(cr.change_request_id) AS BIGINT) AS total_request_count,
    {", ".join(f"CAST(count(*) FILTER (WHERE cr.status = '{v}') AS BIGINT) AS {n}_request_count" for n, v in CR_STATUSES)},
    CAST(count(*) FILTER (WHERE cr.status IN ('submitted', 'under review', 'approved')) AS BIGINT)
        AS open_request_count,
    CAST(count(*) FILTER (WHERE cr.status IN ('submitted', 'under review', 'approved')
                          AND cr.priority IN ('high', 'critical')) AS BIGINT) AS high_critical_open_request_count
FROM {_PHASES_SQL} LEFT JOIN change_requests cr ON cr.activate_phase = ph.activate_phase
GROUP BY ph.seq, ph.activate_phase ORDER BY ph.seq"""

PROJECT_READINESS_SUMMARY_SQL = f"""WITH
tk AS (SELECT *, task_status = 'completed' AND completion_percent = 100 AS done FROM project_tasks
       WHERE activate_phase <> 'run'),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE done) AS done_n,
        count(*) FILTER (WHERE critical_flag = 1) AS crit,
        count(*) FILTER (WHERE critical_flag = 1 AND NOT done) AS crit_open,
        count(*) FILTER (WHERE critical_flag = 1 AND task_status IN ('blocked', 'delayed', 'cancelled')) AS blocking
      FROM tk),
c AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE status IN ('submitted', 'under review', 'approved')) AS open_n,
        count(*) FILTER (WHERE status IN ('submitted', 'under review', 'approved')
                         AND priority IN ('high', 'critical')) AS open_severe,
        count(*) FILTER (WHERE status IN ('submitted', 'under review', 'approved') AND priority = 'critical')
            AS open_critical
      FROM change_requests),
d AS (SELECT count(*) AS n, count(*) FILTER (WHERE issue_status <> 'cancelled') AS live,
        count(*) FILTER (WHERE issue_status = 'cancelled') AS cancelled,
        count(*) FILTER (WHERE issue_status IN ('open', 'in progress')) AS unresolved,
        count(*) FILTER (WHERE issue_status IN ('open', 'in progress') AND severity IN ('high', 'critical'))
            AS unresolved_severe,
        count(*) FILTER (WHERE issue_status IN ('open', 'in progress') AND severity = 'critical')
            AS unresolved_critical,
        count(*) FILTER (WHERE issue_status = 'resolved') AS resolved,
        count(*) FILTER (WHERE issue_status = 'accepted risk') AS risk,
        count(*) FILTER (WHERE issue_status = 'accepted risk' AND severity IN ('high', 'critical')) AS risk_severe
      FROM data_quality_issues)
SELECT CAST(t.n AS BIGINT) AS pre_go_live_task_count, CAST(t.done_n AS BIGINT) AS completed_pre_go_live_task_count,
    {rate_pct_sql("t.done_n", "t.n")} AS pre_go_live_task_completion_rate_pct,
    CAST(t.crit AS BIGINT) AS critical_pre_go_live_task_count,
    CAST(t.crit_open AS BIGINT) AS incomplete_critical_pre_go_live_task_count,
    CAST(t.blocking AS BIGINT) AS blocking_critical_pre_go_live_task_count,
    CAST(c.n AS BIGINT) AS total_change_request_count, CAST(c.open_n AS BIGINT) AS open_change_request_count,
    CAST(c.open_severe AS BIGINT) AS high_critical_open_change_request_count,
    CAST(c.open_critical AS BIGINT) AS critical_open_change_request_count,
    CAST(d.n AS BIGINT) AS total_data_quality_issue_count,
    CAST(d.live AS BIGINT) AS non_cancelled_data_quality_issue_count,
    CAST(d.cancelled AS BIGINT) AS cancelled_data_quality_issue_count,
    CAST(d.unresolved AS BIGINT) AS unresolved_data_quality_issue_count,
    CAST(d.unresolved_severe AS BIGINT) AS unresolved_high_critical_data_quality_issue_count,
    CAST(d.unresolved_critical AS BIGINT) AS unresolved_critical_data_quality_issue_count,
    CAST(d.resolved AS BIGINT) AS resolved_data_quality_issue_count,
    CAST(d.risk AS BIGINT) AS accepted_risk_data_quality_issue_count,
    CAST(d.risk_severe AS BIGINT) AS high_critical_accepted_risk_data_quality_issue_count,
    {rate_pct_sql("d.resolved", "d.live")} AS data_quality_resolution_rate_pct,
    {rate_pct_sql("d.resolved + d.risk", "d.live")} AS data_quality_disposition_rate_pct,
    CASE WHEN t.blocking > 0 OR c.open_critical > 0 OR d.unresolved_critical > 0 THEN 'not ready'
         WHEN t.crit_open > 0 OR c.open_severe > 0 OR d.unresolved_severe > 0 OR d.risk_severe > 0 THEN 'at risk'
         ELSE 'ready' END AS go_live_readiness_classification
FROM t, c, d"""

PHASE_WORKLOAD_SQL = f"""WITH
tk AS (SELECT activate_phase, count(*) AS n,
         count(*) FILTER (WHERE task_status = 'completed' AND completion_percent = 100) AS done,
         sum(CAST(completion_percent * 100 AS BIGINT)) AS pct_total,
         count(*) FILTER (WHERE critical_flag = 1
                          AND NOT (task_status = 'completed' AND completion_percent = 100)) AS crit_open
       FROM project_tasks GROUP BY activate_phase),
cr AS ({CHANGE_REQUEST_PHASE_SUMMARY_SQL.replace("ORDER BY ph.seq", "")}),
dq AS (SELECT t.activate_phase,
         count(*) FILTER (WHERE d.issue_status IN ('open', 'in progress')) AS unresolved,
         count(*) FILTER (WHERE d.issue_status IN ('open', 'in progress') AND d.severity IN ('high', 'critical'))
             AS unresolved_severe
       FROM data_quality_issues d JOIN project_tasks t ON t.task_id = d.related_task_id
       GROUP BY t.activate_phase)
SELECT ph.activate_phase, CAST(coalesce(tk.n, 0) AS BIGINT) AS task_count,
    CAST(coalesce(tk.done, 0) AS BIGINT) AS completed_task_count,
    {mean_1dp_sql("tk.pct_total", "tk.n", 100)} AS average_completion_pct,
    CAST(coalesce(tk.crit_open, 0) AS BIGINT) AS incomplete_critical_task_count,
    cr.total_request_count, cr.open_request_count, cr.high_critical_open_request_count,
    CAST(coalesce(dq.unresolved, 0) AS BIGINT) AS unresolved_dq_issue_count,
    CAST(coalesce(dq.unresolved_severe, 0) AS BIGINT) AS unresolved_high_critical_dq_issue_count
FROM {_PHASES_SQL} LEFT JOIN tk ON tk.activate_phase = ph.activate_phase
LEFT JOIN cr ON cr.activate_phase = ph.activate_phase
LEFT JOIN dq ON dq.activate_phase = ph.activate_phase
ORDER BY ph.seq"""

ACTION_REGISTER_SQL_CTE = """actions AS (
    SELECT 'critical task' AS action_source, task_id AS action_id, activate_phase,
        'critical' AS priority_or_severity, task_status AS action_status, task_name AS action_description,
        CASE WHEN task_status IN ('blocked', 'delayed', 'cancelled') THEN 1 ELSE 0 END AS hard_blocker_flag
    FROM project_tasks
    WHERE critical_flag = 1 AND activate_phase <> 'run'
      AND NOT (task_status = 'completed' AND completion_percent = 100)
    UNION ALL
    SELECT 'open change request', change_request_id, activate_phase, priority, status, change_title,
        CASE WHEN priority = 'critical' THEN 1 ELSE 0 END
    FROM change_requests WHERE status IN ('submitted', 'under review', 'approved')
    UNION ALL
    SELECT 'data quality risk', d.data_quality_issue_id, coalesce(t.activate_phase, 'unassigned'), d.severity,
        d.issue_status, d.issue_description,
        CASE WHEN d.severity = 'critical' AND d.issue_status IN ('open', 'in progress') THEN 1 ELSE 0 END
    FROM data_quality_issues d LEFT JOIN project_tasks t ON t.task_id = d.related_task_id
    WHERE d.severity IN ('high', 'critical') AND d.issue_status IN ('open', 'in progress', 'accepted risk')
)"""

ACTION_REGISTER_SQL = f"""WITH {ACTION_REGISTER_SQL_CTE}
SELECT {", ".join(ACTION_COLUMNS)} FROM actions"""
