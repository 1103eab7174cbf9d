"""Go-live readiness reports drawn from the one-row readiness summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.readiness import (
    PROJECT_READINESS_SUMMARY_SQL,
    READINESS_COLUMNS,
    action_register,
    phase_workload,
    project_readiness_summary,
)

SCORECARD_COLUMNS = (
    "pre_go_live_task_count",
    "completed_pre_go_live_task_count",
    "pre_go_live_task_completion_rate_pct",
    "incomplete_critical_pre_go_live_task_count",
    "blocking_critical_pre_go_live_task_count",
    "open_change_request_count",
    "high_critical_open_change_request_count",
    "unresolved_high_critical_data_quality_issue_count",
    "data_quality_resolution_rate_pct",
    "data_quality_disposition_rate_pct",
    "go_live_readiness_classification",
)


def readiness_scorecard(source, root: str | None = None) -> DataFrame:
    """Eleven-figure go-live scorecard."""
    return project_readiness_summary(source, root).select(*SCORECARD_COLUMNS)


def readiness_headline(source, root: str | None = None) -> DataFrame:
    """One row: pre-go-live tasks, completed, open change requests, severe
    unresolved issues and the readiness class."""
    return project_readiness_summary(source, root).select(
        "pre_go_live_task_count",
        "completed_pre_go_live_task_count",
        "open_change_request_count",
        F.col("unresolved_high_critical_data_quality_issue_count").alias("unresolved_high_critical_dq_issue_count"),
        "go_live_readiness_classification",
    )


READINESS_SCORECARD_SQL = f"""WITH s AS ({PROJECT_READINESS_SUMMARY_SQL})
SELECT {", ".join(SCORECARD_COLUMNS)} FROM s"""

READINESS_HEADLINE_SQL = f"""WITH s AS ({PROJECT_READINESS_SUMMARY_SQL})
SELECT pre_go_live_task_count, completed_pre_go_live_task_count, open_change_request_count,
    unresolved_high_critical_data_quality_issue_count AS unresolved_high_critical_dq_issue_count,
    go_live_readiness_classification
FROM s"""

__all__ = [
    "READINESS_COLUMNS",
    "action_register",
    "phase_workload",
    "project_readiness_summary",
    "readiness_headline",
    "readiness_scorecard",
]
