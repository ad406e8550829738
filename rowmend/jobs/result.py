"""Job result type and report logging."""

import json
import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger("rowmend")


class JobResult(NamedTuple):
    """A job's output table and a bounded-size report of metrics and previews."""

    table: DataFrame
    report: dict[str, Any]


def finalize_job(job_name: str, df: DataFrame, report: dict[str, Any]) -> JobResult:
    """Log a job's report, one entry per line, and return it with the output table."""
    for name, value in report.items():
        log.info(
            "%s %s: %s",
            job_name,
            name,
            json.dumps(value, ensure_ascii=False, default=str),
        )
    return JobResult(df, report)
