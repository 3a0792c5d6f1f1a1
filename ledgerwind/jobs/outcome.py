"""Failure reporting for verification jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import equal_null, lit


class VerificationFailed(RuntimeError):
    """Raised when a job completes but its checks fail. ``report`` holds the full results."""

    def __init__(self, message: str, report: DataFrame) -> None:
        super().__init__(message)
        self.report = report


def require_all_passed(
    report: DataFrame, condition: Column | str, failure_message: str
) -> DataFrame:
    """Return ``report`` if ``condition`` is true for every row, otherwise raise ``VerificationFailed``."""
    if failure_count := report.filter(~equal_null(condition, lit(True))).count():
        raise VerificationFailed(f"{failure_count} {failure_message}", report)
    return report
