"""A queryable load log: one row per step with status, rows, seconds and error text."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "step_no int, table_name string, status string, rows_loaded long, seconds double, error string"


@dataclass
class LoadLog:
    """Collects step results while a batch runs; each step is one row, so the log stays tiny."""

    steps: list[tuple] = field(default_factory=list)
    started: float = field(default_factory=time.monotonic)

    def record(self, table: str, status: str, rows: int, seconds: float, error: str | None = None) -> None:
        self.steps.append((len(self.steps) + 1, table, status, int(rows), max(0.0, float(seconds)), error))

    def total(self) -> None:
        rows = sum(s[3] for s in self.steps)
        self.steps.append((len(self.steps) + 1, "TOTAL", "OK" if all(s[2] == "OK" for s in self.steps) else "FAILED",
                           rows, max(0.0, time.monotonic() - self.started), None))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.steps, LOG_SCHEMA)
