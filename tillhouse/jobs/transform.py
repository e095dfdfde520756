"""Build silver, gold and the data quality report as stages of a named, resumable run."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.publish import (
    GOLD_TABLES,
    SILVER_TABLES,
    publish_gold,
    publish_silver,
)
from tillhouse.jobs.validate import SCORECARD, backfill_check_log, score_loads
from tillhouse.operators.frames import count_table_rows, union_all
from tillhouse.sources import files
from tillhouse.sources.lake import Lake, Table
from tillhouse.sources.raw import Tables

STAGES = ("silver", "gold", "report")


class _Stage(NamedTuple):
    work: Callable[[], None]
    tables: dict[str, Table]


class TransformRun:
    """A resumable run, checkpointed under ``runs/<name>``. Stages exchange data only through persisted tables."""

    def __init__(self, lake: Lake, raw: Tables, name: str):
        self.lake = lake
        self.name = name

        def publish_quality_report() -> None:
            backfill_check_log(lake, raw)
            score_loads(lake)

        self._stages = {
            "silver": _Stage(
                lambda: publish_silver(lake, raw),
                {name: lake.silver(name) for name in SILVER_TABLES},
            ),
            "gold": _Stage(
                lambda: publish_gold(lake),
                {name: lake.gold(name) for name in GOLD_TABLES},
            ),
            "report": _Stage(publish_quality_report, {SCORECARD: lake.log(SCORECARD)}),
        }

    def start(self, until: str = STAGES[-1]) -> None:
        """Start a new attempt, running from the first unfinished stage through ``until`` (inclusive).

        If a stage fails, ``failure-<attempt>.json`` is written for monitoring and the exception is re-raised.
        """
        filenames = files.list_names(self.lake.spark, self.lake.path("runs", self.name))
        attempt = 1 + sum(filename.startswith("attempt-") for filename in filenames)
        self._write(f"attempt-{attempt}", {"until": until})
        for stage in STAGES[len(self.finished()) : STAGES.index(until) + 1]:
            self._write(stage, {"attempt": attempt, "finished": False})
            try:
                self._stages[stage].work()
            except Exception as error:
                self._write(
                    f"failure-{attempt}",
                    {"run": self.name, "stage": stage, "error": str(error)},
                )
                raise
            self._write(stage, {"attempt": attempt, "finished": True})

    def finished(self) -> dict[str, int]:
        """Map each finished stage to the attempt that completed it, stopping at the first unfinished stage.

        A stage also counts as unfinished if any of its tables is incomplete or an upstream stage has since been rerun.
        """
        attempts = {}
        for stage in STAGES:
            checkpoint = files.read_metadata(self.lake.spark, self._path(stage))
            is_current = (
                checkpoint
                and checkpoint["finished"]
                and checkpoint["attempt"] >= max(attempts.values(), default=0)
            )
            if not (
                is_current
                and all(
                    table.is_complete() for table in self._stages[stage].tables.values()
                )
            ):
                break
            attempts[stage] = checkpoint["attempt"]
        return attempts

    def summary(self) -> DataFrame:
        """Return the current row count of each table in the finished stages, and the attempt that wrote it."""

        def summarize_stage(stage: str, attempt: int) -> DataFrame:
            tables = {
                name: table.read() for name, table in self._stages[stage].tables.items()
            }
            counts = count_table_rows(tables, "table_name", "row_count")
            return counts.select(
                F.lit(stage).alias("stage"), "*", F.lit(attempt).alias("attempt")
            )

        return union_all(
            summarize_stage(stage, attempt)
            for stage, attempt in self.finished().items()
        )

    def _path(self, file_stem: str) -> str:
        return self.lake.path("runs", self.name, f"{file_stem}.json")

    def _write(self, file_stem: str, content: dict) -> None:
        files.write_note(self.lake.spark, self._path(file_stem), content)
