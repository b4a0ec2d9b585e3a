"""Persistent state of a panel run: its year range, attempt logs and completion markers."""

import json
import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from rollbook.sources.exports import MissingOutputError
from rollbook.sources.files import (
    exists,
    list_names,
    publish_text,
    read_text,
    write_text,
)
from rollbook.years import Years

log = logging.getLogger(__name__)


class RangeMismatchError(ValueError):
    """The working directory holds a run over a different year range, so ids would not match."""


class RunLedger:
    """Tracks progress in a working directory. An output is committed only once recorded here."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self._spark = spark
        self._folder = f"{work_dir}/run"

    def begin_attempt(self, start_year: int, end_year: int) -> "Attempt":
        path = f"{self._folder}/range.json"
        requested_range = [start_year, end_year]
        if not exists(self._spark, path):
            publish_text(self._spark, path, json.dumps(requested_range))
        elif (
            stored_range := json.loads(read_text(self._spark, path))
        ) != requested_range:
            raise RangeMismatchError(
                f"this folder holds a run over {stored_range}, not over {requested_range}"
            )
        number = len(list_names(self._spark, f"{self._folder}/logs")) + 1
        return Attempt(
            self._spark, number, f"{self._folder}/logs/attempt-{number:04d}.jsonl"
        )

    def year_range(self) -> tuple[int, int]:
        """Return the first and last year of the run in this directory."""
        if not exists(self._spark, path := f"{self._folder}/range.json"):
            raise MissingOutputError(f"there is no run in {self._folder}")
        return tuple(json.loads(read_text(self._spark, path)))

    def is_finished(self, step: int | str) -> bool:
        return str(step) in self._finished()

    def mark_finished(self, step: int | str, attempt: "Attempt") -> None:
        marker_name = f"{step}.{attempt.number:04d}.done"
        publish_text(self._spark, f"{self._folder}/finished/{marker_name}", _now())

    def published_years(self) -> dict[int, int]:
        """Map each published year to the number of the attempt that published it."""
        return {
            int(step): number
            for step, number in self._finished().items()
            if step.isdigit()
        }

    def _finished(self) -> dict[str, int]:
        """Map each completed step to its attempt number.

        Markers are append-only; a step's last marker in filename order determines its status.
        """
        markers = (
            name.split(".")
            for name in list_names(self._spark, f"{self._folder}/finished")
        )
        latest = {step: (int(number), status) for step, number, status in markers}
        return {
            step: number
            for step, (number, status) in latest.items()
            if status == "done"
        }


class Attempt:
    """A single run attempt, which logs its stages in JSON Lines format."""

    def __init__(self, spark: SparkSession, number: int, log_path: str):
        self.number = number
        self._spark = spark
        self._log_path = log_path
        self._lines: list[str] = []
        self._lock = threading.Lock()
        self._record(stage="run", status="started")

    @contextmanager
    def stage(self, name: str, years: Years) -> Iterator[None]:
        """Log the outcome of the enclosed block. Exceptions are logged and re-raised."""
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            self._record(
                stage=name, years=list(years), status="failed", error=str(error)
            )
            raise
        elapsed_seconds = round(time.monotonic() - start_time, 1)
        self._record(
            stage=name, years=list(years), status="done", seconds=elapsed_seconds
        )

    def _record(self, **entry) -> None:
        line = json.dumps({"at": _now(), **entry})
        log.info(line)
        # Object stores don't support appends, so rewrite the whole log each time.
        with self._lock:
            self._lines.append(line + "\n")
            write_text(self._spark, self._log_path, "".join(self._lines))


def _now() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="seconds")
