"""Track a run's completed steps so that it can resume after an interruption."""

import logging
import time
from collections.abc import Callable
from typing import Any

from groovelake.sinks.lake import Lake

log = logging.getLogger(__name__)

_SUMMARY_FILE = "summary.json"


class RunJournal:
    """Resumes the latest run of `name` if it never reached `finish`, and begins a new run otherwise."""

    def __init__(self, lake: Lake, name: str):
        runs_dir = lake.root / "runs" / name
        previous_runs = runs_dir.names("run-")
        interrupted = (
            previous_runs
            and not (runs_dir / previous_runs[-1] / _SUMMARY_FILE).exists()
        )
        self.folder = runs_dir / (
            previous_runs[-1] if interrupted else f"run-{len(previous_runs) + 1:06d}"
        )
        self._started = time.monotonic()

    def step(self, name: str, action: Callable[[], object]) -> dict[str, Any]:
        """Run `action` unless the step already completed in this run. An integer result is recorded as `row_count`."""
        step_file = f"{name}.json"
        if not (self.folder / step_file).exists():
            start_time = time.monotonic()
            result = action()
            row_count = result if isinstance(result, int) else None
            seconds = round(time.monotonic() - start_time, 3)
            self.folder.write_record(
                step_file, {"status": "ok", "row_count": row_count, "seconds": seconds}
            )
        return self.folder.read_record(step_file)

    def attempt(self, name: str, action: Callable[[], object]) -> dict[str, Any]:
        """Like `step`, but log and return a failure instead of raising, so that the remaining steps can still run."""
        try:
            return self.step(name, action)
        except Exception as error:
            log.exception("%s failed", name)
            return {"status": "failed", "row_count": None, "error": str(error)}

    def finish(self, **summary: object) -> None:
        """Mark the run complete by writing its summary and the elapsed seconds since it was last started."""
        self.folder.write_record(
            _SUMMARY_FILE,
            {**summary, "seconds": round(time.monotonic() - self._started, 3)},
        )
