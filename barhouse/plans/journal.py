"""Persistent record of stage progress for each run date."""

from datetime import date

from barhouse.storage.warehouse import Warehouse

STAGES = ("ingest", "load", "validate", "models", "tests", "summary")

DONE = "done"
BLOCKED = "blocked"
SKIPPED = "skipped"

_LAST_STARTED_PATH = "journal/last_started"


class Journal:
    """The state of one run date: its attempt count, and each stage's status and the attempt that set it."""

    def __init__(self, warehouse: Warehouse, run_date: date):
        self.run_date = run_date
        self._warehouse = warehouse
        self._document = warehouse.document(f"journal/{run_date}")
        state = self._document.load()
        self._starts: int = state.get("starts", 0)
        self._stages: dict[str, dict] = state.get("stages", {})

    @classmethod
    def unfinished(cls, warehouse: Warehouse) -> "Journal | None":
        """Return the journal of the most recently started run, if it has pending stages."""
        last_started = warehouse.document(_LAST_STARTED_PATH).load()
        journal = (
            cls(warehouse, date.fromisoformat(last_started["run_date"]))
            if last_started
            else None
        )
        return journal if journal and journal.pending else None

    @property
    def pending(self) -> list[str]:
        return [stage for stage in STAGES if stage not in self._stages]

    @property
    def published(self) -> bool:
        return all(self.status(stage) == DONE for stage in STAGES)

    def status(self, stage: str) -> str | None:
        return self._stages.get(stage, {}).get("status")

    def last_start(self, stage: str) -> int | None:
        return self._stages.get(stage, {}).get("start")

    def start_at(self, stage: str) -> None:
        """Record a new attempt, resetting `stage` and all later stages to pending."""
        self._starts += 1
        self._stages = {
            name: self._stages[name] for name in STAGES[: STAGES.index(stage)]
        }
        self._warehouse.document(_LAST_STARTED_PATH).save(
            {"run_date": self.run_date.isoformat()}
        )
        self._save()

    def finish(self, stage: str) -> None:
        self._stages[stage] = {"status": DONE, "start": self._starts}
        self._save()

    def block(self, stage: str) -> None:
        """End the run by marking `stage` as blocked and all later stages as skipped."""
        self._stages[stage] = {"status": BLOCKED, "start": self._starts}
        self._stages |= {name: {"status": SKIPPED} for name in self.pending}
        self._save()

    def _save(self) -> None:
        self._document.save({"starts": self._starts, "stages": self._stages})
