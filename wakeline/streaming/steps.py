"""Track sync progress as a sequence of numbered steps."""

from __future__ import annotations

from typing import NamedTuple

from wakeline.location import Location


class Step(NamedTuple):
    """A sync step that applies micro-batch ``batch_id`` (no stream input if None) to the ``listed`` databases."""

    number: int
    batch_id: int | None
    listed: list[str]


class StepLog:
    """A write-ahead log of sync steps, so a restart completes an interrupted step with its original inputs.

    Steps are numbered independently of batches because some have no batch, such as loading a snapshot or adding
    databases while the stream is idle.
    """

    def __init__(self, location: Location):
        self._begun = location / "begun"
        self._ended = location / "ended"

    def _read(self, step_number: int) -> Step | None:
        return (
            Step(*self._begun.read_note(str(step_number))) if step_number >= 0 else None
        )

    def last(self) -> Step | None:
        return self._read(
            sum(name.endswith(".json") for name in self._begun.names()) - 1
        )

    def of_batch(self, batch_id: int) -> Step | None:
        """Return the step for a retried batch, if any. Only the most recent batch can be retried."""
        step = self.last()
        while step and step.batch_id is None:
            step = self._read(step.number - 1)
        return step if step and step.batch_id == batch_id else None

    def begin(self, batch_id: int | None, listed_dbs: list[str]) -> Step:
        last_step = self.last()
        step = Step(last_step.number + 1 if last_step else 0, batch_id, listed_dbs)
        self._begun.write_note(str(step.number), step)
        return step

    def joining(self, step: Step) -> set[str]:
        """Return the databases added since the previous step. Empty for the first step, which needs no backfill."""
        previous_step = self._read(step.number - 1)
        return set(step.listed) - set(previous_step.listed) if previous_step else set()

    def end(self, step: Step, rebuilt_dbs: list[str]) -> None:
        self._ended.write_note(str(step.number), rebuilt_dbs)

    def rebuilt_in(self, step_number: int) -> list[str] | None:
        """Return the databases that a step rebuilt from the journal, or None if the step has not completed."""
        return self._ended.read_note(str(step_number))

    def has_ended(self, step: Step) -> bool:
        return self.rebuilt_in(step.number) is not None
