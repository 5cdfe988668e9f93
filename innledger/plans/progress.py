"""Track changes to a table's inputs since its last load.

Comparing all source keys with all stored keys shuffles the full history on every run. Stored
tables mostly grow by whole batches, so each load saves a bookmark per input and the next load
resumes from it. Bookmarks are only an optimization: if one is missing or stale, rows are reread
and deduplicated by key.
"""

from collections.abc import Iterable
from contextlib import suppress

from innledger.sources.tables import Increment, Table


class LoadProgress:
    """Compare the current input bookmarks with those saved by the last load of ``target``.

    Create it before reading the inputs, so that a batch arriving during the load is not missed.
    If no ``inputs`` are given, their state is unknown and everything is treated as changed.
    """

    def __init__(self, target: Table, inputs: Iterable[Table] = ()) -> None:
        self._target = target
        self._inputs = {table.spec.name: table for table in inputs}
        self._then = target.version().loaded_from
        self._now = {name: table.bookmark() for name, table in self._inputs.items()}

    def is_up_to_date(self) -> bool:
        return bool(self._now) and self._now == self._then

    def has_changed(self, name: str) -> bool:
        return name not in self._now or self._now[name] != self._then.get(name)

    def changed_only(self, *names: str) -> bool:
        """Return whether all inputs other than ``names`` are known to be unchanged."""
        return bool(self._now) and not any(
            map(self.has_changed, self._now.keys() - set(names))
        )

    def increment(self, name: str) -> Increment | None:
        """Return an input's old and new rows, or None if they cannot be distinguished."""
        if name in self._now and name in self._then:
            return self._inputs[name].since(self._then[name])
        return None

    def record(self) -> None:
        """Save the input bookmarks on the target, unless it already has a newer version."""
        if self._now != self._then:
            with suppress(FileExistsError):
                self._target.note_inputs(self._now)
