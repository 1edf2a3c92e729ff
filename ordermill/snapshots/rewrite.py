"""Atomically replace multiple folders and files in an output root using a write-ahead journal."""

from collections.abc import Sequence

from ordermill.sources.storage import Folder

_JOURNAL = "_journal.json"
_APPLIED_JOURNAL = "_applied.json"

# A file or subfolder of a run folder, as (run folder name, child name).
Entry = tuple[str, str]


class Rewrite:
    """A journaled rewrite. New versions are written under ``staged`` and are committed once the journal lists them.

    They are then swapped in using only renames, each of which is safe to retry. Both versions exist until the swap
    completes, so an interruption at any point loses no data.
    """

    def __init__(self, root: Folder):
        self._root, self._work = root, root / "_staging"
        self.staged, self._retired = self._work / "new", self._work / "old"

    def commit(self, entries: Sequence[Entry]) -> None:
        """Replace the entries with their staged versions, removing any entry that has no staged version."""
        if entries:
            self._work.write_note(_JOURNAL, {"folders": list(entries)})
        self.finish()

    def committed(self) -> list[Entry]:
        """Return the entries of a rewrite that is committed but not yet fully applied."""
        journal = self._work.read_note(_JOURNAL)
        return [(run, name) for run, name in journal["folders"]] if journal else []

    def outdated(self) -> list[Entry]:
        """Return the committed entries whose old version is still at the live path."""
        return [
            (run, name)
            for run, name in self.committed()
            if not (self._retired / run / name).exists()
        ]

    def finish(self) -> None:
        """Complete a committed swap, or clear uncommitted data out of staging. Safe to call from any later run."""
        if entries := self.committed():
            for run, name in entries:
                live, backup, staged = (
                    parent / run / name
                    for parent in (self._root, self._retired, self.staged)
                )
                if not backup.exists():
                    live.move_to(backup)
                if staged.exists():
                    staged.move_to(live)
            (self._work / _JOURNAL).move_to(self._work / _APPLIED_JOURNAL)
        self._work.vacate()
