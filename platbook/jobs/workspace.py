"""Directory layout of the stage outputs."""

import hashlib
from dataclasses import dataclass


@dataclass(frozen=True)
class Workspace:
    """Paths within an output directory."""

    out_dir: str

    @property
    def staged(self) -> str:
        """Path of the table store holding the record tables, ZIP catalog, archive ledger and rejected lines."""
        return self._path("staged")

    def selection(self, selection_key: str) -> str:
        """Return the table store path for the field selection identified by ``selection_key``."""
        return self._path(
            f"staged-fields-{hashlib.sha256(selection_key.encode()).hexdigest()[:12]}"
        )

    @property
    def worklist(self) -> str:
        """Path of the default work list."""
        return self._path("worklist.csv")

    @property
    def slices(self) -> str:
        return self._path("slices")

    @property
    def csv(self) -> str:
        return self._path("csv")

    @property
    def progress(self) -> str:
        """Directory for the completion markers written by a full pipeline run."""
        return self._path("progress")

    def _path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"
