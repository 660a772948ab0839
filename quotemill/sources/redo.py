"""Redo log for crash recovery: changes are fully staged, applied, and replayed if interrupted."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from quotemill.sources.folders import Folder

log = logging.getLogger(__name__)

Step = Callable[[str], None]

_SAVED_MARKER = "_SAVED"
_APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class RedoLog:
    """A write-ahead log for one type of change. The `apply` callback must be idempotent."""

    folder: Folder
    apply: Step

    def run(self, stage: Step, initial_apply: Step | None = None) -> None:
        """Call `stage` to write a change to a new staging directory, then apply it.

        `initial_apply` is an optional, cheaper `apply` that may assume nothing was applied yet.
        """
        with self.folder.working_child(_SAVED_MARKER) as staging_dir:
            stage(staging_dir.path)
            staging_dir.mark(_SAVED_MARKER)
            (initial_apply or self.apply)(staging_dir.path)

    def resume(self) -> None:
        """Replay unfinished staged changes, leaving their staging directories in place."""
        for staging_dir in map(self.folder.child, self.folder.names()):
            markers = staging_dir.names()
            if _SAVED_MARKER in markers and _APPLIED_MARKER not in markers:
                log.warning("Finishing the interrupted change in %s", staging_dir.path)
                self.apply(staging_dir.path)
                staging_dir.mark(_APPLIED_MARKER)
