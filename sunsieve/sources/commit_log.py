"""Commit log of numbered JSON files that track the Parquet folders of each warehouse table."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from sunsieve.sources.small_files import SmallFiles


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed while a step was running."""


@dataclass
class Commit:
    """Snapshot after a step: table folders, ID high-water marks, and output paths and schemas."""

    number: int = 0
    step: str = ""
    paths: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    outputs: dict[str, tuple[str, str]] = field(default_factory=dict)

    def followed_by(self, step: str) -> "Commit":
        """Create the next commit with the same table paths and high-water marks."""
        return Commit(self.number + 1, step, dict(self.paths), dict(self.marks))


class CommitLog:
    """Commits numbered from 1. Streaming adds one per batch, so the log folder is never listed."""

    def __init__(self, files: SmallFiles, root: str):
        self._files = files
        self._root = root

    def _path(self, number: int) -> str:
        return f"{self._root}/commits/{number:010d}.json"

    def _is_free(self, number: int) -> bool:
        return not self._files.exists(self._path(number))

    def _read(self, number: int) -> Commit:
        if self._is_free(number):
            return Commit()
        return Commit(**json.loads(self._files.read(self._path(number))))

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return self._read(bisect_left(range(1, upper_bound), True, key=self._is_free))

    def find(self, step: str) -> Commit | None:
        """Return the commit for ``step``, or None if no publish attempt succeeded."""
        attempts = map(int, self._files.names(f"{self._root}/steps/{step}"))
        return next(
            (commit for commit in map(self._read, attempts) if commit.step == step),
            None,
        )

    def publish(self, commit: Commit) -> None:
        """Record the publish attempt, then write the commit file."""
        if not self._is_free(commit.number):
            raise ConcurrentWriteError(
                f"{self._root} changed during {commit.step}; run it again"
            )
        self._files.make_folder(f"{self._root}/steps/{commit.step}/{commit.number}")
        self._files.create(
            self._path(commit.number), json.dumps(asdict(commit), indent=1)
        )
