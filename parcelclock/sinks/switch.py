"""Crash-safe replacement of a table's data files with staged files.

A switch writes a manifest of each partition's old and new files before moving any of them. Moves are
idempotent, so the next caller to open the table completes an interrupted switch. A marker in each
partition detects intervening writes: an append preserves the marker, and its files are kept alongside
the new ones, while an overwrite removes the marker, so recovery skips that partition.

Old files are not deleted. They remain under the switch's directory until a retention policy removes them.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from parcelclock.paths import SharedPath
from parcelclock.session import run_concurrently

FilesByDay = Mapping[str, Sequence[str]]

# Spark's readers ignore names that start with an underscore.
_SWITCHES = "_switches"
_RECORD, _SETTLED = "record.json", "settled"


def list_data_files(table: SharedPath) -> dict[str, list[str]]:
    """List a table's data file names, grouped by partition directory name."""
    files = defaultdict(list)
    if table.exists():
        for uri in table.spark.read.format("binaryFile").load(str(table)).inputFiles():
            partition, name = unquote(uri).split("/")[-2:]
            files[partition].append(name)
    if unexpected_dirs := [
        partition for partition in files if not partition.startswith("dt=")
    ]:
        raise ValueError(
            f"{table} is not partitioned by dt alone: it has files in {unexpected_dirs[0]}"
        )
    return dict(files)


class FileSwitch:
    """A single recoverable swap of a table's data files."""

    def __init__(self, table: SharedPath, name: str | None = None):
        self.table = table
        self.folder = table / _SWITCHES / (name or uuid.uuid4().hex)
        self._marker = f"_switching-{self.folder.name}"

    @property
    def beside(self) -> SharedPath:
        """The staging directory for new files, hidden from the table's readers."""
        return self.folder / "new"

    def run(self, old_files: FilesByDay, source: SharedPath) -> None:
        """Archive ``old_files`` and move in all data files from the table at ``source``."""
        manifest = {
            "old": old_files,
            "new": list_data_files(source),
            "source": str(source),
        }
        markers = [
            self.table / partition / self._marker
            for partition in {*old_files, *manifest["new"]}
        ]
        run_concurrently(self.table.spark, [marker.write_text for marker in markers])
        temp_path = self.folder / f"{_RECORD}.draft"
        temp_path.write_text(json.dumps(manifest))
        temp_path.move_to(self.folder / _RECORD)
        self.finish()

    def finish(self) -> None:
        """Apply the manifest's pending moves and mark the switch as complete."""
        manifest = json.loads((self.folder / _RECORD).read_text())
        old_files = manifest["old"]
        new_files = manifest["new"]
        source = SharedPath(self.table.spark, manifest["source"])
        actions = [
            partial(
                self._finish_day,
                partition,
                old_files.get(partition, []),
                new_files.get(partition, []),
                source,
            )
            for partition in {*old_files, *new_files}
        ]
        run_concurrently(self.table.spark, actions)
        (self.folder / _SETTLED).write_text()

    def _finish_day(
        self,
        partition: str,
        old_files: list[str],
        new_files: list[str],
        source: SharedPath,
    ) -> None:
        partition_dir = self.table / partition
        archive_dir = self.folder / "retired"
        if not (partition_dir / self._marker).exists():
            return
        for name in old_files:
            (partition_dir / name).move_to(archive_dir / f"{partition}-{name}")
        for name in new_files:
            (source / partition / name).move_to(partition_dir / name)
        (partition_dir / self._marker).move_to(archive_dir / f"{partition}-done")


def recover_interrupted_switches(table: SharedPath) -> None:
    """Roll interrupted switches forward, bringing the table to its last committed state."""
    switches_dir = table / _SWITCHES
    for name in set(switches_dir.folders_with(_RECORD)) - set(
        switches_dir.folders_with(_SETTLED)
    ):
        FileSwitch(table, name).finish()


def list_completed_switches(table: SharedPath) -> list[SharedPath]:
    """List completed switch directories, which hold no live data and are safe to expire."""
    return [
        table / _SWITCHES / name for name in (table / _SWITCHES).folders_with(_SETTLED)
    ]
