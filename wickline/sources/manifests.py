"""Numbered manifests that list the folders making up a table.

Writing a manifest commits a change. A hint file points to a recent manifest, so opening a table needs no directory
listing, however many commits it has.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from wickline.sources import folders


class Segment(NamedTuple):
    """The output of one write: its folder, its operation type (``kind``) and its active partitions."""

    folder: str
    kind: str
    partitions: list[str]
    whole: bool = True


class Manifest(NamedTuple):
    """A table snapshot: its ``segments``, oldest first, the last ``written`` segment, and job metadata in ``notes``."""

    number: int = 0
    segments: tuple[Segment, ...] = ()
    written: Segment | None = None
    notes: dict | None = None


@dataclass(frozen=True)
class ManifestStore:
    spark: SparkSession
    folder: str

    def path(self, number: int) -> str:
        return f"{self.folder}/{number}.json"

    def read(self, number: int) -> Manifest | None:
        text = folders.read_text(self.spark, self.path(number))
        if text is None:
            return None
        data = json.loads(text)
        segments = tuple(Segment(*segment) for segment in data["segments"])
        return Manifest(number, segments, Segment(*data["written"]), data["notes"])

    def latest(self) -> Manifest:
        hint = folders.read_text(self.spark, f"{self.folder}/hint") or ""
        manifest = self.read(int(hint)) if hint.isdigit() else None
        if manifest is None:
            names = (
                path.rpartition("/")[2]
                for path in folders.glob_paths(self.spark, self.folder, "[0-9]*.json")
            )
            manifest = self.read(
                max((int(name.removesuffix(".json")) for name in names), default=0)
            )
        while manifest and (next_manifest := self.read(manifest.number + 1)):
            manifest = next_manifest
        return manifest or Manifest(notes={})

    def commit(self, manifest: Manifest) -> None:
        folders.write_text_atomically(
            self.spark, self.path(manifest.number), json.dumps(manifest._asdict())
        )
        folders.write_text(self.spark, f"{self.folder}/hint", str(manifest.number))
