"""Versioned outputs with atomic commits.

Each write goes to a new folder `ROOT/v000001`, `ROOT/v000002`, ... and is committed when its
`_manifest.json` appears. Readers use the highest version with a manifest, so an interrupted job leaves either the
old result or the new one, never a mix. Nothing is deleted. Each root supports only one writer at a time.

A stream adds a version with every micro-batch. To keep lookups fast, versions from 100 onward are first indexed in a
tree of empty folders such as `ROOT/_versions/1/123/12345`, where three small directory listings find the latest.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from fundmill.sources.files import Folder

MANIFEST = "_manifest.json"

VERSIONS_DIR = "_versions"
FAN_OUT = 100


@dataclass
class Version:
    name: str
    uri: str
    manifest: dict[str, Any] = field(default_factory=dict)


def _iter_leaf_versions(root: Folder, folder: str, depth: int) -> Iterator[int]:
    for number in sorted(
        map(int, filter(str.isdecimal, root.names(folder))), reverse=True
    ):
        yield from (
            _iter_leaf_versions(root, f"{folder}/{number}", depth - 1)
            if depth
            else [number]
        )


def _version_numbers(root: Folder) -> Iterator[int]:
    """Yield version numbers, committed or not, highest first. The root is listed only once the index is exhausted."""
    yield from _iter_leaf_versions(root, VERSIONS_DIR, depth=2)
    yield from sorted(
        (int(name[1:]) for name in root.names() if re.fullmatch(r"v[0-9]{6,}", name)),
        reverse=True,
    )


def _version(root: Folder, number: int) -> Version:
    name = f"v{number:06d}"
    return Version(name, f"{root.uri}/{name}")


def current_version(root: Folder) -> Version | None:
    for number in _version_numbers(root):
        version = _version(root, number)
        if root.has(f"{version.name}/{MANIFEST}"):
            version.manifest = json.loads(root.read_text(f"{version.name}/{MANIFEST}"))
            return version
    return None


@contextmanager
def new_version(root: Folder) -> Iterator[Version]:
    """Yield the next version to write into, and publish it unless the block raises."""
    number = next(_version_numbers(root), 0) + 1
    if number >= FAN_OUT:
        root.create(
            f"{VERSIONS_DIR}/{number // FAN_OUT**2}/{number // FAN_OUT}/{number}"
        )
    version = _version(root, number)
    yield version
    root.write_text(f"{version.name}/{MANIFEST}", json.dumps(version.manifest))


class Progress:
    """A small checkpoint of completed work, used to resume an interrupted job."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)

    def read(self) -> dict[str, Any]:
        version = current_version(self.root)
        return version.manifest if version else {}

    def record(self, updates: dict[str, Any]) -> None:
        state = self.read()
        with new_version(self.root) as version:
            version.manifest = state | updates
