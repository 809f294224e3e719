"""Ingestion configuration: sources, table lists, credentials and target directories."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

MAX_SOURCES = 36

# Characters that allow path traversal, are invalid in Hadoop paths, or start an escape sequence.
_UNSAFE_IN_FOLDER = re.compile(r"[/\\:%\x00-\x1f\x7f]|^\.")


def folder_name(name: str) -> str:
    """Percent-encode ``name`` as one path segment. Safe names are unchanged, and distinct names never collide."""
    return _UNSAFE_IN_FOLDER.sub(lambda match: f"%{ord(match[0]):02X}", name) or "%"


def parse_table_list(entries: str | Iterable[str | None] | None) -> tuple[str, ...]:
    """Split entries on commas, strip whitespace, drop blanks and deduplicate, preserving order."""
    if entries is None or isinstance(entries, str):
        entries = [entries]
    names = (name.strip() for entry in entries if entry for name in entry.split(","))
    return tuple(dict.fromkeys(name for name in names if name))


@dataclass(frozen=True)
class Source:
    """Configuration for one source database.

    ``name`` is the logical name used in lineage, paths and the catalog; ``database``
    is the physical name. Empty ``tables`` selects all base tables. ``prefix`` replaces ``name``
    as the tables' parent directory, and may contain several path segments.
    """

    name: str
    database: str
    tables: tuple[str, ...] = ()
    prefix: str | None = None

    def folder(self, table: str) -> str:
        """Return the target directory for ``table``, relative to the lake root."""
        return "/".join(map(folder_name, self._levels(table)))

    def path(self, table: str) -> str:
        """Return the table's display path for reports, without the escaping applied by ``folder_name``."""
        return "/".join(self._levels(table)) + "/"

    def _levels(self, table: str) -> list[str]:
        return [
            *(self.prefix.strip("/").split("/") if self.prefix else [self.name]),
            table,
        ]


def validate_sources(sources: Sequence[Source]) -> None:
    """Raise ``ValueError`` if there are no sources, too many sources, or duplicate source names."""
    if not 1 <= len(sources) <= MAX_SOURCES:
        raise ValueError(
            f"a deployment has 1 to {MAX_SOURCES} sources, not {len(sources)}"
        )
    duplicates = sorted(
        name for name, count in Counter(s.name for s in sources).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"source names must be unique, but these repeat: {duplicates}")


@dataclass(frozen=True)
class Credentials:
    """Database credentials. Neither field appears in ``repr``, logs or error messages."""

    username: str = field(repr=False)
    password: str = field(repr=False)

    @classmethod
    def from_json(cls, secret: str) -> Credentials:
        """Parse ``username`` and ``password`` from a JSON secret, ignoring other keys."""
        try:
            values = json.loads(secret)
            return cls(str(values["username"]), str(values["password"]))
        except (ValueError, KeyError, TypeError):
            # Suppress exception chaining because the parser's error contains the secret.
            raise ValueError(
                "the secret must be a JSON object with username and password"
            ) from None
