"""DuckDB statements that state what some queries return, for cross-checking.

Each ``<name>.sql`` file lives beside the module that computes ``name`` and
reads the raw tables as views named after them. A ``{other}`` placeholder is
replaced by the statement of ``other.sql`` (or of the shared fragment
``_other.sql``) in parentheses, so derived statements share one definition of,
for example, a typed reading.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("cragpulse.sources", "cragpulse.operators", "cragpulse.plans")
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")
# Short names for statements used as building blocks.
_ALIASES = {"readings": "load_history"}


def _files() -> dict[str, str]:
    found = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def _expand(text: str, files: dict[str, str], depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("statement fragments nest too deeply")

    def sub(m: re.Match) -> str:
        name = _ALIASES.get(m.group(1), m.group(1))
        body = files.get(name, files.get(f"_{name}"))
        if body is None:
            return m.group(0)
        return "(" + _expand(body, files, depth + 1) + ")"

    return _PLACEHOLDER.sub(sub, text)


def load(name: str) -> str:
    """The statement for ``name`` with shared fragments expanded."""
    files = _files()
    return _expand(files[name], files)


def all_queries() -> dict[str, str]:
    """Every query statement (fragments starting with ``_`` are not queries)."""
    return {name: load(name) for name in sorted(_files()) if not name.startswith("_")}
