"""DuckDB statements that state what several queries return, used as
independent checks of the Spark jobs.

Each statement is a ``.sql`` file beside the job that computes it, written
against views named after the raw tables.  A header line
``-- uses: a, b`` names other statements whose results the file reads as
tables; :func:`sql_statement` inlines them as common table expressions.  A
line ``-- needs: t`` names a table the statement reads that is itself the
output of a job with no SQL statement (such as the change-points).
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)
_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)
_PACKAGES = ("strideline.plans",)


def _raw_text(name: str) -> str:
    for pkg in _PACKAGES:
        res = resources.files(pkg).joinpath(f"{name}.sql")
        if res.is_file():
            return res.read_text(encoding="utf-8")
    raise KeyError(name)


def available() -> list[str]:
    """Names of all statements shipped with the package."""
    names = []
    for pkg in _PACKAGES:
        for res in resources.files(pkg).iterdir():
            if res.name.endswith(".sql"):
                names.append(res.name[:-4])
    return sorted(names)


def needed_tables(name: str) -> list[str]:
    """Tables beyond the raw ones that the statement (or a dependency) reads,
    such as change-points computed by a job that SQL cannot state."""
    out: list[str] = []
    for n in [name, *_all_deps(name)]:
        m = _NEEDS.search(_raw_text(n))
        for t in (m.group(1).split(",") if m else []):
            if t.strip() not in out:
                out.append(t.strip())
    return out


def _all_deps(name: str) -> list[str]:
    seen: list[str] = []
    _ordered_deps(name, seen)
    return seen


def _deps(name: str) -> list[str]:
    m = _USES.search(_raw_text(name))
    return [d.strip() for d in m.group(1).split(",")] if m else []


def _ordered_deps(name: str, seen: list[str]) -> None:
    for d in _deps(name):
        if d not in seen:
            _ordered_deps(d, seen)
            seen.append(d)


def _body(name: str) -> str:
    return _raw_text(name).strip().rstrip(";")


def sql_statement(name: str) -> str:
    """The full DuckDB statement for ``name`` with its dependencies inlined."""
    deps: list[str] = []
    _ordered_deps(name, deps)
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name)}\n) AS result"
