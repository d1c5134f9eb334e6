"""Reference SQL of the deterministic queries, for testing them on DuckDB.

Each query that has one is stated a second time in plain SQL, in a ``.sql``
file named after it beside its Spark code.  The SQL runs over the delivered
tables registered as views (``receipt_docs``, ``receipt_files``,
``leaver_counts``).  A file may start with ``-- uses: a, b`` to build on other
reference queries, which :func:`load` inlines as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = [_PACKAGE / "operators", _PACKAGE / "plans", _PACKAGE / "sources",
            _PACKAGE / "streaming"]


def _path(name: str) -> Path:
    for folder in _FOLDERS:
        candidate = folder / f"{name}.sql"
        if candidate.exists():
            return candidate
    raise KeyError(f"no reference SQL for {name!r}")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def names() -> list[str]:
    """Queries that have reference SQL (files starting with ``_`` are shared parts)."""
    return sorted({p.stem for folder in _FOLDERS for p in folder.glob("*.sql")
                   if not p.stem.startswith("_")})


def load(name: str) -> str:
    """The self-contained SQL text of ``name`` with its dependencies inlined."""
    order: list[str] = []

    def visit(query: str, trail: tuple[str, ...]) -> None:
        if query in order:
            return
        if query in trail:
            raise ValueError(f"circular reference SQL: {' -> '.join(trail + (query,))}")
        for dependency in _uses(_path(query).read_text()):
            visit(dependency, trail + (query,))
        order.append(query)

    visit(name, ())
    body = _path(name).read_text().strip().rstrip(";")
    if len(order) == 1:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_path(dep).read_text().strip().rstrip(';')}\n)"
                      for dep in order[:-1])
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
