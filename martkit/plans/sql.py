"""Reference SQL kept beside the jobs it describes.

Each ``<name>.sql`` file in this package states, in plain SQL over the source
tables (``flights``, ``airlines``, ``airports``, ``landed_*``), what the job of
the same name returns. The statements use no Spark-specific syntax, so any SQL
engine holding the same tables can cross-check a job's output.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Views that other statements build on, defined by statements of the same name.
_SHARED_VIEWS = ("fact",)


def reference_sql(name: str) -> str:
    """The reference statement for ``name``, with any shared views it uses
    prepended as common table expressions."""
    body = (_HERE / f"{name}.sql").read_text()
    ctes = []
    for view in _SHARED_VIEWS:
        if view != name and f" {view} " in body.replace("\n", " ") + " ":
            ctes.append(f"{view} AS (\n{_strip(reference_sql(view))}\n)")
    text = _strip(body)
    if not ctes:
        return text
    if text[:4].upper() == "WITH":
        return f"WITH {', '.join(ctes)},\n{text[4:].lstrip()}"
    return f"WITH {', '.join(ctes)}\n{text}"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
