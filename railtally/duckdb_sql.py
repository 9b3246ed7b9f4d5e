"""SQL twins of the jobs for DuckDB, used to test the Spark jobs against an independent engine.

Each `<query>.sql` file beside the operator code holds the final SELECT of one query; its first
line may name shared steps (`-- needs: a b`), files holding common table expressions such as
the station map. The input tables are expected as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "sources" / "sql",
            Path(__file__).parent / "streaming" / "sql"]

# Shared steps in the order later steps may refer to earlier ones.
SHARED_STEPS = ["station_map"]


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}


def twin_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    files = _files()
    out = {}
    for name, path in files.items():
        if name in SHARED_STEPS:
            continue
        text = path.read_text()
        first = text.splitlines()[0] if text else ""
        needs = first.split(":", 1)[1].split() if first.startswith("-- needs:") else []
        steps = [files[s].read_text().strip() for s in SHARED_STEPS if s in needs]
        body = "\n".join(line for line in text.splitlines() if not line.startswith("-- needs:"))
        out[name] = ("WITH " + ",\n".join(steps) + "\n" + body) if steps else body
    return out
