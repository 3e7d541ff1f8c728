"""Reference SQL of the reports whose result SQL can state, one ``<report>.sql`` file
per report, written for DuckDB over the tables registered as views under their names.

Reports of the experiment share the tables that ``experiment_tables.inc`` defines: a file
whose first line says that it continues it is put behind it.

The tests run each file against the same tables and compare it with the Spark report.
"""

from __future__ import annotations

from importlib import resources


CONTINUES = "-- Continues experiment_tables.inc\n"


def reference_sql() -> dict[str, str]:
    """``{report name: SQL}`` for every ``.sql`` file of this folder."""
    out, folder = {}, resources.files(__package__)
    shared = (folder / "experiment_tables.inc").read_text(encoding="utf-8")
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            text = f.read_text(encoding="utf-8")
            out[f.name[:-4]] = shared + text.removeprefix(CONTINUES) if text.startswith(CONTINUES) else text
    return out
