"""Reference SQL (DuckDB dialect) stating what each report and model returns.

Each file holds one statement, which may select from the operational tables
and from any other model or report by its name. The tests run them over the
same Parquet exports, registered as views under their export names, and compare
the result with the Spark job as a bag of rows.
"""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    """Names that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def _statement(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def reference_sql(name: str) -> str:
    """The statement of ``name``, preceded by those of the models that it selects from."""
    known, needed = set(available()), {}

    def visit(model: str) -> None:
        statement = _statement(model)
        for other in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
            if other in known and other not in needed:
                visit(other)
        needed[model] = statement

    visit(name)
    own = needed.pop(name)
    if not needed:
        return own
    models = ",\n".join(f"{model} AS (\n{statement}\n)" for model, statement in needed.items())
    return f"WITH {models}\nSELECT * FROM (\n{own}\n)"
