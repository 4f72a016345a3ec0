"""Reference SQL (DuckDB dialect) stating what the pipeline's queries return.

Each layer of the build is one file of common table expressions over the raw
tables (eligibility, claim_headers, claim_lines, remits, providers), written
independently of the Spark operators.  ``reference_sql(name)`` chains every
layer into one statement ending in that query's SELECT, so a test can run it
in DuckDB over the same raw tables and compare results with the Spark job.

``{fact where <condition>}`` in a file stands for the fact over only those rows of
the four feeds for which the condition holds.
"""

from __future__ import annotations

import re
from importlib import resources

LAYERS = ("staged", "histories", "latest", "remit_line_totals", "snapshot", "enrich_claim_lines",
          "claim_line_fact")
# Queries whose answer is a whole layer table.
LAYER_TABLES = (
    "stage_eligibility", "claim_header_history", "claim_line_history", "remit_history",
    "eligibility_history", "latest_claim_headers", "latest_claim_lines", "latest_remits",
    "latest_eligibility", "remit_line_totals", "eligibility_snapshot", "member_dimension",
    "enrich_claim_lines", "claim_line_fact",
)


def _read(name: str) -> str | None:
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def names() -> list[str]:
    """Queries that have reference SQL."""
    files = sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
    return sorted(set(LAYER_TABLES) | {n for n in files if n not in LAYERS})


def reference_sql(name: str) -> str:
    """One DuckDB statement computing query ``name`` from the raw tables."""
    body = _read(name) if name not in LAYERS else None
    if body is None:
        if name not in LAYER_TABLES:
            raise KeyError(name)
        body = f"SELECT * FROM {name}"
    return followed_by(body)


def followed_by(body: str) -> str:
    """One DuckDB statement: the layers' common table expressions, then ``body``, which may have its own."""
    ctes = ",\n".join(_read(layer).strip() for layer in LAYERS)

    def fact_over(part: re.Match) -> str:
        feeds = ",\n".join(f"{feed} AS (SELECT * FROM main.{feed} WHERE {part[1]})"
                           for feed in ("eligibility", "claim_headers", "claim_lines", "remits"))
        return f"(WITH {feeds},\n{ctes}\nSELECT * FROM claim_line_fact)"

    head = re.sub(r"\{fact where (.*?)\}", fact_over, body.lstrip(), flags=re.DOTALL)
    if head[:4].upper() == "WITH":
        # The query's own common table expressions follow the layers'.
        return f"WITH {ctes},\n{head[4:].lstrip()}"
    return f"WITH {ctes}\n{head}"
