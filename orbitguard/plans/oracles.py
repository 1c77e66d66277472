"""DuckDB statements of the queries whose result plain SQL can state.

Each statement runs over views named like the landed tables. They are test
references for the Spark jobs, kept beside the operators they describe.
"""

from __future__ import annotations

from orbitguard.operators import summaries_sql as q


def statements() -> dict[str, str]:
    return dict(q.STATEMENTS)
