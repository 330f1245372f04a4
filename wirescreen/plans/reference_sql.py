"""Reference SQL for jobs whose result can be stated as a plain query.

Each ``sql/<job>.sql`` file computes, in portable SQL over the stored tables
(``wire_payments``, ``wire_events``, ``bank_directory``, ``screening_rules``),
what the job of the same name returns with its default parameters.  The test
suite runs them on an embedded SQL engine and compares the results with the
Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("wirescreen.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    return (resources.files("wirescreen.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: text(n) for n in names()}
