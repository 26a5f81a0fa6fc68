"""DuckDB statements that state, independently of Spark, what the jobs
return.  Each `<job>.sql` is a final SELECT (optionally led by further
common table expressions) over the steps in `staged_orders_base.sql`; the
tables are the landed tables registered under their own names."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
BASE = "staged_orders_base"


def statement(name: str, folder: Path = HERE) -> str:
    """The full statement of one job, whose final SELECT is `<name>.sql` in
    `folder`, led by the shared staging steps."""
    base = "\n".join(l for l in (HERE / f"{BASE}.sql").read_text().splitlines() if not l.startswith("--"))
    tail = (folder / f"{name}.sql").read_text()
    return f"WITH {base}{'' if tail.lstrip().startswith(',') else chr(10)}{tail}"


def all_statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(HERE.glob("*.sql")) if p.stem != BASE}
