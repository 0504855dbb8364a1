"""SQL statements (DuckDB dialect) of the rows some named queries return, one file per
query. The test suite runs each file over the same source tables and compares."""

import re
from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def read(name: str) -> str:
    """The SQL text, with each ``{{other}}`` replaced by the query in other.sql as a
    parenthesised subquery."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(\n" + _strip_comments(read(m.group(1))) + "\n)", text)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
