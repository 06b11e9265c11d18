"""DuckDB reference queries for the jobs, not optimized for scale.

The tests compare each job with the SQL file of the same name. ``{{name}}`` includes another file,
and input tables must be registered as views under their own names.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the SQL file ``name`` and recursively expand its includes."""
    text = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", text)


def has_sql(name: str) -> bool:
    return files(__package__).joinpath(f"{name}.sql").is_file()
