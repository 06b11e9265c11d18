"""Column expressions for parsing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.columns import ascii_lower, or_empty

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str = "url") -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(or_empty(url), _HOST_PATH_PATTERN, 1))


def url_path(url: Column | str = "url") -> Column:
    """Extract the path, excluding the query string and fragment; empty if absent."""
    return F.regexp_extract(or_empty(url), _HOST_PATH_PATTERN, 2)
