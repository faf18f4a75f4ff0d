"""Extract the URL components used to group pages. A missing component yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.columns import ColumnOrName

# Matches an optional scheme and userinfo, the host, an optional port, and an optional first directory.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase hostname."""
    return F.nullif(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(""))


def extract_section(url: ColumnOrName) -> Column:
    """Return the first directory of the URL path."""
    return F.nullif(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))
