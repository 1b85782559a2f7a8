"""Text normalisation for feed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces (only the space character)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(" "))


def clean_callsign(c="callsign") -> Column:
    """Callsign without its padding; an empty result becomes NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))
