"""Words as runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes; ``bytes.split`` breaks at ASCII white space only."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for a null or blank text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(col, F.lit(WORD)), F.lit(0)).cast("long")
