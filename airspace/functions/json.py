"""JSON helpers for the raw feeds.

The feeds are parsed with Spark's own JSON functions, which read the text in
the JVM.  ``get_json_object`` stops at the end of the first top-level value,
so a document is first checked whole by ``is_valid_json``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STATES_TYPE = "array<array<string>>"
ITEMS_TYPE = "array<string>"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# From a private range of Unicode, so that no feed uses it as text.
_MARK = "\ue000"
# Strings and everything else up to the next bare number, from where the last match ended.
_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def _numbers_as_text(c: Column) -> Column:
    """JSON text with every number turned into a marked string, which no parser rewrites."""
    return F.regexp_replace(c, _NUMBER, f'$1"{_MARK}$2"')


# Characters JSON allows around a document.
JSON_WHITESPACE = " \t\n\r"


def _stripped(c: Column) -> Column:
    return F.btrim(c, F.lit(JSON_WHITESPACE))


def first_char(c) -> Column:
    """The first character of the document, after JSON whitespace."""
    return F.substring(_stripped(_c(c)), 1, 1)


def is_valid_json(c) -> Column:
    """The text is exactly one complete, well-formed JSON document.

    In an array with a mark behind it, a single valid document leaves the mark
    in second place.  A second document or a stray closing bracket moves it,
    and a malformed one ends the reading before it.  NULL text is not valid.
    """
    marked = F.concat(F.lit("["), _c(c), F.lit(f',"{_MARK}"]'))
    return F.coalesce(F.get_json_object(marked, "$[1]") == _MARK, F.lit(False))


def is_json_object(c) -> Column:
    """The text is one complete JSON object."""
    c = _c(c)
    return is_valid_json(c) & (first_char(c) == "{")


def member_text(c, field: str) -> Column:
    """Text of a top-level member of a valid document, NULL if absent or invalid.

    A member that is itself a JSON string is returned unquoted, so a list
    sent as a string reads the same as the list.
    """
    c = _c(c)
    return F.when(is_valid_json(c), F.get_json_object(c, f"$.{field}"))


def member_json(c, path: str) -> Column:
    """JSON text at ``path`` (such as ``$.time``) of a valid document; strings keep their quotes.

    NULL for a member that is absent or null.  Taken from the document's own
    text, so a member may be as long as the document.
    """
    c = _c(c)
    # Behind a wildcard, Spark returns JSON texts instead of bare strings.
    found = F.get_json_object(F.concat(F.lit("["), c, F.lit("]")), path.replace("$", "$[*]", 1))
    return F.when(is_valid_json(c), found)


def parse_states(c) -> Column:
    """The ``states`` member as a list of vectors of text, NULL when it is not one.

    Each slot keeps the text as sent: ``true`` or ``false``, NULL for JSON
    null, and numbers with their value; see ``parse_states_as_written``.  A
    scalar element voids the list.
    """
    return F.from_json(member_text(c, "states"), STATES_TYPE)


def parse_states_as_written(c) -> Column:
    """``parse_states`` with every number exactly as sent, such as ``2.50`` or ``1e3``.

    Costs two more passes over the text than reading numbers by value.
    """
    c = _c(c)
    # A list sent as a string shows its numbers only once it is taken out.
    states = _numbers_as_text(F.get_json_object(_numbers_as_text(c), "$.states"))
    restored = f'"?{_MARK}([0-9.eE+-]+)"?'
    vectors = F.from_json(F.when(is_valid_json(c), states), STATES_TYPE)
    return F.transform(vectors, lambda v: F.transform(v, lambda x: F.when(F.contains(x, F.lit(_MARK)), F.regexp_replace(x, restored, "$1")).otherwise(x)))


def parse_items(c) -> Column:
    """The ``items`` member as a list of raw JSON texts, NULL when it is not a list.

    A list sent as a string is not a list here.
    """
    return F.from_json(member_json(c, "$.items"), ITEMS_TYPE)


def whole_number(c) -> Column:
    """The JSON text of a member read as a whole number; NULL otherwise.

    Accepts integers and integral decimals or doubles; strings, booleans and
    fractions give NULL.
    """
    text = _c(c)
    num = text.try_cast("double")
    numeric = text.rlike("^-?[0-9]")
    integral = numeric & (num == F.floor(num)) & ~F.isnan(num) & (F.abs(num) < F.lit(9.0e18))
    return F.when(integral, F.coalesce(text.try_cast("bigint"), num.cast("bigint")))
