"""JSON helpers for raw provider responses.

Responses are parsed with ``from_json`` into ``map<string,string>`` (objects)
and ``array<string>`` (arrays): a map tells a missing key from a JSON null,
and nested values stay as JSON text to be parsed one level further only
where needed. Values are typed afterwards with ``try_cast``, so numbers sent
as text are read like numbers and anything else becomes NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT = "map<string,string>"
_ARRAY = "array<string>"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def json_object(text: Column | str) -> Column:
    """The JSON object in ``text`` as a map of raw value texts, or NULL."""
    text = _c(text)
    return F.when(text.rlike(r"^\s*\{"), F.from_json(text, _OBJECT))


def json_array(text: Column | str) -> Column:
    """The JSON array in ``text`` as a list of raw element texts, or NULL."""
    text = _c(text)
    return F.when(text.rlike(r"^\s*\["), F.from_json(text, _ARRAY))


def number(text: Column | str) -> Column:
    """A double from a JSON number or numeric text; NULL otherwise.

    The form is checked first: a cast alone would also read ``12f`` or ``Infinity``.
    """
    text = _c(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def integral(text: Column | str) -> Column:
    """A long from an integral number or integer text; NULL otherwise."""
    value = _c(text)
    exact = value.try_cast("long")
    d = number(value)
    from_double = F.when((d == F.floor(d)) & (F.abs(d) < F.lit(9.0e18)), d.cast("long"))
    return F.coalesce(exact, from_double)


def lowered_keys(obj: Column | str) -> Column:
    return F.transform(F.map_keys(_c(obj)), lambda k: F.lower(k))


def has_keys(obj: Column | str, keys: list[str]) -> Column:
    """True when the object holds every key of ``keys`` (exact case), NULL values allowed."""
    obj = _c(obj)
    cond = F.lit(True)
    for key in keys:
        cond = cond & F.map_contains_key(obj, F.lit(key))
    return cond
