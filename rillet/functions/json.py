"""JSON expressions: parse with a declared schema, detect malformed objects, encode rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OBJECT_START = r"^\s*\{"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _options(single_quotes: bool) -> dict[str, str]:
    """Parser options that take standard JSON only, but for quotes; ``NaN`` isn't a value."""
    return {"allowSingleQuotes": str(single_quotes).lower(), "allowNonNumericNumbers": "false"}


def is_complete_object(text, single_quotes: bool = False) -> Column:
    """True when the text is one JSON object and nothing else.

    Parsers stop after the first value. Only a complete one still parses both as the single element of an
    array and as a field with another one behind it.
    """
    t, options = _col(text), _options(single_quotes)
    alone = F.size(F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", options)) == 1
    closed = F.from_json(F.concat(F.lit('{"x":'), t, F.lit(',"end":1}')), "end int", options)["end"] == 1
    return F.coalesce(t.rlike(OBJECT_START) & alone & closed, F.lit(False))


def parse_object(text, ddl: str, single_quotes: bool = False) -> Column:
    """Parse a JSON object with a declared schema; null unless the text is a complete object.

    Each field is read as text and then cast, so a mistyped field is null and leaves the others alone.
    """
    fields = StructType.fromDDL(ddl).fields
    parsed = F.from_json(_col(text), ", ".join(f"`{f.name}` string" for f in fields), _options(single_quotes))
    typed = F.struct(*(parsed[f.name].try_cast(f.dataType).alias(f.name) for f in fields))
    return F.when(is_complete_object(text, single_quotes), typed)


def is_object(parsed) -> Column:
    """True when ``parsed`` (from ``parse_object``) came from a complete JSON object."""
    return _col(parsed).isNotNull()


def encode_row(*cols) -> Column:
    """Compact JSON object of the given columns, in order; null fields are left out."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))
