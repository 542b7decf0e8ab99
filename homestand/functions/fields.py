"""Strict parsing of CSV lines into fields.

Spark's CSV reader silently repairs stray quotes, which can shift a name into a score column. These
expressions are strict instead: a field must either contain no double quotes or be fully quoted, with inner
quotes doubled. All repeated regex groups use possessive quantifiers, so a line of any length is matched in
linear time and constant stack space.
"""

from homestand.functions.sql import string_literal

# Quotes only enclose whole fields with no embedded commas or quotes, so they are safe to strip.
_SIMPLE_QUOTED_LINE = string_literal(
    r'\A(?>[^"]*)(?:(?<![^,])"[^",]*"(?![^,])[^"]*)*+\z'
)
_WELL_FORMED_LINE = string_literal(
    r'\A(?>[^"]*)(?:(?<![^,])(?:"[^"]*")++(?![^,])[^"]*)*+\z'
)
# Matches a comma and the next field: group 1 if the field is quoted, group 2 if it is unquoted.
_COMMA_AND_FIELD = string_literal(r',(?:"([^"]*(?:""[^"]*)*+)"|([^,]*))')


def split_fields(line: str, quoted: bool = True) -> str:
    """Split a line into fields, or return NULL if it is malformed. ``quoted=False`` splits on every comma."""
    if not quoted:
        return f"split({line}, ',')"
    # A line cannot contain a line feed, so it is safe to use one as a temporary delimiter.
    delimited = f"substr(regexp_replace(',' || {line}, {_COMMA_AND_FIELD}, chr(10) || '$1$2'), 2)"
    return f"""CASE
        WHEN {line} RLIKE {_SIMPLE_QUOTED_LINE} THEN split({remove_quotes(line)}, ',')
        WHEN {line} RLIKE {_WELL_FORMED_LINE} THEN split(replace({delimited}, '""', '"'), chr(10))
    END"""


def field_at(fields: str, position: int) -> str:
    """Return the field at a 1-based position, or NULL if the line has too few fields."""
    return f"get({fields}, {position - 1})"


def remove_quotes(text: str) -> str:
    return f"""replace({text}, '"', '')"""
