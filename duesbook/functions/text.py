"""Text expressions: request cleansing, blank tests, case/accent folding.

All functions build JVM-side Column expressions; no Python runs per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which account names, settings keys and other user-facing
# strings compare: case-insensitive, accent-insensitive, trailing spaces ignored.
FOLD_COLLATION = "UNICODE_CI_AI_RTRIM"

# Characters removed from both ends of request fields before they are checked
# or stored: space, tab, line feed, carriage return, NUL and vertical tab.
REQUEST_TRIM_CHARS = " \t\n\r\x00\x0b"

# Replacements applied when a request field is cleansed for storage, in the
# order they are applied (the ampersand first, so entities are not re-escaped
# by the later steps).
HTML_ESCAPES = [
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#039;"),
]

# White space removed by the sign-up form's trim: Unicode white space and line
# terminators, as a regular-expression character class.
_JS_SPACE = (
    "[\\t\\n\\x0B\\f\\r \\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_request_space(c) -> Column:
    """Trim REQUEST_TRIM_CHARS from both ends (plain ``trim`` strips only spaces)."""
    return F.btrim(_col(c), F.lit(REQUEST_TRIM_CHARS))


def strip_white(c) -> Column:
    """Remove white space (space, tab, line breaks, form feed, vertical tab) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def html_escape(c) -> Column:
    """Escape & < > \" ' as HTML entities, ampersand first."""
    out = _col(c)
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def cleanse_text(c) -> Column:
    """Request-field cleansing: trim, then HTML-escape. Apply exactly once."""
    return html_escape(strip_request_space(c))


def is_blank(c) -> Column:
    """A required request field counts as missing when NULL, or when it trims to '' or '0'."""
    t = strip_request_space(c)
    return _col(c).isNull() | t.isin("", "0")


def fold(c) -> Column:
    """The value under FOLD_COLLATION, for equality joins, grouping and distinct counts."""
    return F.collate(_col(c), FOLD_COLLATION)


# Lower-case letters that compare like plain letters although Unicode does not decompose them.
PLAIN_LETTERS = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "đ": "d", "ð": "d", "ł": "l", "ŀ": "l",
                 "ħ": "h"}


def _accented_letters() -> dict[str, str]:
    """Latin, Greek and Cyrillic letters with their base letter, and accents with nothing."""
    bases = {}
    for letter in map(chr, range(0x80, 0x2000)):
        parts = unicodedata.normalize("NFKD", letter)
        base = "".join(p for p in parts if not unicodedata.combining(p))
        if base != letter and (base == "" or (len(base) == 1 and letter.isalpha())):
            bases[letter] = base
    return bases


def folded_text(c) -> Column:
    """A plain text that is equal for values that are equal under FOLD_COLLATION, for hashing:
    lower case, without accents and trailing spaces."""
    bases = _accented_letters()
    letters = sorted(bases, key=lambda x: bases[x] == "")  # translate() drops what has no partner
    out = F.translate(F.lower(_col(c)), "".join(letters), "".join(bases[x] for x in letters))
    for letter, plain in PLAIN_LETTERS.items():
        out = F.replace(out, F.lit(letter), F.lit(plain))
    return F.rtrim(out)


def js_trim(c) -> Column:
    """Trim Unicode white space from both ends, as the sign-up form does."""
    return F.regexp_replace(_col(c), f"^{_JS_SPACE}+|{_JS_SPACE}+$", "")


def utf16_length(c) -> Column:
    """Length in UTF-16 code units (what a browser form counts)."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def cleanse_nested(c, data_type):
    """Cleanse every string inside a column of ``data_type``: strings directly, array
    elements and map values recursively (map keys are left alone), struct fields by name."""
    from pyspark.sql import types as T

    col = _col(c)
    if isinstance(data_type, T.StringType):
        return cleanse_text(col)
    if isinstance(data_type, T.ArrayType):
        return F.transform(col, lambda x: cleanse_nested(x, data_type.elementType))
    if isinstance(data_type, T.MapType):
        return F.transform_values(col, lambda k, v: cleanse_nested(v, data_type.valueType))
    if isinstance(data_type, T.StructType):
        out = col
        for f in data_type.fields:
            out = out.withField(f.name, cleanse_nested(col.getField(f.name), f.dataType))
        return F.when(col.isNotNull(), out)
    return col


def is_json(c: Column) -> Column:
    """Whether a text is a JSON value; objects may repeat a key, whatever the session allows."""
    return F.try_parse_json(c).isNotNull() | F.json_object_keys(c).isNotNull()
