"""Reversible escaping that makes any relative feed file path safe for a file system."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

# Escape anything that allows path traversal or gets dropped from a path. Escaping dots avoids directory/file collisions.
_ESCAPES = [
    ("%", "%25"),
    (":", "%3A"),
    (r"\x00", "%00"),
    (r"(?<![^/])/", "%2F/"),
    (r"(?s)\.(?=.*/)", "%2E"),
]
# File systems limit names to 255 bytes, so long names are split across subdirectories.
_LONG_NAME = r"[^/]{60}(?=[^/])"
_CONTINUED = "%%/"


def escape(path: Column) -> Column:
    """Escape a path so it stays under its root and cannot collide with another. The feed file name is unchanged."""
    for pattern, replacement in _ESCAPES:
        path = regexp_replace(path, pattern, replacement)
    return regexp_replace(path, _LONG_NAME, f"$0{_CONTINUED}")


def unescape(path: Column) -> Column:
    """Reverse `escape`. Unlike in form decoding, plus signs are not converted to spaces."""
    for search, replacement in [(_CONTINUED, ""), ("%2F/", "/"), ("+", "%2B")]:
        path = replace(path, lit(search), lit(replacement))
    return url_decode(path)
