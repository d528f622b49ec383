"""Column expressions for decoding and normalising raw message text.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation
or, for the array lambdas, in the JVM without leaving for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: tab, LF, VT, FF, CR, the four
# information separators 0x1C-0x1F, space, NEL, NBSP, and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A message starts at a line beginning with "MSH|", after optional spaces, tabs, vertical tab
# (0x0B, MLLP start), file separator (0x1C, MLLP end) or a byte-order mark. (?m) makes ^ match
# after each line end and (?d) makes LF the only line end.
MESSAGE_START = r"(?md)^[ \t\x0B\x1C\x{FEFF}]*(?=MSH\|)"


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8 with each invalid sequence replaced by U+FFFD; CRLF and lone CR
    become LF."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(F.regexp_replace(text, "\r\n", "\n"), "\r", "\n")


def is_valid_text(content: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def strip(value: Column) -> Column:
    """Remove leading and trailing white space, as Python's str.strip() does."""
    return F.btrim(value, F.lit(WHITESPACE))


def rstrip(value: Column) -> Column:
    """Remove trailing white space, as Python's str.rstrip() does."""
    return F.rtrim(value, F.lit(WHITESPACE))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the given columns together. Null fields are written out, which keeps them apart from
    empty ones, so equal digests mean equal rows."""
    whole = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(whole, 256))


def sanitize_name(name: str) -> str:
    """Replace every character outside [a-zA-Z0-9_] with an underscore."""
    import re

    return re.sub(r"[^a-zA-Z0-9_]", "_", name)
