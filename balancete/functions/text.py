"""Text clean-up as native column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: tabs, line breaks, no-break spaces and the other Unicode
# spaces, not only the ASCII blank that F.trim removes.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or null when nothing is left."""
    s = strip_ws(c)
    return F.when(s != "", s)


def digits_only(c: Column | str) -> Column:
    """Keep only the ASCII digits of an identifier."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def registration_key(c: Column | str) -> Column:
    """Registration number as a join key: trimmed, leading zeros removed, blank as null.

    Registrations are text, so `000123` and `123` must be made equal explicitly.
    """
    k = F.ltrim(strip_ws(c), F.lit("0"))
    return F.when(k != "", k)


def repair_encoding(c: Column | str) -> Column:
    """Undo UTF-8 bytes that were decoded as Latin-1 ('SAÃ\\x9aDE' -> 'SAÚDE').

    Only text made of characters up to U+00FF whose Latin-1 bytes are valid
    UTF-8 is re-decoded; anything else (correct accents, characters beyond
    Latin-1) is returned unchanged, so repairing twice equals repairing once.
    """
    s = _col(c)
    latin1_only = ~s.rlike("[^\\x00-\\xff]")
    redecoded = F.try_validate_utf8(F.encode(s, "ISO-8859-1").cast("string"))
    return F.when(latin1_only, F.coalesce(redecoded, s)).otherwise(s)


def normalize_state(c: Column | str) -> Column:
    """Two upper-case ASCII letters taken from the first letters of the text, else null.

    ' sp ' and 'S.P.' give 'SP'; 'S' gives null; 'São Paulo' gives 'SO'.
    The code is not checked against the list of real states.
    """
    letters = F.regexp_replace(_col(c), "[^A-Za-z]", "")
    return F.when(F.length(letters) >= 2, F.upper(F.substring(letters, 1, 2)))


def split_quoted(line: Column | str) -> Column:
    """Array of all fields of a ';'-separated line, however many.

    A field that begins with '"' is quoted: it may hold ';', and doubled quotes stand for one. Elsewhere '"' is an
    ordinary character (`CLINICA 5" LTDA`). A quote that never ends takes the rest of the line.
    """
    # each field with the ';' before it; possessive, so that long fields need no stack
    raw = F.regexp_extract_all(F.concat(F.lit(";"), _col(line)), F.lit(r';("[^"]*+(?:""[^"]*+)*+(?:"[^;]*+)?|[^;]*+)'), F.lit(1))

    def value(f: Column) -> Column:
        inner = F.regexp_extract(f, r'(?s)^"([^"]*+(?:""[^"]*+)*+)', 1)
        after = F.regexp_replace(f, r'^"[^"]*+(?:""[^"]*+)*+"?', "")
        return F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(f)

    return F.transform(raw, value)
