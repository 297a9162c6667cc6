"""Expressions for cleaning and parsing source strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a code so that formatting variants compare equal."""
    return F.upper(trimmed(code))


def parse_date(text: Column | str) -> Column:
    """Parse trimmed text strictly as yyyy-MM-dd, returning null if it is not a valid date.

    A plain cast would also accept `2024-1-2`, `2024` and trailing time components.
    """
    return F.regexp_extract(trimmed(text), _ISO_DATE, 0).try_cast("date")


def map_codes(code: Column, mapping: dict[str, str], default: str) -> Column:
    """Look up a code in a small literal map, returning `default` for null or unmapped codes."""
    lookup = F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))


def surrogate_key(*columns: str, separator: str = "|") -> Column:
    """Return the MD5 hex digest of the columns joined by `separator`, or null if any is null.

    The separator prevents collisions between keys such as (1, "2A") and (12, "A").
    """
    parts = [
        part
        for name in columns
        for part in (F.lit(separator), F.col(name).cast("string"))
    ]
    return F.md5(F.concat(*parts[1:]))
