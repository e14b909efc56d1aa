"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space_sql(column: str) -> str:
    """Build a SQL expression that trims all Unicode whitespace; ``trim`` only removes spaces.

    Matching this many characters is slow, so values with printable ASCII at both ends are skipped.
    """
    has_printable_ends = " AND ".join(
        f"{expr} BETWEEN '!' AND '~'" for expr in (column, f"substring({column}, -1)")
    )
    escaped_chars = "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE)
    return f"if({has_printable_ends}, {column}, btrim({column}, '{escaped_chars}'))"


def trim_white_space(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace from a column."""
    return F.expr(trim_white_space_sql(column))
