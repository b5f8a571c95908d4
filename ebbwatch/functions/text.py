"""Unicode-aware whitespace trimming."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, rtrim, substring, when

# The code points that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    whitespace = lit(WHITE_SPACE)
    last_byte = substring(text.cast("binary"), -1, 1)
    # rtrim decodes the entire string, so skip it in the common case where the text ends in visible ASCII.
    ends_in_visible_ascii = (last_byte >= b"!") & (last_byte <= b"~")
    return ltrim(
        when(ends_in_visible_ascii, text).otherwise(rtrim(text, whitespace)), whitespace
    )


def has_content(text: Column) -> Column:
    """Check that ``text`` is not null, empty or whitespace-only. Never returns null."""
    return text.isNotNull() & (ltrim(text, lit(WHITE_SPACE)) != "")
