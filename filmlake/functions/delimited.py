"""Expressions that parse and format individual CSV lines.

Spark's CSV reader silently repairs invalid quoting and reports every other error as just
"malformed". Loads that must account for every line need to distinguish error types, so they
parse lines with these expressions instead.

A field that starts with a double quote may contain commas and escaped (doubled) quotes. Its closing quote
must be followed by a comma or the end of the line. Quotes anywhere else are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the quoting is invalid."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`csv_fields` element and unescape its doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def tabs_to_csv(line: Column) -> Column:
    """Convert a tab-separated line to CSV, quoting only the fields that need it."""
    escaped = F.replace(line, F.lit('"'), F.lit('""'))
    quoted = F.regexp_replace(
        escaped, r'(?<![^\t])[^\t,"\r\n]*+[,"\r\n][^\t]*+', '"$0"'
    )
    return F.replace(quoted, F.lit("\t"), F.lit(","))
