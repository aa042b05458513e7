"""Expressions for trimming, splitting and comparing catalogue text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two-character sentinel that the main catalogue uses for missing values.
NULL_MARKER = "\\N"

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_PLAIN_JSON_STRING = r'"[^"\\\x00-\x1f]*+"'


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_in(text: Column, *null_markers: str) -> Column:
    """Replace the given missing-value markers with null."""
    return F.when(~text.isin(*null_markers), text)


def list_entries(text: Column) -> Column:
    """Split a comma-separated string into an array of trimmed entries, keeping empty and duplicate entries."""
    # Few lists contain whitespace, so one regex pass over those is much faster than trimming every entry.
    padding = rf"(?<![^,]){_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++(?![^,])"
    return F.split(
        F.when(
            text.rlike(_WHITESPACE_PATTERN), F.regexp_replace(text, padding, "")
        ).otherwise(text),
        ",",
    )


def split_distinct(text: Column) -> Column:
    """Split a comma-separated string into an array of distinct, trimmed, non-empty entries."""
    return F.array_distinct(F.array_remove(list_entries(text), ""))


def first_entry(text: Column, separators: str = ",") -> Column:
    """Return the substring before the first separator character, or the whole string if there is none."""
    for separator in separators:
        text = F.substring_index(text, separator, 1)
    return text


def strip_first_and_last_char(text: Column) -> Column:
    """Drop the first and the last character."""
    return F.substring(text, 2, F.length(text) - 2)


def first_json_string(text: Column) -> Column:
    """Decode the first element of a JSON array; return null if the array is invalid or the element is not a string."""
    json_array = trim_whitespace(text)
    # Spark ignores trailing content after a complete JSON value. Wrapping the array in an object
    # with a trailing sentinel key forces the parser to validate the entire input. The key is
    # the input's MD5 hash, so the input itself cannot contain it.
    sentinel_key = F.md5(text)
    parsed = F.from_json(
        F.concat(
            F.lit('{"items":'), json_array, F.lit(',"'), sentinel_key, F.lit('":[]}')
        ),
        "map<string, array<string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    validated = F.filter(
        F.array(parsed),
        lambda obj: F.map_keys(obj) == F.array(F.lit("items"), sentinel_key),
    )
    decoded = F.when(
        json_array.rlike(r'^\[[ \t\r\n]*"'), F.get(F.get(validated, 0)["items"], 0)
    )
    # Fast path: most arrays contain only strings without escape sequences and need no JSON parsing.
    is_simple_array = text.rlike(
        rf"\A\[{_PLAIN_JSON_STRING}(?:,{_PLAIN_JSON_STRING})*+\]\z"
    )
    first_quoted = F.substring_index(F.substring_index(text, '"', 2), '"', -1)
    return F.when(
        text.contains('"'), F.when(is_simple_array, first_quoted).otherwise(decoded)
    )


def name_words(name: Column) -> Column:
    """Tokenize a name into lowercase sequences of letters, combining marks and digits, preserving order."""
    return F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def spaced_words(text: Column) -> Column:
    """Lowercase text and tokenize it on whitespace, keeping punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[^{_WHITESPACE_PATTERN}]+"), 0)


def plain_form(title: Column) -> Column:
    """Normalize a title by lowercasing it and removing non-alphanumeric characters."""
    return F.regexp_replace(F.lower(title), r"[^\p{L}\p{Nd}]+", "")


def legal_name(header_field: Column) -> Column:
    """Sanitize a header field into a column name, replacing all but ASCII letters and digits with underscores."""
    return F.regexp_replace(header_field, "[^A-Za-z0-9_]", "_")
