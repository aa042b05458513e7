"""DuckDB equivalents of the column expressions, used in the tests' reference queries."""

_WHITESPACE_CHARS = r"\t\n\v\f\r\x{85}\pZ"
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'

MONTH_CODES = "['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC']"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def entries(text: str) -> str:
    """Split a comma-separated string into a list of trimmed, non-empty entries."""
    trimmed_entries = f"list_transform(string_split({text}, ','), lambda piece: {trim_whitespace('piece')})"
    return f"list_filter({trimmed_entries}, lambda piece: piece <> '')"


def split_words(text: str) -> str:
    """Lowercase a string and tokenize it on whitespace."""
    return f"regexp_extract_all(lower({text}), '[^{_WHITESPACE_CHARS}]+')"


def integer(text: str, *, padded: bool = False) -> str:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    padding = "[[:space:]]*" if padded else ""
    return f"TRY_CAST(regexp_extract({text}, '^{padding}([+-]?[0-9]+){padding}$', 1) AS BIGINT)"


def decimal(text: str) -> str:
    """Parse a string in plain decimal notation as a double, returning null if it is invalid."""
    return rf"TRY_CAST(regexp_extract({text}, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE)"


def to_money(number: str) -> str:
    """Cast a double to a decimal via its string representation."""
    return f"CAST(CAST({number} AS VARCHAR) AS DECIMAL(38, 9))"


def first_json_string(text: str) -> str:
    """Extract the first element of a valid JSON array if it is a string; otherwise return null."""
    array = f"CASE WHEN json_valid({trim_whitespace(text)}) THEN {trim_whitespace(text)} END"
    return f"CASE WHEN json_type({array}, '$[0]') = 'VARCHAR' THEN json_extract_string({array}, '$[0]') END"


def parse_csv_line(line: str) -> str:
    """Parse a CSV line into a list of unquoted fields, returning null if the quoting is invalid."""
    value = (
        """CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END"""
    )
    fields = f"regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1)"
    has_valid_quoting = (
        f"regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*')"
    )
    return f"CASE WHEN {has_valid_quoting} THEN list_transform({fields}, lambda raw: {value}) END"
