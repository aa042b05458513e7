"""DuckDB reference queries for testing the ingest jobs against an archive of raw lines."""

from filmlake.functions.expressions_sql import parse_csv_line, decimal, integer
from filmlake.sources.datasets import (
    NAME_BASICS,
    TITLE_BASICS,
    TITLE_PRINCIPALS,
    Dataset,
)


def parsed_lines(dataset: Dataset, file_format: str = "csv") -> str:
    """Build a query that returns each data line of a dataset with its status and typed fields."""
    parsers = {"string": str, "bigint": integer, "double": decimal}
    null_marker = dataset.null_marker or ""
    raw_exprs = {
        name: f"nullif(nullif(fields[{i}], ''), '{null_marker}')"
        for i, name in enumerate(dataset.columns, 1)
    }
    typed_exprs = {
        name: parsers[dataset.columns[name]](expr) for name, expr in raw_exprs.items()
    }
    cast_failed = " OR ".join(
        f"({raw_exprs[name]} IS NOT NULL AND {typed_exprs[name]} IS NULL)"
        for name in raw_exprs
    )
    select_list = ", ".join(
        f"CASE WHEN status = 'loaded' THEN {expr} END AS {name}"
        for name, expr in typed_exprs.items()
    )
    bad_field_count = f"len(fields) {'>' if dataset.allow_short_lines else '<>'} {len(dataset.columns)}"
    fields = (
        parse_csv_line("line_text")
        if file_format == "csv"
        else "string_split(line_text, chr(9))"
    )
    return f"""
    SELECT line_id, status, {select_list} FROM (
        SELECT *, CASE WHEN fields IS NULL THEN 'bad_quoting' WHEN {bad_field_count} THEN 'bad_field_count'
                       WHEN {cast_failed} THEN 'bad_number' ELSE 'loaded' END AS status
        FROM (
            SELECT line_id, {fields} AS fields FROM {file_format}_lines
            WHERE dataset = '{dataset.name}' AND line_no <> 1 AND line_text <> ''
        )
    )
    """


LOAD_TITLE_FILE = parsed_lines(TITLE_BASICS)

LOAD_CREDIT_FILE = parsed_lines(TITLE_PRINCIPALS)

LOAD_NAME_FILE_POSITIONAL = f"""
SELECT * EXCLUDE (status) FROM ({parsed_lines(NAME_BASICS.positional())}) WHERE status = 'loaded'
"""

INFER_CSV_SCHEMAS = rf"""
WITH headers AS (
    SELECT dataset, string_split(first(line_text ORDER BY file_name, line_text), ',') AS names
    FROM csv_lines WHERE line_no = 1 GROUP BY dataset
), header_fields AS (
    SELECT dataset, len(names) AS n_fields, generate_subscripts(names, 1) AS field_no,
           regexp_replace(unnest(names), '[^A-Za-z0-9_]', '_', 'g') AS column_name
    FROM headers
), data_fields AS (
    SELECT dataset, len(fields) AS n_fields, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field
    FROM (SELECT dataset, {parse_csv_line("line_text")} AS fields FROM csv_lines WHERE line_no <> 1)
)
SELECT dataset, field_no, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count({integer("field")}) = count(field) THEN 'bigint'
            WHEN count({decimal("field")}) = count(field) THEN 'double'
            ELSE 'string' END AS data_type,
       count(field) AS n_values
FROM header_fields LEFT JOIN (FROM data_fields WHERE field NOT IN ('', '\N')) USING (dataset, n_fields, field_no)
GROUP BY dataset, field_no, column_name
"""
