"""SQL expressions for parsing CSV file contents stored in a string column.

Spark's `from_csv` maps fields by position to a single schema and silently repairs malformed lines.
These files each have their own header, and their malformed lines must be reported.
"""

_LINE_END = r"r'\r?\n'"
_BOM_OR_TRAILING_CR = r"r'^\x{FEFF}|\r\z'"
_FIELD_AND_COMMA = """r'((?:"[^"]*+"|[^",]++)*+),'"""


def header_line(content: str) -> str:
    """Extract a file's first line, stripping any byte-order mark or trailing carriage return."""
    return rf"regexp_replace(substring_index({content}, '\n', 1), {_BOM_OR_TRAILING_CR}, '')"


def split_lines(content: str) -> str:
    """Split file contents into lines, including the header."""
    return f"split({content}, {_LINE_END})"


def quote_count(text: str) -> str:
    """Count the double quotes in a string."""
    return f"""(octet_length({text}) - octet_length(replace({text}, '"', '')))"""


def split_raw_fields(line: str) -> str:
    """Split a line into fields, preserving quotes; null if the quotes are unbalanced."""
    n_quotes = quote_count(line)
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {n_quotes} % 2 = 0 THEN regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1)
    END"""


def unquote_field(field: str) -> str:
    """Strip a raw field's enclosing quotes and unescape doubled quotes; null if it is empty."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') AND endswith({field}, '"') THEN replace({inner}, '""', '"')
        ELSE {field}
    END"""
