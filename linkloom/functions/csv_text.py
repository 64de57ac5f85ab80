"""Column expressions for parsing CSV lines with an unknown schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# Matches a quoted or unquoted field and its trailing comma. Quotes are escaped by doubling.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and whitespace."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), raw_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner_text = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)
