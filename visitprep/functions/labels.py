"""Column expressions for parsing comma-separated lists."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, split, transform

from visitprep.functions.sql import as_column
from visitprep.functions.text import SPACE_PATTERN, lower_case, fill_null, strip

_NON_SEPARATOR = f"[^,{SPACE_PATTERN}]"
_TRIMMED_TOKEN = f"{_NON_SEPARATOR}(?:[^,]*{_NON_SEPARATOR})?"


def split_on_commas(column: Column | str, keep_empty: bool = False) -> Column:
    """Split on commas into trimmed tokens, preserving order and duplicates. Null input returns null."""
    if keep_empty:
        return transform(split(as_column(column), ","), lambda token: strip(token))
    return regexp_extract_all(as_column(column), lit(_TRIMMED_TOKEN), 0)


def split_labels(column: Column | str) -> Column:
    """Split into non-empty lowercase labels: ``"A, ,b,a,"`` returns ``[a, b, a]``, and null returns ``[]``."""
    return split_on_commas(lower_case(fill_null(column, "")))
