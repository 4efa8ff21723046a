"""Parse integers and timestamps from bulletin strings; invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"

# The smallest non-negative integer with N digits, indexed by string length N in bytes.
_MIN_VALUE_BY_WIDTH = "array(0, 0, 10, 100, 1000, 10000)"


def quote_identifier(column_name: str) -> str:
    """Quote a column name so dots, spaces and special characters are treated literally."""
    return "`" + column_name.replace("`", "``") + "`"


def as_int(column_name: str) -> Column:
    """Parse a string column of ASCII digits with an optional sign as a 32-bit integer.

    Surrounding whitespace is ignored. Spark's cast also trims control characters, which the regex
    rejects. A value whose digits span the whole string cannot contain any, so nearly all values
    skip the regex, which would otherwise more than double the cost of a scan.
    """
    column = quote_identifier(column_name)
    parsed_value = f"try_cast({column} AS INT)"
    byte_length = f"octet_length({column})"
    can_skip_regex = f"{byte_length} = 1 OR {parsed_value} >= get({_MIN_VALUE_BY_WIDTH}, {byte_length})"
    return F.expr(
        f"if({can_skip_regex} OR {column} RLIKE r'{INTEGER_PATTERN}', {parsed_value}, NULL)"
    )


def as_utc_time(column_name: str) -> Column:
    """Parse a string column in `dd/MM/yyyy HH:mm:ss` format as a UTC timestamp.

    Parsing is slow, and a bulletin repeats its timestamp on every row: group first where possible.
    """
    column = quote_identifier(column_name)
    is_well_formed = f"octet_length({column}) = {len(TIME_FORMAT)} AND NOT contains({column}, '/0000')"
    return F.expr(
        f"if({is_well_formed}, try_to_timestamp({column} || 'Z', '{TIME_FORMAT}X'), NULL)"
    )
