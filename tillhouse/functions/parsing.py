"""Parse timestamps, dates and numbers from raw strings. Values are parsed independently; invalid ones become null.

Spark's casts are too lenient on their own (they accept ``2025``, ``5d`` or ``NaN``), so a regex check comes first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.functions.money import PRICE_TYPE
from tillhouse.functions.text import strip
from tillhouse.functions.times import TIMESTAMP_TYPE

# yyyy-MM-dd, alone or followed by T or a space and HH:mm:ss, an optional fraction of up to six digits and an optional Z
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?Z?)?\z"
# ASCII digits with optional sign, decimal point and exponent
NUMBER_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
PLAIN_NUMBER_PATTERN = (
    r"^[\d.]++\z"  # fast path; the cast rejects misplaced decimal points
)
NUMBER_LIMIT = 1e9  # anything this large is a barcode typed into the wrong field


def read_time(text: ColumnOrName) -> Column:
    return _trim_and_match(text, TIME_PATTERN).try_cast(TIMESTAMP_TYPE)


def read_date(text: ColumnOrName) -> Column:
    """Parse the date from any string that ``read_time`` accepts."""
    return _trim_and_match(text, TIME_PATTERN).try_cast("date")


def read_number(text: ColumnOrName) -> Column:
    number = _trim_and_match(text, NUMBER_PATTERN, PLAIN_NUMBER_PATTERN).try_cast(
        "double"
    )
    return when((number > -NUMBER_LIMIT) & (number < NUMBER_LIMIT), number)


def _trim_and_match(
    text: ColumnOrName, pattern: str, fast_path_pattern: str | None = None
) -> Column:
    """Return the trimmed text if it matches. Trying the raw value first halves the runtime, as few need trimming."""
    raw, trimmed = as_column(text), strip(text)
    return when(raw.rlike(fast_path_pattern or pattern), raw).when(
        trimmed.rlike(pattern), trimmed
    )


def parse_exact_decimal(text: ColumnOrName, number: ColumnOrName) -> Column:
    """Cast text directly to a two-place decimal, avoiding float error: 1.005 becomes 1.01. Unparseable text becomes 0.

    ``number`` is the same text parsed as a double. Near-zero values skip the cast, since an exponent such as
    ``1e-999999999`` would be expanded digit by digit.
    """
    return when(F.abs(number) > 0.001, strip(text).try_cast(PRICE_TYPE)).otherwise(0)


def is_whole_number(number: Column) -> Column:
    return number == rint(number)
