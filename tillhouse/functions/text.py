"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    initcap,
    lit,
    nullif,
    regexp_extract_all,
    transform,
)

from tillhouse.functions.columns import ColumnOrName

# The code points with the Unicode White_Space property. Spark's built-in trim removes only the ASCII space.
SPACES = (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000)
TABS_AND_BREAKS = (*range(0x09, 0x0E), 0x85, 0x2028, 0x2029)
WHITE_SPACE = "".join(map(chr, SPACES + TABS_AND_BREAKS))
CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
WORD_PATTERN = f"[{CASED_CHARS}]+[^{CASED_CHARS}]*|[^{CASED_CHARS}]+"  # cased letters plus any trailing uncased characters


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def title_case(text: ColumnOrName) -> Column:
    """Convert every run of cased letters to title case: ``o'k-3d`` becomes ``O'K-3D``.

    ``initcap`` alone treats only spaces as word boundaries.
    """
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return array_join(transform(words, initcap), "")


def normalize_name(text: ColumnOrName) -> Column:
    return title_case(strip(text))
