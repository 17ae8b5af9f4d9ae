"""Normalize free-form vehicle numbers from card readers and dispatchers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    repeat,
)

# Unicode whitespace and the separators U+001C to U+001F; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def standard_vehicle_id(spelling: Column) -> Column:
    """Normalize a vehicle number to at most three letters, a hyphen and at least three digits.

    Uses the first letter sequence and the first digit sequence, in either order: ``qzvx 7_b``
    becomes ``QZV-007`` and ``4512wk`` becomes ``WK-4512``. Digits are never truncated, since that
    would merge different buses. Values missing letters or digits are only upper-cased and trimmed.
    """
    upper, empty_string = F.upper(spelling), lit("")
    letters = regexp_extract(upper, "[A-Z]{1,3}", 0)
    digits = regexp_extract(spelling, r"\p{Nd}+", 0)
    padding = repeat(lit("0"), 3 - length(digits))
    # concat returns null if either the letters or the digits are missing.
    normalized = concat(
        nullif(letters, empty_string), lit("-"), padding, nullif(digits, empty_string)
    )
    return coalesce(normalized, btrim(upper, lit(WHITE_SPACE)))
