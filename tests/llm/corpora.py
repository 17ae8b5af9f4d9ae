"""Small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import frame

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = """
    key KEY_ score predicted lines line_key line_numbers lines_removed number node leaks spans blob
    place matches candidates tokens label draw count cell shard rank block piece odd.name
""".split()

_SYLLABLES = "an bé co dur el fi gän ho ist ju ka lo mer nu op ra si tu ver wo".split()


def words(seed: object, num_words: int) -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    """Generate a single line of synthetic words."""
    return " ".join(words(seed, num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` to check that operators handle column name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` records plus conflicting columns."""
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", records)
    ).repartition(3)
