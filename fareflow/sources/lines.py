"""Read text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from fareflow.operators.numbering import number_rows_by_block
from fareflow.scratch import Scratch


def read_lines(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Return ``line_no`` and ``raw_line``, numbered from 1 across files in name order.

    Lines end in LF or CRLF; any other carriage return is preserved.
    """
    # Decode the paths, because URL encoding would change their sort order.
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines_df = spark.read.text(path, lineSep="\n").select(
        file_path.alias("file"),
        col("_metadata.file_block_start").alias("start"),
        regexp_replace("value", r"\r\z", "").alias("raw_line"),
    )
    return number_rows_by_block(lines_df, ["file", "start"], "line_no", scratch).select(
        "line_no", "raw_line"
    )
