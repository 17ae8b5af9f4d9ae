"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
including extra ones. Stages accept nulls in any column and duplicate rows, process texts without
truncation, and return empty output for empty input. ``sf_dir`` is a data directory with the layout
described in ``fareflow.llm.queries``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fareflow.llm.bpe import encode_texts
from fareflow.llm.decontamination import drop_contaminated
from fareflow.llm.documents import unused_column_name
from fareflow.llm.line_dedup import drop_repeated_lines
from fareflow.llm.near_dedup import drop_near_duplicates
from fareflow.llm.quality import drop_low_quality
from fareflow.llm.queries import fit_quality_model, read_corpus_table
from fareflow.scratch import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows get the same result. If there are no
    labels, all rows are kept.
    """
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line sequences that also appear in a document with a smaller id.

    Documents left blank by the removal are dropped, and ``n_chars`` is updated for shortened texts.
    Null and empty input texts are kept, and identical rows do not remove lines from each other.
    """
    count_col = unused_column_name(docs, "lines_removed")
    is_shortened = col(count_col) > 0
    deduped_df = drop_repeated_lines(docs, count_as=count_col).filter(
        ~is_shortened | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_shortened, length).otherwise(col("n_chars"))
        )
    return deduped_df.drop(count_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Identical rows count as near duplicates, and all null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap with a benchmark item in ``sf_dir``, keeping null and empty texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``lossless``.

    ``lossless`` indicates whether the tokens decode back to the original text. Each input row
    produces one output row; null or empty text produces no tokens.
    """
    return encode_texts(docs, decode=True).drop("decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing results in the shared directory.

    Intermediate results are cleaned up; only the final result is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, encode) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir))
