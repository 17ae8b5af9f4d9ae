"""Queries that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``) and ``embeddings``
(``vec_id``, ``embedding``), each as ``<name>.parquet``. Large outputs are reported as digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, crc32, lit, sha2, size, transform, when

from fareflow.llm.bpe import encode_texts
from fareflow.llm.decontamination import find_leaks
from fareflow.llm.expressions import format_spans
from fareflow.llm.licenses import scan_licenses
from fareflow.llm.line_dedup import drop_repeated_lines
from fareflow.llm.near_dedup import cluster_near_duplicates
from fareflow.llm.neighbours import find_nearest_neighbours
from fareflow.llm.pii import find_personal_data
from fareflow.llm.quality import QualityModel, score_quality, train_quality_model
from fareflow.llm.secret_scan import GENERIC_RULES, Ledger, scan_secrets
from fareflow.scratch import Scratch


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences named or quoted in each document, with their positions."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find ``k`` nearest neighbours for embeddings whose id is a multiple of ``query_stride``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_stride == 0), k
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences from each document and count the removed lines."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, count_as="n_lines_removed")


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the credentials in each document. Counts and digest cover only the generic rules.

    Resumes from ``ledger_dir`` if given; otherwise starts a ledger in the shared scratch directory.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    findings = scan_secrets(
        docs, Ledger(spark, ledger_dir or Scratch(spark).path("ledger"))
    )
    kinds = [rule.kind for rule in GENERIC_RULES]
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document. Counts and digest cover only the valid spans.

    Spans accepted on classifier score alone are reported as ``likely_<kind>``.
    """

    def relabel_span(span: Column) -> Column:
        likely_span = span.withField("kind", concat(lit("likely_"), span["kind"]))
        return when(span["valid"], span).otherwise(likely_span)

    findings = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    findings = findings.withColumn("spans", transform("spans", relabel_span))
    valid_spans = F.filter("spans", lambda span: span["valid"])
    return _build_span_report(findings, valid_spans, ("email", "ip", "card", "phone"))


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return findings.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(docs, rank_file, packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by benchmark items and list the leaked passages."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    contaminated = (size("leaks") > 0).alias("contaminated")
    return find_leaks(docs, benchmark).select("doc_id", contaminated, "leaks")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its smallest document id."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    is_duplicate = (~col("is_first")).alias("is_duplicate")
    return clusters.select("doc_id", "class_id", "class_size", is_duplicate)


def is_held_out() -> Column:
    """Return a predicate matching the third of ids held out to evaluate the quality model."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents, excluding the holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    return train_quality_model(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
