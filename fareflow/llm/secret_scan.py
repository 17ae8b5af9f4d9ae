"""Incremental, deduplicated secret scanning across all versions of all files.

Texts are identified by their SHA-256 (*blob*), and rules by a digest of their definition
(*version*). A ledger records the rule versions applied to each blob and their findings. Each run
scans only unprocessed (blob, rule version) pairs, at one location per blob, and joins the findings
back to all locations. The ledger stores offsets, never the secrets themselves. Data is processed
with Spark built-ins only.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    lower,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fareflow.llm.documents import split_by_bloom_filter, text_or_empty
from fareflow.llm.expressions import transform_matches, sort_spans
from fareflow.scratch import Scratch, materialize
from fareflow.sources.files import exists
from fareflow.sources.tables import create_empty_dataframe

_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<kind: string, start: int, end: int, rule_version: string>>"
)


@dataclass(frozen=True)
class Rule:
    """Detection rule that reports ``pattern`` matches as ``kind`` if they also match ``confirm``.

    Both are Java regular expressions. An unconfirmed match still consumes its input.
    """

    kind: str
    pattern: str
    confirm: str = ""

    @property
    def version(self) -> str:
        """Fingerprint of the rule definition, so that any edit triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        """Return the spans of this rule's confirmed matches in ``text``."""

        def build_span(match: Column) -> Column:
            span = struct(
                lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                lit(self.version).alias("rule_version"),
            )
            return when(match["value"].rlike(self.confirm), span)

        return F.filter(
            transform_matches(text, self.pattern, build_span),
            lambda span: span.isNotNull(),
        )


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        confirm=r"""^[^:=]+[:=] *["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]+-----)?",
        confirm=r"[A-Za-z0-9+/]{32}",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google_api_key", r"AIza[\w-]{35}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


@dataclass(frozen=True)
class Ledger:
    """Append-only scan log with one row per scanned blob per run.

    Interrupted runs are safe to retry: anything not recorded is scanned by the next run.
    """

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """Read all entries: ``blob``, the ``rule_versions`` one run applied, and ``findings``."""
        if not exists(self.spark, self.folder):
            return create_empty_dataframe(
                self.spark, StructType.fromDDL(_LEDGER_SCHEMA)
            )
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def by_blob(self, column: str) -> DataFrame:
        """Merge ``rule_versions`` or ``findings`` per ``blob``, omitting blobs that have none."""
        merged = flatten(collect_set(column)).alias(column)
        return self.entries().filter(size(column) > 0).groupBy("blob").agg(merged)


def scan_secrets(
    file_versions: DataFrame,
    ledger: Ledger,
    *,
    location_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger and return the location columns, ``blob`` and ``spans`` for every row.

    ``location_cols`` identify where each ``text`` comes from, such as path and commit. Spans have
    ``kind``, ``start`` and ``end`` (in code points), and ``rule_version``. They are sorted by
    start, then by the order of ``rules``; findings from rules no longer in ``rules`` are excluded.

    Texts are not truncated, and null text is treated as empty. Null or duplicate locations and
    duplicate rows are preserved, other columns are ignored, and empty input produces an empty
    result.
    """
    hashed = file_versions.select(
        struct(*location_cols).alias("place"),
        xxhash64(*location_cols).alias("holder"),
        unhex(sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty().alias("text"),
    )
    locations = materialize(hashed.drop("text"))
    active_versions = lit([rule.version for rule in rules])

    with Scratch(file_versions.sparkSession) as scratch:
        pending_versions = array_except(
            active_versions, coalesce("rule_versions", array())
        )
        pending_blobs = scratch.materialize(
            locations.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(ledger.by_blob("rule_versions"), "blob", "left")
            .withColumn("rule_versions", pending_versions)
            .filter(size("rule_versions") > 0)
        )
        if not pending_blobs.isEmpty():
            candidates, _ = split_by_bloom_filter(hashed, pending_blobs, "blob")
            to_scan = candidates.join(pending_blobs, ["blob", "holder"])
            scanned = to_scan.select(
                "blob", "rule_versions", _apply_rules(rules).alias("findings")
            )
            scanned.write.mode("append").parquet(ledger.folder)

    active_spans = F.filter(
        "findings", lambda span: array_contains(active_versions, span["rule_version"])
    )
    spans = sort_spans(active_spans, [rule.kind for rule in rules])
    spans_by_blob = materialize(
        ledger.by_blob("findings").select("blob", spans.alias("spans"))
    )
    return locations.join(spans_by_blob, "blob", "left").select(
        "place.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("spans", array()).alias("spans"),
    )


def _apply_rules(rules: Sequence[Rule]) -> Column:
    """Return the findings in a row's ``text``, running only the rules in its ``rule_versions``."""

    def apply_if_pending(rule: Rule) -> Column:
        is_pending = array_contains("rule_versions", rule.version)
        return when(is_pending, rule.findings(col("text"))).otherwise(array())

    return concat(*map(apply_if_pending, rules))
