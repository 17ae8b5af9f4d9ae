"""Finding personal data by weak supervision.

Loose patterns propose candidate spans, and regex, gazetteer and context labelers vote on each.
Expectation-maximisation over the votes of the whole corpus estimates how reliable each labeler is,
and its soft labels train the span classifier, which also sees features that do not vote. Only
built-in functions touch the data: one pass over the texts, and no shuffle but that of the counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exp,
    getbit,
    inline,
    length,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from fareflow.llm.documents import text_or_empty
from fareflow.llm.expressions import transform_matches, sort_spans
from fareflow.llm.pii_labelers import PII_KINDS, PiiKind, Test
from fareflow.llm.weak_supervision import (
    Reliabilities,
    estimate_reliabilities,
    fit_classifier,
)
from fareflow.scratch import materialize

_SHAPE_FEATURES: tuple[Test, ...] = (
    lambda match: match["before"].rlike(r":\s*\z"),
    lambda match: match["before"].rlike(r"(?:^|\n|[.!?] )\z"),
    lambda match: match["after"].rlike(r"^[.,;]?(?:\n|\z)"),
    lambda match: length(match["value"]) > 16,
)


@dataclass(frozen=True)
class SpanClassifier:
    """What was learned for one kind: ``weights`` is a bias, then one per bit of evidence."""

    reliabilities: Reliabilities
    weights: np.ndarray


def propose_candidates(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """``doc_id`` and its ``candidates``: ``kind``, ``start``, ``end``, ``valid`` and ``evidence``.

    ``evidence`` has one bit for each labeler of the kind, followed by the shape features.
    """
    text = col("text")

    def of_kind(kind: PiiKind) -> Column:
        tests = [*(labeler.fires for labeler in kind.labelers), *_SHAPE_FEATURES]

        def candidate(match: Column) -> Column:
            evidence = sum(
                test(match).cast("int") * 2**bit for bit, test in enumerate(tests)
            )
            span = struct(
                lit(kind.name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                kind.valid(match).alias("valid"),
                evidence.alias("evidence"),
            )
            return when(kind.plausible(match), span)

        searched = when(text.contains(kind.needs), text).otherwise("")
        return F.filter(
            transform_matches(searched, kind.pattern, candidate),
            lambda c: c.isNotNull(),
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.select("doc_id", concat(*map(of_kind, kinds)).alias("candidates"))


def train_span_classifiers(
    proposed: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> dict[str, SpanClassifier]:
    """A classifier per kind, from the evidence of all proposed candidates."""
    candidates = proposed.select(inline("candidates"))
    tallies = sorted(candidates.groupBy("kind", "evidence", "valid").count().collect())

    def train(kind: PiiKind) -> SpanClassifier:
        own = [tally[1:] for tally in tallies if tally.kind == kind.name]
        evidence, valid, counts = np.array(own, np.int64).reshape(-1, 3).T
        voters = len(kind.labelers)
        shapes = len(_SHAPE_FEATURES)
        features = (evidence[:, None] >> np.arange(voters + shapes)) & 1
        in_favour = np.array([labeler.in_favour for labeler in kind.labelers])
        model, chance = estimate_reliabilities(
            features[:, :voters], in_favour, valid, counts
        )
        start = np.pad(model.log_odds(), (0, shapes))
        return SpanClassifier(model, fit_classifier(features, chance, counts, start))

    return {kind.name: train(kind) for kind in kinds}


def classify_candidates(
    proposed: DataFrame,
    classifiers: Mapping[str, SpanClassifier],
    threshold: float = 0.5,
) -> DataFrame:
    """``doc_id`` and the ``spans`` that are valid or whose ``score`` reaches the threshold."""
    names = list(classifiers)
    weights = map_from_arrays(
        lit(names),
        array(*[lit(each.weights.tolist()) for each in classifiers.values()]),
    )

    def scored(span: Column) -> Column:
        with_bias = span["evidence"] * 2 + 1
        terms = transform(
            weights[span["kind"]], lambda w, bit: w * getbit(with_bias, bit)
        )
        log_odds = aggregate(terms, lit(0.0), lambda a, b: a + b)
        return span.withField("score", 1 / (1 + exp(-log_odds))).dropFields("evidence")

    spans = transform("candidates", scored)
    accepted = F.filter(
        spans, lambda span: span["valid"] | (span["score"] >= threshold)
    )
    return proposed.select("doc_id", sort_spans(accepted, names).alias("spans"))


def find_personal_data(
    docs: DataFrame, *, kinds: Sequence[PiiKind] = PII_KINDS, threshold: float = 0.5
) -> DataFrame:
    """``doc_id`` and ``spans`` for every row, by classifiers trained on these same documents.

    A span has ``kind``, ``start`` and ``end`` in code points, ``valid`` and ``score``. Well-formed
    mail addresses, IP addresses, card and phone numbers are valid and always reported. Spans are
    ordered by start and then as the kinds are; those of different kinds may overlap.

    Texts are searched whole, and a missing one is empty. Missing or repeated ids and repeated
    rows pass through, other columns are ignored, and an empty table gives an empty one.
    """
    proposed = materialize(propose_candidates(docs, kinds))
    return classify_candidates(
        proposed, train_span_classifiers(proposed, kinds), threshold
    )
