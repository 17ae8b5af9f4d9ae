"""Text quality classifier based on learned subword embeddings.

Each text is represented as a bag of hashed words, bigrams and character n-grams. Each hash bucket
has a learned embedding, and their mean feeds a softmax layer (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017). The model is fitted by stochastic gradient descent on a
bounded sample of labelled documents. Scoring is one pass over all documents, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length

from fareflow.llm.documents import (
    hash_sample,
    select_keyed_texts,
    text_udf,
    text_or_empty,
)
from fareflow.llm.words import (
    GOLDEN_RATIO_64,
    TEXT_CHUNK_CHARS,
    WordHasher,
    code_points,
    hash_ngrams,
)
from fareflow.scratch import Scratch

BUCKET_BITS = 19
CHAR_NGRAM_SIZES = range(2, 5)
REPEAT_LOOKBACK = 256
ACCEPT_THRESHOLD = 0.5

_REPEAT_MARKER = np.uint64(1)
_MARKERS_PER_REPEAT = 8
_VECTOR_BLOCKS = 64

Bag = tuple[np.ndarray, np.ndarray]


def subword_buckets(text: str, words: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's words, bigrams and character n-grams, in blocks.

    Mean pooling cannot distinguish a text from repeated copies of it, so a bigram that recurs
    within ``REPEAT_LOOKBACK`` words adds a repetition marker with its own embedding. More distant
    repeats are ignored because they occur in any long text. The marker is emitted several times
    to balance the bigram's many character n-grams.
    """

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * GOLDEN_RATIO_64) >> (64 - BUCKET_BITS)).view(np.int64)

    bigrams = hash_ngrams(words, 2)
    order = np.argsort(bigrams, kind="stable")
    repeats = np.count_nonzero(
        (np.diff(bigrams[order]) == 0) & (np.diff(order) <= REPEAT_LOOKBACK)
    )
    yield to_buckets(words)
    yield to_buckets(bigrams)
    yield to_buckets(np.full(repeats * _MARKERS_PER_REPEAT, _REPEAT_MARKER))

    padded = f" {text} "
    for start in range(0, len(padded), TEXT_CHUNK_CHARS):
        codes = code_points(
            padded[start : start + TEXT_CHUNK_CHARS + CHAR_NGRAM_SIZES[-1]]
        ).astype(np.uint64)
        for size in CHAR_NGRAM_SIZES:
            yield to_buckets(hash_ngrams(codes, size)[:TEXT_CHUNK_CHARS])


def subword_bag(text: str, words: np.ndarray) -> Bag:
    """Return a text's distinct subword buckets and their relative frequencies."""
    blocks = [
        np.unique(block, return_counts=True) for block in subword_buckets(text, words)
    ]
    block_buckets, counts = map(np.concatenate, zip(*blocks))
    buckets, inverse = np.unique(block_buckets, return_inverse=True)
    return buckets.astype(np.int32), (
        np.bincount(inverse, counts) / counts.sum()
    ).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class QualityModel:
    """Bucket embeddings and a softmax layer over the classes 0 (reject) and 1 (keep)."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of class 1.

        The output layer is linear, so it is precomputed for each bucket's embedding. Tasks then
        average one scalar per subword from a lookup table whose size is fixed by ``BUCKET_BITS``.
        """
        margins = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        bias = float(self.bias[1] - self.bias[0])
        hasher = WordHasher()

        def compute_logit(text: str, words: np.ndarray) -> float:
            total = count = 0
            for block in subword_buckets(text, words):
                total += margins.take(block).sum(dtype=np.float64)
                count += len(block)
            return total / count + bias

        def predict_proba(texts: list[str]) -> np.ndarray:
            logits = np.fromiter(
                map(compute_logit, texts, hasher.hashes(texts)), np.float64
            )
            return 0.5 + 0.5 * np.tanh(logits / 2)

        return text_udf(predict_proba, pa.float64())(text)


def fit_sgd(
    bags: Sequence[Bag],
    labels: Sequence[int],
    dimensions: int,
    epochs: int,
    learning_rate: float,
) -> QualityModel:
    """Fit a model with SGD, one bag per step, decaying the learning rate linearly to zero.

    Each embedding update is divided by the L2 norm of the bag's frequencies. Otherwise, the many
    small frequencies of a long text would barely change its mean embedding.
    """
    rng = np.random.default_rng(0)
    vectors = np.zeros((2**BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    example_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, index in enumerate(example_order):
        buckets, freqs = bags[index]
        embeddings = vectors.take(buckets, axis=0)
        mean = freqs @ embeddings
        error = _softmax(mean @ output + bias)
        error[labels[index]] -= 1
        error *= learning_rate * (1 - step / len(example_order))
        vectors[buckets] = embeddings - np.outer(
            freqs / np.linalg.norm(freqs), output @ error
        )
        output -= np.outer(mean, error)
        bias -= error
    return QualityModel(vectors, output, bias)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4_000,
    max_bytes: int = 16 * 2**20,
    dimensions: int = 8,
    epochs: int = 5,
    learning_rate: float = 0.3,
) -> QualityModel:
    """Fit a model to the documents whose ``quality`` in ``labels`` is 0 or 1.

    Sampling is hash-based and independent of partitioning. To bound training memory, it stops at
    ``max_examples`` documents or after the one that reaches ``max_bytes`` of text. Texts are not
    truncated, and null text is treated as empty. Labels that are null, lack an id or conflict are
    ignored, and rows are deduplicated. With no training examples, every score is 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("int")).alias("label"))
        .filter(col("label").isin(0, 1))
    )
    texts = select_keyed_texts(docs)
    sizes = texts.select(
        "key", "key.doc_id", octet_length("text").alias("bytes")
    ).distinct()
    preceding_bytes = F.sum("bytes").over(Window.orderBy("draw")) - col("bytes")
    with Scratch(docs.sparkSession) as scratch:
        labelled = scratch.materialize(sizes.join(valid_labels, "doc_id"))
        sample = hash_sample(labelled, "key", max_examples)
        sample = sample.withColumn("fits", preceding_bytes < max_bytes).filter("fits")
        train_df = texts.join(broadcast(sample), "key").dropDuplicates(["key"])
        examples = train_df.select(
            "draw", col("label").cast("int"), col("text").cast("binary")
        )
        return _fit_on_executor(examples, dimensions, epochs, learning_rate)


def _fit_on_executor(
    examples: DataFrame, dimensions: int, epochs: int, learning_rate: float
) -> QualityModel:
    """Run SGD over the bounded sample on one executor, so only the weights are collected."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bags, labels = WordHasher(), [], []
        for batch in batches:
            texts = (data.as_py().decode(errors="replace") for data in batch["text"])
            bags += [subword_bag(text, *hasher.hashes([text])) for text in texts]
            labels += batch["label"].to_pylist()
        model = fit_sgd(bags, labels, dimensions, epochs, learning_rate)
        for block in (
            model.bias,
            model.output,
            *np.array_split(model.vectors, _VECTOR_BLOCKS),
        ):
            yield pa.record_batch({"weights": [block.tobytes()]})

    weights_df = (
        examples.repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(fit_partition, "weights binary")
    )
    blocks = [np.frombuffer(row.weights, np.float32) for row in weights_df.collect()]
    if not blocks:
        return fit_sgd([], [], dimensions, epochs, learning_rate)
    bias, output, *vectors = blocks
    vectors = np.concatenate(vectors).reshape(-1, dimensions)
    return QualityModel(vectors, output.reshape(dimensions, -1), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) for every row.

    Only the text is scored, without truncation; null text is treated as empty. Null or duplicate
    ids and duplicate rows are preserved, other columns are ignored, and empty input produces an
    empty result.
    """
    scored = docs.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that ``score_quality`` would predict as 1, with all columns unchanged."""
    return docs.filter(model.score(text_or_empty()) >= ACCEPT_THRESHOLD)
