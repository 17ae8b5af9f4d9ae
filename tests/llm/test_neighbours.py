"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fareflow.llm.multi_index import Quantiser
from fareflow.llm.neighbours import VectorIndex, find_nearest_neighbours
from fareflow.llm.queries import embedding_neighbours
from tests.builders import frame
from tests.compare import rows
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, records):
    return with_conflicting_columns(
        frame(spark, "vec_id long, embedding array<float>", records)
    )


def reference_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        query_vector = np.asarray(vectors[query_id], np.float64)
        scored = sorted(
            (-(query_vector @ vector), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        neighbours += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return neighbours


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    quantiser = Quantiser.fit(rng.normal(size=(200, 5)), 9)
    query = rng.normal(size=5)
    distances = -np.add.outer(quantiser.first @ query[:3], quantiser.second @ query[3:])
    assert list(quantiser.traverse(query)) == np.argsort(distances.ravel()).tolist()


def test_recall_and_exact_scores_on_sample_data(spark, data_root):
    columns = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], map(np.array, columns["embedding"])))
    expected = reference_knn(vectors, [i for i in vectors if i % 20 == 0], 20)
    actual = rows(embedding_neighbours(spark, str(data_root / "sf0.1")))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            vectors[query_id] @ vectors[neighbour_id], abs=1e-14
        )


def test_skewed_cell_spans_shards_and_query_batches_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(1)
    vectors = {
        i: rng.integers(1, 9, 4) * rng.choice([-1.0, 1.0], 4) for i in range(300)
    }
    vectors |= dict.fromkeys(range(0, 300, 3), np.array([9.0, 9, 9, 9]))
    vectors_df = embeddings(
        spark, [(i, vector.tolist()) for i, vector in vectors.items()]
    )
    index = VectorIndex.build(vectors_df, shard_size=40)
    assert index.layout.sizes.max() > 2 * index.layout.shard_size
    cell_count = index.layout.quantiser.cell_count
    result_df = index.search(
        vectors_df.filter("vec_id < 30"), 5, cell_count, lane_size=8
    ).drop("cell")
    assert rows(result_df) == reference_knn(vectors, range(30), 5)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_records = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [5.0, 5.0]),
        (2, [-2.0, 1.0]),
        (3, [0.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1],
        [1, -math.inf],
        [1.0] * 9000,
    ]
    vectors_df = embeddings(
        spark, [*valid_records, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 4)]
    )
    expected = reference_knn({1: [1.0, 0], 2: [-2.0, 1], 3: [0, 3.0]}, [1, 2, 3], 20)
    assert rows(find_nearest_neighbours(vectors_df, vectors_df, 20)) == expected


def test_returns_empty_result_without_vectors_queries_or_candidates(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [2.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        result_df = find_nearest_neighbours(vectors_df, queries_df, 3)
        assert rows(result_df) == []
        assert [dtype for _, dtype in result_df.dtypes] == [
            "bigint",
            "int",
            "bigint",
            "double",
        ]
