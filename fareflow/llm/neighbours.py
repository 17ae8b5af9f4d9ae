"""Approximate nearest neighbours by inner product, over a distributed inverted multi-index.

Each vector is assigned to a cell (see ``multi_index``), and cells are packed into equal-sized
shards; a large cell spans several. Each query probes its nearest cells and is routed to the shards
that hold them, where candidates are reranked by exact inner product. Hot shards are replicated
across salted partitions (lanes), which bounds the number of entries and queries in each task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fareflow.llm.documents import hash_sample
from fareflow.llm.multi_index import Quantiser
from fareflow.llm.words import expand_counts
from fareflow.operators.combine import summarize_groups
from fareflow.schemas import concat_schemas
from fareflow.scratch import materialize
from fareflow.sources.tables import create_empty_dataframe

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 1024

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PROBE_BATCH_SIZE = 1024
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "cell": pa.int32(),
        "score": pa.float64(),
    }
)


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for finite, non-zero vectors, one per non-null id."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    by_id = df.where(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


@dataclass(frozen=True)
class _ShardLayout:
    """Mapping from cells to shards of ``shard_size`` slots each.

    Cell ``c`` occupies ``sizes[c]`` slots starting at offset ``starts[c]``.
    """

    quantiser: Quantiser
    sizes: np.ndarray
    starts: np.ndarray
    shard_size: int

    def occupied_cells(self, query: np.ndarray) -> Iterator[int]:
        return filter(self.sizes.item, self.quantiser.traverse(query))

    def visits(self, query: np.ndarray, num_probes: int, min_entries: int) -> pa.Table:
        """Return the ``cells`` to probe for a query, grouped by ``shard``.

        Selects the nearest ``num_probes`` non-empty cells, or more to cover ``min_entries``.
        """
        nearest = self.occupied_cells(query)
        cells = list(islice(nearest, num_probes))
        while (
            self.sizes[cells].sum() < min_entries
            and (cell := next(nearest, None)) is not None
        ):
            cells.append(cell)
        cells = np.sort(np.array(cells, np.int32))
        first_shard = self.starts[cells] // self.shard_size
        last_shard = (self.starts[cells] + self.sizes[cells] - 1) // self.shard_size
        cell_idx, offsets = expand_counts(last_shard - first_shard + 1)
        shards, boundaries = np.unique(
            first_shard[cell_idx] + offsets, return_index=True
        )
        by_shard = pa.ListArray.from_arrays(
            np.append(boundaries, len(cell_idx)), cells[cell_idx]
        )
        return pa.table({"shard": shards, "cells": by_shard})


def _rerank(entries: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` entries from each query's probed cells.

    A matrix product may round equal vectors differently, so it is only used to shortlist
    candidates. Their scores are recomputed with a sequential sum to be deterministic across tasks.
    """
    if not len(entries) or not len(queries):
        return _NEIGHBOUR_SCHEMA.empty_table()
    entries = entries.sort_by("cell")
    vectors = _to_matrix(entries["embedding"])
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    tolerance = 4 * np.finfo(float).eps * vectors.shape[1] * np.abs(vectors).max()
    results = []
    query_cols = (
        queries["query_id"].to_numpy(),
        _to_matrix(queries["embedding"]),
        queries["cells"],
    )
    for query_id, query, cell_list in zip(*query_cols):
        probed_cells = cell_list.values.to_numpy()
        starts = cells.searchsorted(probed_cells, "left")
        cell_idx, offsets = expand_counts(
            cells.searchsorted(probed_cells, "right") - starts
        )
        rows = starts[cell_idx] + offsets
        rows = rows[ids[rows] != query_id]
        if len(rows) > k:
            approx = vectors.take(rows, axis=0) @ query
            rows = rows[
                ~(
                    approx
                    < np.partition(approx, -k)[-k] - tolerance * np.abs(query).sum()
                )
            ]
        scores = np.cumsum(vectors[rows] * query, axis=1)[:, -1]
        top_k = np.lexsort((ids[rows], -scores))[:k]
        rows = rows[top_k]
        results.append(
            (np.full(len(rows), query_id), ids[rows], cells[rows], scores[top_k])
        )
    return pa.table(list(map(np.concatenate, zip(*results))), schema=_NEIGHBOUR_SCHEMA)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``entries`` (``vec_id``, ``embedding``, ``cell``) and their shard layout."""

    entries: DataFrame
    dimensions: int
    layout: _ShardLayout

    @classmethod
    def build(
        cls, embeddings: DataFrame, *, fit_rows: int = 20_000, shard_size: int = 8_192
    ) -> "VectorIndex | None":
        """Index all valid vectors, fitting the codebooks on a sample of ``fit_rows`` rows.

        Returns None if there are no valid vectors.
        """
        vectors = materialize(select_valid_vectors(embeddings))
        length_counts = vectors.groupBy(size("embedding").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), "length").first()
        if most_common is None:
            return None
        dimensions, num_vectors = most_common
        vectors = vectors.where(size("embedding") == dimensions)
        sample = hash_sample(vectors, "vec_id", fit_rows).toArrow()["embedding"]
        num_centroids = min(
            math.ceil(math.sqrt(num_vectors / ENTRIES_PER_CELL)), MAX_CENTROIDS
        )
        quantiser = Quantiser.fit(_to_matrix(sample), num_centroids)

        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells(_to_matrix(batch)), pa.int32())

        entries = materialize(
            vectors.withColumn("cell", arrow_udf(assign_cells, "int")("embedding"))
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(quantiser.cell_count, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        balanced_shard_size = math.ceil(
            num_vectors / math.ceil(num_vectors / shard_size)
        )
        layout = _ShardLayout(
            quantiser, sizes, np.cumsum(sizes) - sizes, balanced_shard_size
        )
        return cls(entries, dimensions, layout)

    def search(
        self, queries: DataFrame, k: int, num_probes: int, lane_size: int = 4_096
    ) -> DataFrame:
        """Find the top ``k`` neighbours of each query by probing ``num_probes`` cells.

        Returns ``query_id``, ``rank``, ``vec_id``, ``score`` and ``cell``.
        """
        layout = self.layout

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch["embedding"])):
                    for probes in layout.visits(query, num_probes, k + 1).to_batches(
                        _PROBE_BATCH_SIZE
                    ):
                        columns = (
                            batch.take(np.full(len(probes), row)).columns
                            + probes.columns
                        )
                        yield pa.record_batch(
                            columns, batch.column_names + probes.column_names
                        )

        def assign_shards(cell: pa.Array, salt: pa.Array) -> pa.Array:
            cell, salt = cell.to_numpy(), salt.to_numpy()
            return pa.array(
                (layout.starts[cell] + salt % layout.sizes[cell]) // layout.shard_size
            )

        # Queries are small but compute-heavy, so AQE must not coalesce their partitions by size.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        valid_queries = (
            self._askable(queries)
            .toDF("query_id", "embedding")
            .repartition(num_partitions)
        )
        routed_schema = concat_schemas(
            valid_queries.schema, StructType.fromDDL("shard long, cells array<int>")
        )
        routed = materialize(valid_queries.mapInArrow(route_queries, routed_schema))
        query_counts = summarize_groups(routed, ["shard"])
        lane_counts = query_counts.select(
            "shard", ceil(col("count") / lane_size).alias("lanes")
        )
        lane_counts = materialize(lane_counts)
        query_salt = pmod(xxhash64("query_id"), "lanes")
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        shard = arrow_udf(assign_shards, "long")("cell", xxhash64("vec_id"))
        salted_queries = routed.join(lane_counts, "shard").withColumn(
            "lane", query_salt
        )
        sharded_entries = self.entries.withColumn("shard", shard).join(
            lane_counts, "shard"
        )
        scored = (
            sharded_entries.withColumn("lane", all_salts)
            .groupBy("shard", "lane")
            .cogroup(salted_queries.drop("lanes").groupBy("shard", "lane"))
            .applyInArrow(
                lambda left, right: _rerank(left, right, k),
                from_arrow_schema(_NEIGHBOUR_SCHEMA),
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return scored.select("query_id", rank, "vec_id", "score", "cell").where(
            col("rank") <= k
        )

    def probes_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Return the minimum probe count that achieves ``recall`` on ``sample_size`` queries.

        Recall is measured against a brute-force search over the entire index.
        """
        sample = materialize(hash_sample(self._askable(queries), "vec_id", sample_size))
        exact = self.search(sample, k, self.layout.quantiser.cell_count)
        target_cells = exact.groupBy(col("query_id").alias("vec_id")).agg(
            collect_list("cell")
        )
        depths = []
        for _, cells, vector in target_cells.join(
            sample.drop("draw"), "vec_id"
        ).collect():
            depth_by_cell = {}
            nearest = enumerate(self.layout.occupied_cells(np.array(vector)), 1)
            for cell in cells:
                while cell not in depth_by_cell:
                    depth, probed_cell = next(nearest)
                    depth_by_cell[probed_cell] = depth
                depths.append(depth_by_cell[cell])
        return int(np.quantile(depths or [1], recall, method="higher"))

    def _askable(self, queries: DataFrame) -> DataFrame:
        return select_valid_vectors(queries).where(size("embedding") == self.dimensions)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    **index_options,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, the exact inner product in double precision. Ties go to the smaller id, and a query
    never matches its own id. If there are fewer than ``k`` candidates, all are returned. The probe
    count is tuned on sampled queries to achieve ``recall``.

    Rows are dropped if the id or vector is null, if the vector is zero or contains a null or
    non-finite value, or if its dimension is not the most common one. Duplicate ids keep the vector
    that sorts first. Other columns are ignored; empty input produces an empty result.
    """
    index = VectorIndex.build(embeddings, **index_options)
    if index is None:
        return create_empty_dataframe(
            embeddings.sparkSession, StructType.fromDDL(_RESULT_SCHEMA)
        )
    return index.search(queries, k, index.probes_for(queries, k, recall)).drop("cell")
