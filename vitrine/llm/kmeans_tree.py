"""Approximate nearest neighbours by largest inner product, with a hierarchical k-means tree.

The tree is fitted on at most FIT_VECTORS vectors and every vector is filed under one of its
leaves. A query walks the tree best bin first: a priority queue holds the branches not yet taken,
by the inner product with their centres, and yields leaves in order. How many leaves are visited
is widened on sampled queries until the recall there reaches WANTED_RECALL.

Leaves are searched in blocks of bounded size, and of equal vectors only those with the smallest
ids are candidates, since no others can be among the nearest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import stage

FIT_VECTORS = 30_000
BRANCHES, LEAF_VECTORS = 8, 128
WANTED_RECALL, TRIED_QUERIES = 0.98, 300
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024


@dataclass
class Tree:
    """centres of all nodes; children lists a node's first and end child, leaves have none."""

    centres: np.ndarray
    children: list[tuple[int, int]]
    visits: int = 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector is filed under."""
        at = np.zeros(len(vectors), np.int64)
        todo = np.arange(len(vectors))
        while len(todo):
            for node in np.unique(at[todo]):
                begin, end = self.children[node]
                own = todo[at[todo] == node]
                if begin < end:
                    at[own] = begin + _nearest(vectors[own], self.centres[begin:end])
            todo = todo[[self.children[n][0] < self.children[n][1] for n in at[todo]]]
        return at

    def leaves_for(self, query: np.ndarray, visits: int) -> list[int]:
        """The first leaves that a query visits."""
        likeness = self.centres @ query
        queue, found = [(0.0, 0)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            begin, end = self.children[node]
            if begin == end:
                found.append(node)
            for child in range(begin, end):
                heapq.heappush(queue, (-likeness[child], child))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, 1)


def _centres(vectors: np.ndarray, random: np.random.Generator) -> np.ndarray:
    centres = vectors[random.choice(len(vectors), BRANCHES, replace=False)]
    for _ in range(12):
        owner = _nearest(vectors, centres)
        centres = np.stack([vectors[owner == i].mean(0) if (owner == i).any() else centres[i] for i in range(BRANCHES)])
    return centres


def fit_tree(vectors: np.ndarray, k: int) -> Tree:
    """A tree over the vectors, with as many visits as sampled queries need for k neighbours."""
    random = np.random.default_rng(0)
    centres, children, members = [vectors.mean(0)], [(0, 0)], [np.arange(len(vectors))]
    node = 0
    while node < len(centres):
        own = members[node]
        if len(own) > LEAF_VECTORS:
            split = _centres(vectors[own], random)
            owner = _nearest(vectors[own], split)
            parts = [own[owner == i] for i in range(BRANCHES)]
            if max(map(len, parts)) < len(own):
                children[node] = (len(centres), len(centres) + BRANCHES)
                centres += list(split)
                children += [(0, 0)] * BRANCHES
                members += parts
        node += 1
    tree = Tree(np.array(centres), children)
    leaf = tree.leaf_of(vectors)
    tried = random.choice(len(vectors), min(TRIED_QUERIES, len(vectors)), replace=False)
    needed = []
    for i in tried:
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        order = {leaf_id: n for n, leaf_id in enumerate(tree.leaves_for(vectors[i], len(centres)), 1)}
        needed += [order[leaf[j]] for j in np.argsort(-scores)[: min(k, len(vectors) - 1)]]
    tree.visits = int(np.quantile(needed, WANTED_RECALL, method="higher")) if needed else 1
    return tree


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search_block(block: pa.Table, k: int) -> pa.Table:
    is_query = block["is_query"].to_numpy()
    ids, vectors = block["vec_id"].to_numpy(), _matrix(block["vector"])
    found_ids, found_vectors = ids[~is_query], vectors[~is_query]
    out: list[list] = [[], [], []]
    for query_id, query in zip(ids[is_query], vectors[is_query], strict=True):
        rough = found_vectors @ query
        rough[found_ids == query_id] = -np.inf
        least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
        # Equal vectors must score alike: a product's last bits depend on a row's place in it.
        near = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least))) & (rough > -np.inf) if least > -np.inf else rough > -np.inf)
        scores = (found_vectors[near] * query).sum(1)
        best = np.lexsort((found_ids[near], -scores))[:k]
        out[0] += [query_id] * len(best)
        out[1] += found_ids[near][best].tolist()
        out[2] += scores[best].tolist()
    return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors found nearest to each query: query_id, rank, vec_id and score.

    Both tables have vec_id and embedding, of one length. Nearness is the inner product in double
    precision; ties go to the smaller vec_id, and a vector is no neighbour of a query with its own
    id. Vectors that are null or all zeros, or that hold null or non-finite numbers, take no part,
    nor do rows without an id. Repeated rows count once.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
        return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"))

    alike = Window.partitionBy("vector").orderBy("vec_id")
    found = usable(vectors).withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)
    found = stage(found.select("vec_id", "vector").distinct(), "vectors")
    asked = usable(queries).distinct()
    sample = found.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).toArrow()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if not sample.num_rows:
        return found.sparkSession.createDataFrame([], empty)
    tree = found.sparkSession.sparkContext.broadcast(fit_tree(_matrix(sample["vector"]), k))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.value.leaf_of(_matrix(batch["vector"]))))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [tree.value.leaves_for(query, tree.value.visits) for query in _matrix(batch["vector"])]
                yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    filed = stage(found.mapInArrow(file, "vec_id bigint, vector array<double>, leaf bigint"), "leaves")
    visits = asked.mapInArrow(visit, "vec_id bigint, vector array<double>, leaves array<bigint>")
    visits = stage(visits.select("vec_id", "vector", F.explode("leaves").alias("leaf")), "visits")

    def parts(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / F.lit(most)).cast("int").alias(name))

    blocks = parts(filed, BLOCK_VECTORS, "vector_parts").join(parts(visits, BLOCK_QUERIES, "query_parts"), "leaf")
    own, every = F.xxhash64("vec_id"), lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    held = filed.join(blocks, "leaf").select(
        "vec_id", "vector", "leaf", F.pmod(own, "vector_parts").cast("int").alias("vector_part"), every("query_parts").alias("query_part"), F.lit(False).alias("is_query")
    )
    wanted = visits.join(blocks, "leaf").select(
        "vec_id", "vector", "leaf", every("vector_parts").alias("vector_part"), F.pmod(own, "query_parts").cast("int").alias("query_part"), F.lit(True).alias("is_query")
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, k)

    near = held.unionByName(wanted).groupBy("leaf", "vector_part", "query_part")
    near = near.applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
