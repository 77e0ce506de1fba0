"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

An anchor's positives are its best rows of the same label. Each positive asks for the best rows of
other labels whose score lies between a share of its own score and that score. These windows
overlap, so they are not answered one by one: the positives' scores, as upper limits, cut the
score axis into disjoint slots, and each task keeps only the best few rows of a slot. The best rows
below an upper limit are then those of its own slot merged with the best of all lower slots.

Anchors go out in blocks of bounded size, and each block is scored against all rows where they
lie, so rows are never shuffled and no task holds more than the best few for each anchor and slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import stage

POSITIVES, NEGATIVES = 5, 5
#: Least score of a negative, in percent of the positive's score.
LEAST_PERCENT = 80
#: Vector components are multiplied by this and rounded down, which makes scores exact.
SCALE = 256
BLOCK_ANCHORS = 32_768
_ROWS, _ANCHORS = 1024, 1024
_LARGEST = 1 << 28

FOUND = "anchor_id bigint, slot int, score bigint, vec_id bigint"


class BestRows:
    """The k best rows for each key: highest scores first, then smallest ids."""

    def __init__(self, keys: int, k: int):
        self.k = k
        self.least = np.full(keys, np.iinfo(np.int64).min)
        self.kept = tuple(np.zeros(0, np.int64) for _ in range(3))

    def add(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows; those that score below a full key's last row are passed over."""
        new = scores >= self.least[keys]
        if not new.any():
            return
        keys, scores, ids = (np.concatenate([a, b[new]]) for a, b in zip(self.kept, (keys, scores, ids), strict=True))
        order = np.lexsort((ids, -scores, keys))
        keys, scores, ids = keys[order], scores[order], ids[order]
        place = np.arange(len(keys)) - np.searchsorted(keys, keys)
        best = place < self.k
        last = place == self.k - 1
        self.least[keys[last]] = scores[last]
        self.kept = keys[best], scores[best], ids[best]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; whole numbers below 2**53 are exact as floats, which multiply faster."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _search(points: DataFrame, anchors: pa.Table, limits: np.ndarray | None, k: int, percent: int) -> DataFrame:
    """The k best rows for each anchor and slot.

    Without limits these are rows of the anchor's label, all in slot 0. With limits, which has each
    anchor's upper limits in descending order, they are rows of other labels; a row belongs to the
    lowest limit that it doesn't exceed, and rows below that limit's window are left out.
    """
    ids, labels, vectors = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"].combine_chunks())
    shared = points.sparkSession.sparkContext.broadcast((ids, labels, vectors, limits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, limits = shared.value
        slots = 1 if limits is None else limits.shape[1]
        best = BestRows(len(ids) * slots, k)
        for whole in batches:
            for part in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(part, _ROWS)
                row_ids, row_labels, rows = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"])
                for at in range(0, len(ids), _ANCHORS):
                    scores = _scores(vectors[at : at + _ANCHORS], rows)
                    alike = labels[at : at + _ANCHORS, None] == row_labels
                    if limits is None:
                        wanted = alike & (ids[at : at + _ANCHORS, None] != row_ids)
                    else:
                        wanted = ~alike & (scores <= limits[at : at + _ANCHORS, :1])
                    anchor, row = np.nonzero(wanted)
                    score, slot = scores[anchor, row], 0
                    if limits is not None:
                        own = limits[at + anchor]
                        slot = (own >= score[:, None]).sum(1) - 1
                        inside = 100 * score >= percent * own[np.arange(len(own)), slot]
                        anchor, row, score, slot = anchor[inside], row[inside], score[inside], slot[inside]
                    best.add((at + anchor) * slots + slot, score, row_ids[row])
        keys, scores, found = best.kept
        yield pa.record_batch({"anchor_id": ids[keys // slots], "slot": (keys % slots).astype(np.int32), "score": scores, "vec_id": found})

    first = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return points.mapInArrow(find, FOUND).withColumn("place", F.row_number().over(first)).where(F.col("place") <= k)


def _upper_limits(anchors: pa.Table, positives: pa.Table, most: int) -> np.ndarray:
    """Each anchor's positive scores in descending order, filled up with the lowest number."""
    limits = np.full((anchors.num_rows, most), np.iinfo(np.int64).min // 128)
    ids = anchors["vec_id"].to_numpy()
    order = np.argsort(ids)
    rows = order[np.searchsorted(ids, positives["anchor_id"].to_numpy(), sorter=order)]
    limits[rows, positives["place"].to_numpy() - 1] = positives["score"].to_numpy()
    return limits


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """The hardest negatives for each anchor and positive.

    vectors has vec_id, label and embedding, all of one length; is_anchor says which rows are
    anchors. A row's score is its inner product with the anchor, of components multiplied by SCALE
    and rounded down; ties go to the smaller vec_id. An anchor's positives are its best other rows
    of the same label, as many as positives says. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score: the best rows of other labels that score from
    least_percent of the positive's score up to that score, as many as negatives says.

    Rows without an id, a label or a vector take no part, nor do those with null, non-finite or huge
    components (2**28 or more once multiplied). Repeated rows count once. Anchors without positives,
    positives below 0 and empty tables give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * SCALE < _LARGEST)) & (F.size(vector) > 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("label").cast("bigint").alias("label"),
        F.transform(vector, lambda x: F.floor(x * SCALE)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = stage(rows.distinct(), "labelled-vectors")
    points, anchors = rows.drop("is_anchor"), rows.where("is_anchor").drop("is_anchor")
    blocks = -(-anchors.count() // block_anchors)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))
    out = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for number in range(blocks):
        asked = anchors.where(block == number).toArrow()
        if not asked.num_rows:
            continue
        near = stage(_search(points, asked, None, positives, least_percent), "positives")
        limits = _upper_limits(asked, near.select("anchor_id", "score", "place").toArrow(), positives)
        slots = _search(points, asked, limits, negatives, least_percent)
        out = out.unionByName(stage(_merged(near, slots, negatives, least_percent), "hard-negatives"))
    return out


def _merged(positives: DataFrame, slots: DataFrame, k: int, percent: int) -> DataFrame:
    """The k best rows below each positive's score, out of its own slot and all lower ones."""
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "slot")))
    # An anchor has at most k rows in each of its few slots.
    of_anchor = slots.groupBy("anchor_id").agg(ranked.alias("ranked"))
    # Positives of equal score share the slot of the last of them.
    ties = Window.partitionBy("anchor_id", "score")
    asked = positives.withColumn("slot", F.max("place").over(ties) - 1).withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"})
    suffix = F.slice(F.filter("ranked", lambda row: row["slot"] >= F.col("slot")), 1, k)
    inside = F.filter(suffix, lambda row: -100 * row["below"] >= percent * F.col("positive_score"))
    found = asked.join(of_anchor, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("place", "row"))
    return found.select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("row.vec_id").alias("negative_id"),
        "positive_score",
        (-F.col("row.below")).alias("negative_score"),
    )
