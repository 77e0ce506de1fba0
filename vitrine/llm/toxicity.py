"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram that a text holds is a feature, scaled by its naive Bayes log-count ratio between
toxic and other texts (Wang and Manning, "Baselines and Bigrams", 2012). The ratios and the
weights come from at most FIT_ROWS labelled texts; the model is a fixed-size table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vitrine.llm.staging import stage
from vitrine.llm.words import chunks, lower, utf8

#: Labelled texts that the model is fitted on, at most: those with the smallest hashed ids.
FIT_ROWS = 20_000
#: Features with the most telling ratios, at most, and texts that must hold each at least.
FEATURES, LEAST_TEXTS = 8192, 5
SIZES = (3, 4, 5)
TABLE_BITS = 20
_FIT_TEXTS = 1024
#: Texts whose n-grams are listed together; the lists need about a hundred times as much memory.
CHUNK_BYTES = 1 << 18


@dataclass
class Model:
    """weights has a value for each hashed n-gram, 0 for those that say nothing."""

    weights: np.ndarray
    bias: float


def held_features(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each run of texts: first row, end row, and pairs of text and n-gram that it holds.

    wanted marks the n-grams to look for; without it all count.
    """
    data, offsets = utf8(column)
    for at, end in chunks(offsets, CHUNK_BYTES):
        part = lower(data[offsets[at] : offsets[end]])
        characters = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
        count = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        first = count[offsets[at : end + 1] - offsets[at]]
        owner = np.repeat(np.arange(end - at), np.diff(first))
        pairs = []
        for size in SIZES:
            n = max(0, len(characters) - size + 1)
            grams = np.full(n, size, np.uint64)
            for i in range(size):
                grams = (grams ^ characters[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
                grams ^= grams >> np.uint64(29)
            grams = (grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            keep = owner[:n] == owner[size - 1 :]
            if wanted is not None:
                keep &= wanted[grams]
            pairs.append((owner[:n][keep] << TABLE_BITS) | grams[keep])
        pairs = np.unique(np.concatenate(pairs))
        yield at, end, pairs >> TABLE_BITS, pairs & ((1 << TABLE_BITS) - 1)


def _text_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and other texts hold each n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << TABLE_BITS), np.int64)
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            for at, _, owner, grams in held_features(batch["text"]):
                for label in (0, 1):
                    totals[label] += np.bincount(grams[toxic[at + owner] == label], minlength=1 << TABLE_BITS)
        grams = np.flatnonzero(totals.sum(0))
        yield pa.record_batch({"gram": grams, "clean": totals[0][grams], "toxic": totals[1][grams]})

    parts = labelled.mapInArrow(count, "gram bigint, clean bigint, toxic bigint")
    return parts.groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _fit_weights(
    features: np.ndarray, ends: np.ndarray, ratios: np.ndarray, toxic: np.ndarray, steps: int = 300, penalty: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent over the features that texts hold.

    Text i holds features[ends[i] : ends[i + 1]], each with its ratio as value. Texts are read a
    thousand at a time, so that only their feature numbers are kept in memory.
    """
    n = len(toxic)

    def slope_at(weights: np.ndarray, error_of: Callable[[np.ndarray, slice], np.ndarray]) -> np.ndarray:
        """Sums over texts of error times value, for each feature and the bias."""
        scaled, total, bias = weights[:-1] * ratios, np.zeros(len(ratios)), 0.0
        for at in range(0, n, _FIT_TEXTS):
            texts = slice(at, min(at + _FIT_TEXTS, n))
            held = features[ends[at] : ends[texts.stop]].astype(np.intp)
            owner = np.repeat(np.arange(texts.stop - at), np.diff(ends[at : texts.stop + 1]))
            error = error_of(np.bincount(owner, scaled[held], texts.stop - at) + weights[-1], texts)
            total += np.bincount(held, error[owner], len(ratios))
            bias += error.sum()
        return np.append(total * ratios, bias)

    # The largest eigenvalue of the matrix product bounds the curvature.
    probe = np.ones(len(ratios) + 1)
    size = 1.0
    for _ in range(20):
        probe = slope_at(probe / np.linalg.norm(probe), lambda score, _: score)
        size = np.linalg.norm(probe)
    step = 1 / (0.3 * size / n + penalty)

    def error(score: np.ndarray, texts: slice) -> np.ndarray:
        return (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic[texts]) / n

    weights = np.zeros(len(ratios) + 1)
    ahead = weights
    for i in range(steps):
        slope = slope_at(ahead, error)
        slope[:-1] += penalty * ahead[:-1]
        new = ahead - step * slope
        ahead = new + i / (i + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """A model from texts of docs that labels marks as toxic (1) or not (0).

    Rows without an id or a label are left out, and so are ids whose labels differ. Without
    labelled texts every text scores 0, with one kind of label only its value.
    """
    sample = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").cast("int").alias("most"))
        .where("toxic = most")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(fit_rows)
        .select("doc_id", "toxic")
    )
    labelled = stage(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled-texts")
    totals = labelled.groupBy("toxic").count().collect()
    n = {row["toxic"]: row["count"] for row in totals}
    table = np.zeros(1 << TABLE_BITS)
    if len(n) < 2:
        return Model(table, 50.0 if 1 in n else -50.0)

    def rate(label: str, count: int):
        return (F.col(label) + 1) / F.lit(count + 2)

    ratio = F.log(rate("toxic", n[1]) / rate("clean", n[0]))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    telling = (
        _text_counts(labelled)
        .where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS)
        .select("gram", ratio.alias("ratio"), F.abs(ratio / spread).alias("telling"))
        .orderBy(F.desc("telling"), "gram")
        .limit(FEATURES)
        .toPandas()
    )
    grams = telling["gram"].to_numpy(np.int64)
    place = np.full(1 << TABLE_BITS, -1)
    place[grams] = np.arange(len(grams))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, owner, held in held_features(batch["text"], place >= 0):
                ends = np.searchsorted(owner, np.arange(end - at + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, place[held].astype(np.int16))
                yield pa.record_batch({"toxic": batch["toxic"][at:end], "features": lists})

    rows = labelled.mapInArrow(features, "toxic int, features array<smallint>").toArrow()
    lists = rows["features"].combine_chunks()
    ratios = telling["ratio"].to_numpy()
    weights, bias = _fit_weights(lists.flatten().to_numpy(), lists.offsets.to_numpy(), ratios, rows["toxic"].to_numpy().astype(float))
    table[grams] = weights * ratios
    return Model(table, bias)


def score_toxicity(docs: DataFrame, model: Model, score_column: str = "score") -> DataFrame:
    """docs with score_column, the probability (0 to 1) that a text is toxic.

    The whole text counts. Null and empty texts hold no features and get the model's base
    rate. A column of docs with that name is replaced.
    """
    kept = docs.drop(score_column).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        for batch in batches:
            total = np.full(batch.num_rows, bias)
            for at, end, owner, grams in held_features(batch["text"], weights != 0):
                total[at:end] += np.bincount(owner, weights[grams], end - at)
            columns = {name: batch[name] for name in kept.names}
            yield pa.record_batch(columns | {score_column: 1 / (1 + np.exp(-np.clip(total, -50, 50)))})

    return docs.mapInArrow(score, StructType([*kept.fields, StructField(score_column, DoubleType())]))


def drop_above(docs: DataFrame, model: Model, limit: float) -> DataFrame:
    """docs whose toxicity is below limit, with their own columns only."""
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return score_toxicity(docs, model, name).where(F.col(name) < limit).drop(name)
