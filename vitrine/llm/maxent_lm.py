"""Log-probabilities of texts under a hashed maximum-entropy language model.

A token's probability is that of its class given the context, times that of the word in its
class given the context. Both are softmaxes over sums of hashed feature rows: the word before,
the two before together, and the one before last alone (a skip feature). The most frequent
words have classes of CLASS_WORDS by frequency; all others share a last class, in which a
word's probability comes from its count.

Word counts cover all training texts and stay distributed; only those of LOOKUP_WORDS frequent
words go to the executors as a table, the rest are joined. Training reads all training texts
once: in each round every task descends from the shared weights over its own texts, and the
updates, of a fixed size for each task, are averaged in a tree of small groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import stage, text_key
from vitrine.llm.words import NOT_SPACE, Words, mix, word_chunks

CLASSES, CLASS_WORDS = 32, 64
LOOKUP_WORDS = 1 << 17
CLASS_ROWS, WORD_ROWS = 1 << 13, 1 << 14
ROUNDS = 2
BATCH_TOKENS = 4096
#: Feature rows with so many errors in a batch at most are summed together.
ADDED_TOGETHER = 8
SLICE_ROWS = 512
MERGED_UPDATES = 16
TASK_PARTITIONS = 8

END, START = np.uint64(1), np.uint64(2)


@dataclass
class Vocabulary:
    """Frequent words, sorted by hash, with their counts and ranks by frequency."""

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    train_tokens: int
    train_words: int

    @property
    def modelled(self) -> int:
        return min(len(self.words), CLASSES * CLASS_WORDS)


@dataclass
class Weights:
    """Feature rows of the class softmax and of the softmaxes within classes, and their biases."""

    of_class: np.ndarray
    of_word: np.ndarray
    class_bias: np.ndarray
    word_bias: np.ndarray


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a run of texts, each text's number, and hashed context features (3 columns)."""
    tokens = np.insert(words.hashes, words.first[1:], END)
    first = words.first + np.arange(len(words.first))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    before = np.concatenate([[START], tokens[:-1]])
    before[first[:-1]] = START
    skipped = np.concatenate([[START], before[:-1]])
    skipped[first[:-1]] = START
    features = np.stack([mix(before * np.uint64(3)), mix(before * np.uint64(5) + mix(skipped)), mix(skipped * np.uint64(7))], 1)
    return tokens, owner, features


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token (word, count) occurs in docs; every text ends with a token END."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.full(batch.num_rows, END)]
            parts += [words.hashes for *_, words in word_chunks(batch["text"], NOT_SPACE)]
            found, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch({"word": found.view(np.int64), "count": counts})

    parts = docs.select("text").mapInArrow(count, "word bigint, count bigint")
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame) -> Vocabulary:
    """The LOOKUP_WORDS most frequent words of counts, ties by hash."""
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(LOOKUP_WORDS).toArrow()
    words = top["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(words[order], top["count"].to_numpy()[order], order, total["n"], total["v"])


def initial_weights(vocabulary: Vocabulary) -> Weights:
    """Weights that give each word its share of the training tokens, whatever the context."""
    counts = np.zeros(CLASSES * CLASS_WORDS)
    kept = vocabulary.ranks < vocabulary.modelled
    counts[vocabulary.ranks[kept]] = vocabulary.counts[kept]
    by_class = counts.reshape(CLASSES, CLASS_WORDS)
    rest = vocabulary.train_tokens - counts.sum() + vocabulary.train_words - vocabulary.modelled + 1
    with np.errstate(divide="ignore"):
        class_bias = np.log(np.append(by_class.sum(1), rest)).astype(np.float32)
        word_bias = np.log(by_class).astype(np.float32)
    return Weights(
        np.zeros((CLASS_ROWS, CLASSES + 1), np.float32),
        np.zeros((WORD_ROWS, CLASS_WORDS), np.float32),
        np.maximum(class_bias, -60),
        np.maximum(word_bias, -60),
    )


def _look_up(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank (a large number if not frequent) and count (0 if so) of each token."""
    if not len(vocabulary.words):
        return np.full(len(tokens), 1 << 40), np.zeros(len(tokens), np.int64)
    at = np.minimum(np.searchsorted(vocabulary.words, tokens), len(vocabulary.words) - 1)
    known = vocabulary.words[at] == tokens
    return np.where(known, vocabulary.ranks[at], 1 << 40), np.where(known, vocabulary.counts[at], 0)


def _scores(rows: np.ndarray, table: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Unnormalised log-probabilities of all outputs, the largest of each token 0."""
    scores = table.take(rows[:, 0], 0)
    for column in rows.T[1:]:
        scores += table.take(column, 0)
    scores += bias
    scores -= scores.max(1, keepdims=True)
    return scores


def _passes(ranks: np.ndarray, features: np.ndarray, modelled: int, weights: Weights):
    """The two softmaxes of a batch: table, its rows, bias, wanted outputs and their tokens."""
    classes = np.where(ranks < modelled, ranks // CLASS_WORDS, CLASSES)
    rows = (features % np.uint64(CLASS_ROWS)).astype(np.int64)
    yield weights.of_class, rows, weights.class_bias, classes, slice(None)
    inner = np.flatnonzero(classes < CLASSES)
    own = classes[inner]
    rows = mix(features[inner] + own[:, None].astype(np.uint64)) % np.uint64(WORD_ROWS)
    yield weights.of_word, rows.astype(np.int64), weights.word_bias[own], ranks[inner] % CLASS_WORDS, inner


def _sums_by_row(column: np.ndarray, n_rows: int, error: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature rows in column, how often each occurs, and the sum of its errors.

    Most rows occur a few times only: their errors are added for all such rows at once, as reduceat
    takes much longer for many short runs. Both add the first error last and so round alike.
    """
    # Numbers of 16 bits are sorted in linear time.
    order = np.argsort(column.astype(np.min_scalar_type(n_rows - 1)), kind="stable")
    ordered = column[order]
    begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    held = np.diff(np.append(begin, len(column)))
    sums = error.take(order[begin], 0)
    often = held > ADDED_TOGETHER
    several = np.flatnonzero((held > 1) & ~often)
    others = error.take(order[begin[several] + 1], 0)
    for i in range(2, ADDED_TOGETHER):
        left = np.flatnonzero(held[several] > i)
        others[left] += error.take(order[begin[several[left]] + i], 0)
    sums[several] += others
    if often.any():
        runs = np.cumsum(held[often]) - held[often]
        sums[often] = np.add.reduceat(error.take(order[np.repeat(often, held)], 0), runs, 0)
    return ordered[begin], held, sums


def _descend(table: np.ndarray, touched: np.ndarray, rows: np.ndarray, error: np.ndarray) -> None:
    """Move each feature row against its mean error, in shorter steps the more it was moved."""
    for column in rows.T:
        found, held, sums = _sums_by_row(column, len(table), error)
        steps = sums / (held[:, None] + 4)
        steps /= np.sqrt(1 + touched[found, None] / 64)
        table[found] = table.take(found, 0) - steps
        touched[found] += held


def _updates(docs: DataFrame, vocabulary: Vocabulary, weights: Weights) -> DataFrame:
    """Each task's change of the weights, in slices of SLICE_ROWS rows."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, start = shared.value
        now = Weights(start.of_class.copy(), start.of_word.copy(), start.class_bias, start.word_bias)
        touched = [np.zeros(CLASS_ROWS, np.float32), np.zeros(WORD_ROWS, np.float32)]
        task = 0
        for batch in batches:
            task = batch["task"][0].as_py() if batch.num_rows else task
            for *_, words in word_chunks(batch["text"], NOT_SPACE):
                tokens, _, features = _with_ends(words)
                ranks, _ = _look_up(vocabulary, tokens)
                for at in range(0, len(tokens), BATCH_TOKENS):
                    part = slice(at, at + BATCH_TOKENS)
                    for seen, (table, rows, bias, wanted, _) in zip(
                        touched, _passes(ranks[part], features[part], vocabulary.modelled, now), strict=True
                    ):
                        if len(rows):
                            error = _scores(rows, table, bias)
                            np.exp(error, out=error)
                            error /= error.sum(1, keepdims=True)
                            error[np.arange(len(rows)), wanted] -= 1
                            _descend(table, seen, rows, error)
        for name, seen, new, old in (
            ("class", touched[0], now.of_class, start.of_class),
            ("word", touched[1], now.of_word, start.of_word),
        ):
            for at in range(0, len(new), SLICE_ROWS):
                part = slice(at, at + SLICE_ROWS)
                weighed = np.concatenate([(new[part] - old[part]) * seen[part, None], seen[part, None]], 1)
                yield pa.record_batch({"task": [task], "softmax": [name], "at": [at], "change": [weighed.tobytes()]})

    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions() // TASK_PARTITIONS)
    rows = docs.select("text").coalesce(tasks).select("text", F.spark_partition_id().cast("bigint").alias("task"))
    return rows.mapInArrow(train, "task bigint, softmax string, at bigint, change binary")


def _sum_changes(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(change.as_buffer(), np.float32) for change in group["change"])
    first = group.slice(0, 1)
    return pa.table(
        {"task": first["task"], "softmax": first["softmax"], "at": first["at"], "change": pa.array([total.tobytes()])}
    )


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Weights:
    """Weights after the given number of rounds, each over its own share of the texts."""
    weights = initial_weights(vocabulary)
    for i in range(rounds):
        share = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == i)
        changes = stage(_updates(share, vocabulary, weights), "weight-updates")
        tasks = changes.agg(F.max("task")).first()[0] or 0
        while True:
            tasks //= MERGED_UPDATES
            near = changes.withColumn("task", F.floor(F.col("task") / MERGED_UPDATES))
            changes = near.groupBy("softmax", "at", "task").applyInArrow(_sum_changes, changes.schema)
            if not tasks:
                break
        for row in changes.toLocalIterator():
            table = weights.of_class if row["softmax"] == "class" else weights.of_word
            change = np.frombuffer(row["change"], np.float32).reshape(-1, table.shape[1] + 1)
            table[row["at"] : row["at"] + SLICE_ROWS] += change[:, :-1] / np.maximum(change[:, -1:], 1)
    return weights


def _score(docs: DataFrame, vocabulary: Vocabulary, weights: Weights) -> DataFrame:
    """What frequent words give each text, and the other words, which need their counts."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        for batch in batches:
            for start, end, _, words in word_chunks(batch["text"], NOT_SPACE):
                tokens, owner, features = _with_ends(words)
                ranks, counts = _look_up(vocabulary, tokens)
                logs = np.zeros(len(tokens))
                for at in range(0, len(tokens), BATCH_TOKENS):
                    part = slice(at, at + BATCH_TOKENS)
                    for table, rows, bias, wanted, of in _passes(
                        ranks[part], features[part], vocabulary.modelled, weights
                    ):
                        if len(rows):
                            scores = _scores(rows, table, bias)
                            found = scores[np.arange(len(rows)), wanted]
                            logs[part][of] += (found - np.log(np.exp(scores, out=scores).sum(1))) / np.log(10)
                n = end - start
                plain = np.log10(counts + 1)
                rare = ranks >= vocabulary.modelled
                other = np.flatnonzero(counts == 0)
                ends = np.searchsorted(owner[other], np.arange(n + 1)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][start:end],
                        "fold": batch["fold"][start:end],
                        "text_key": batch["text_key"][start:end],
                        "n_tokens": np.bincount(owner, minlength=n),
                        "n_known": np.bincount(owner, counts > 0, n).astype(np.int64),
                        "n_rare": np.bincount(owner, rare, n).astype(np.int64),
                        "count_log": np.bincount(owner, plain, n),
                        "rare_log": np.bincount(owner, plain * rare, n),
                        "model_log": np.bincount(owner, logs, n),
                        "others": pa.ListArray.from_arrays(ends, tokens[other].view(np.int64)),
                    }
                )

    return docs.mapInArrow(
        score,
        "doc_id bigint, fold boolean, text_key bigint, n_tokens bigint, n_known bigint, n_rare bigint, "
        "count_log double, rare_log double, model_log double, others array<bigint>",
    )


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that held_out leaves.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (from word counts alone, add-one smoothed) and score (the model's). Words are
    runs of anything but ASCII white space, with A-Z as a-z; every text ends with one more
    token. Null counts as empty: such a text has only its end. Rows whose held_out is null are
    trained on. Repeated rows count, and are scored, each time.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("fold"),
        text_key(F.col("text")).alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    training = rows.where(~F.col("fold"))
    counts = stage(count_words(training), "word-counts")
    vocabulary = frequent_words(counts)
    scored = stage(_score(rows, vocabulary, train(training, vocabulary)), "scored-texts")
    others = (
        scored.select("text_key", F.explode("others").alias("word"))
        .join(counts, "word")
        .groupBy("text_key")
        .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("log"))
    )
    copies = scored.groupBy("text_key").agg(F.count("*").alias("copies"))
    others = others.join(copies, "text_key").select("text_key", F.col("known") / F.col("copies"), F.col("log") / F.col("copies"))
    others = others.toDF("text_key", "other_known", "other_log")
    n, v = vocabulary.train_tokens, vocabulary.train_words
    modelled = int(vocabulary.counts[vocabulary.ranks < vocabulary.modelled].sum())
    rare_total = float(np.log10(n - modelled + v - vocabulary.modelled + 1))
    other_log = F.coalesce("other_log", F.lit(0.0))
    return scored.join(others, "text_key", "left").select(
        "doc_id",
        F.col("fold").alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce(F.round("other_known"), F.lit(0))).cast("bigint").alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("count_log") + other_log - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("model_log") + F.col("rare_log") + other_log - F.col("n_rare") * rare_total).alias("score"),
    )
