"""Phrases whose words come together more often than their parts would suggest.

Counts come from stripes (Lin and Dyer, "Data-Intensive Text Processing with MapReduce", 2010): each
prefix keys one counter of the words that follow it. Tasks count a run of texts at a time and send
one stripe for each prefix; stripes of a prefix are merged element by element. A merged stripe gives
the prefix's longer phrases, its own total and the most frequent phrase that it begins.

Phrases grow by one word in each pass over the texts. A phrase can only be frequent if the phrases
without its first and without its last word are, so other continuations are counted together under
one entry of the stripe. A bit table of fixed size says which phrases are frequent; where it errs, a
rare phrase is counted for nothing. Stripes of prefixes that hold a thousandth of all words are
split by the following word, and there are at most a thousand of those.

Words are known by 64-bit hashes of language and spelling while they are counted; among n different
words about n * n / 4e19 pairs share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import stage
from vitrine.llm.words import NOT_SPACE, mix, word_chunks

MOST_WORDS, LEAST_COUNT, TOP = 3, 10, 2000
#: A phrase goes if a longer one that holds it has at least this percentage of its occurrences.
SUBSUMED_PERCENT = 50
SCORE_SCALE = 1_000_000
FILTER_BITS = 26
HOT_SHARE, HOT_PARTS = 1000, 64
_CHUNK = 4 << 20

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_BYTES = NOT_SPACE & ~BREAKS

#: Stands in a stripe for the end of a piece and for words that can't make a frequent phrase.
REST = 0


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each run of texts: batch, first row, bytes, words, word keys, and which words the next one follows."""
    for batch in batches:
        tongues = batch["tongue"].to_numpy().view(np.uint64)
        for at, end, data, words in word_chunks(batch["text"], WORD_BYTES, _CHUNK):
            owner = words.text_of_word()
            keys = mix(words.hashes ^ tongues[at:end][owner]) | np.uint64(1)
            breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
            joined = np.zeros(len(keys), bool)
            joined[:-1] = (owner[1:] == owner[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
            yield batch, at, data, words, keys.view(np.int64), joined


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word stands in a run of texts."""
    for batch, at, data, words, keys, _ in _runs(batches):
        found, first, counts = np.unique(keys, return_index=True, return_counts=True)
        text = data.tobytes()
        spelled = [text[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        langs = batch["lang"].take(pa.array(at + words.text_of_word()[first]))
        yield pa.record_batch({"w0": found, "lang": langs, "word": pa.array(spelled, pa.string()), "n": counts})


def _place(words: list[np.ndarray]) -> np.ndarray:
    """A phrase's place in the bit table; _place_column says the same of columns."""
    places = [(w.view(np.uint64) >> np.uint64(1 + 11 * i)) & np.uint64((1 << FILTER_BITS) - 1) for i, w in enumerate(words)]
    return reduce(np.bitwise_xor, places).astype(np.int64)


def _place_column(words: list[str]) -> Column:
    places = [F.shiftrightunsigned(w, 1 + 11 * i).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for i, w in enumerate(words)]
    return reduce(Column.bitwiseXOR, places)


def _bit_table(phrases: DataFrame, words: list[str]) -> np.ndarray:
    """Which places hold a phrase: 2**FILTER_BITS bits, however many phrases there are."""
    place = _place_column(words) + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows.toLocalIterator():
        bits = np.frombuffer(bytes(row["bits"]), np.uint8)
        table[(row["bucket"] - 1) * len(bits) :][: len(bits)] = bits
    return table


def _held(table: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _stripe_table(prefixes: list[np.ndarray], parts: np.ndarray, following: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    ends = np.append(starts, len(following)).astype(np.int32)
    columns = {f"w{i}": w[starts] for i, w in enumerate(prefixes)} | {"part": parts[starts].astype(np.int32)}
    lists = {"following": following, "counts": counts.astype(np.int64)}
    return pa.record_batch(columns | {name: pa.ListArray.from_arrays(ends, pa.array(x)) for name, x in lists.items()})


def _stripes(batches: Iterator[pa.RecordBatch], length: int, shared) -> Iterator[pa.RecordBatch]:
    """Stripes of the prefixes of so many words in each run of texts."""
    table, hot = shared.value
    for _, _, _, _, keys, joined in _runs(batches):
        n = len(keys) - length + 1
        if n <= 0:
            continue
        whole = np.ones(n, bool)
        for i in range(length - 1):
            whole &= joined[i : i + n]
        place = _place([keys[i : i + n] for i in range(length)])
        frequent = whole & _held(table, place)
        goes_on = np.zeros(n, bool)
        goes_on[:-1] = joined[length - 1 : length - 2 + n] & frequent[1:]
        at = np.flatnonzero(frequent)
        following = np.where(goes_on[at], keys[np.minimum(at + length, len(keys) - 1)], REST)
        # Number the prefixes, so that a prefix and its next word fit one sortable number.
        numbers = np.unique(keys, return_inverse=True)[1]
        prefix = numbers[at]
        for i in range(1, length):
            prefix = np.unique((prefix << 32) | numbers[at + i], return_inverse=True)[1]
        pairs = (prefix << 32) | np.where(goes_on[at], numbers[np.minimum(at + length, len(keys) - 1)] + 1, 0)
        _, first, counts = np.unique(pairs, return_index=True, return_counts=True)
        spots, following, prefix = at[first], following[first], prefix[first]
        own = [keys[spots + i] for i in range(length)]
        parts = np.where(np.isin(_place(own), hot), (following.view(np.uint64) >> np.uint64(40)) % np.uint64(HOT_PARTS), 0).astype(np.int64)
        if parts.any():
            order = np.lexsort((parts, prefix))
            following, prefix, parts, counts, own = following[order], prefix[order], parts[order], counts[order], [w[order] for w in own]
        if len(prefix):
            starts = np.flatnonzero(np.append(True, (np.diff(prefix) != 0) | (np.diff(parts) != 0)))
            yield _stripe_table(own, parts, following, counts, starts)


def _merge_equal(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Stripes in order of prefix and part, with those of the same prefix and part merged into one."""
    names = [*(f"w{i}" for i in range(length)), "part"]
    keys = [batch[name].to_numpy() for name in names]
    new = np.append(True, reduce(np.logical_or, (np.diff(k) != 0 for k in keys)))
    owner = np.repeat(np.cumsum(new) - 1, np.diff(batch["following"].offsets.to_numpy()))
    following, counts = batch["following"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
    order = np.lexsort((following, owner))
    owner, following = owner[order], following[order]
    starts = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(following) != 0)))
    counts = np.add.reduceat(counts[order], starts)
    owner, following = owner[starts], following[starts]
    keys = [k[new][owner] for k in keys]
    return _stripe_table(keys[:-1], keys[-1], following, counts, np.flatnonzero(np.append(True, np.diff(owner) != 0)))


def _merged(batches: Iterator[pa.RecordBatch], length: int, least: int) -> Iterator[pa.RecordBatch]:
    """One stripe for each prefix and part, with its total and its frequent continuations."""

    def finish(batch: pa.RecordBatch) -> pa.RecordBatch:
        ends = batch["following"].offsets.to_numpy()
        following, counts = batch["following"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        kept = (following != REST) & (counts >= least)
        lists = pa.ListArray.from_arrays
        ends_kept = np.concatenate([[0], np.cumsum(kept)])[ends].astype(np.int32)
        columns = {f"w{i}": batch[f"w{i}"] for i in range(length)}
        return pa.record_batch(
            columns
            | {
                "total": np.add.reduceat(counts, ends[:-1]),
                "following": lists(ends_kept, pa.array(following[kept])),
                "counts": lists(ends_kept, pa.array(counts[kept])),
            }
        )

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.Table.from_batches([last, batch.cast(last.schema)]).combine_chunks().to_batches()[0]
        batch = _merge_equal(batch, length)
        # The last prefix may go on in the next batch.
        last = _merge_equal(batch.take(pa.array([batch.num_rows - 1])), length)
        if batch.num_rows > 1:
            done = batch.take(pa.array(np.arange(batch.num_rows - 1)))
            yield finish(done)
    if last is not None:
        yield finish(last)


def _hot(phrases: DataFrame, words: list[str], total: int) -> np.ndarray:
    """Places of the phrases that hold a thousandth of all words; there are at most a thousand."""
    rows = phrases.where(F.col("n") * HOT_SHARE >= total).select(_place_column(words).alias("place")).distinct().collect()
    return np.array([row["place"] for row in rows], np.int64)


def _count_phrases(texts: DataFrame, vocabulary: DataFrame, total: int, most_words: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases as (words, a), and prefixes as (words, n, longest_n).

    longest_n is the count of the most frequent phrase that goes one word further.
    """
    frequent = vocabulary.where(F.col("n") >= least).select("w0", "n")
    phrases, prefixes = [], []
    for length in range(1, most_words):
        names = [f"w{i}" for i in range(length)]
        shared = texts.sparkSession.sparkContext.broadcast((_bit_table(frequent, names), _hot(frequent, names, total)))
        keys = ", ".join(f"{name} bigint" for name in names)
        stripes = texts.mapInArrow(partial(_stripes, length=length, shared=shared), f"{keys}, part int, following array<bigint>, counts array<bigint>")
        dealt = stripes.repartition(*names, "part").sortWithinPartitions(*names, "part")
        merged = dealt.mapInArrow(partial(_merged, length=length, least=least), f"{keys}, total bigint, following array<bigint>, counts array<bigint>")
        merged = stage(merged, "stripes")
        best = F.coalesce(F.max(F.array_max("counts")), F.lit(0)).alias("longest_n")
        whole = merged.groupBy(*names).agg(F.sum("total").alias("n"), best).where(F.col("n") >= least)
        prefixes.append(whole.select(F.array(*names).alias("words"), "n", "longest_n"))
        longer = merged.select(*names, F.explode(F.arrays_zip("following", "counts")).alias("next"))
        frequent = longer.select(*names, F.col("next.following").alias(f"w{length}"), F.col("next.counts").alias("n"))
        phrases.append(frequent.select(F.array(*names, f"w{length}").alias("words"), F.col("n").alias("a")))
    return stage(reduce(DataFrame.unionByName, phrases), "phrases"), stage(reduce(DataFrame.unionByName, prefixes), "prefixes")


def mine_collocations(
    docs: DataFrame,
    most_words: int = MOST_WORDS,
    least_count: int = LEAST_COUNT,
    subsumed_percent: int = SUBSUMED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The most telling phrases of 2 to most_words words in each language of docs.

    A-Z count as a-z. Texts are cut into pieces at .,;:!? and line breaks, and pieces into words at
    spaces and tabs; phrases don't reach over the end of a piece. A phrase counts from least_count
    occurrences on, overlapping ones included. Cutting it in two parts with l and r occurrences
    gives the score 1,000,000 * a * a / (l * r), rounded down; the cut with the lowest score counts,
    and the first of equal ones. Phrases that stand in a longer one with subsumed_percent of their
    occurrences are left out.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score: the first
    rows of each language by score, then a, then phrase in byte order. A null lang is `und`, a null
    text is empty, and texts may have any length. Repeated rows count repeatedly. Other columns are
    ignored, and an empty table gives no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("tongue"), "text")
    words = texts.mapInArrow(_words, "w0 bigint, lang string, word string, n bigint")
    vocabulary = stage(words.groupBy("w0", "lang", "word").agg(F.sum("n").alias("n")), "vocabulary")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("all_words"))
    total = vocabulary.agg(F.sum("n")).first()[0] or 0
    phrases, prefixes = _count_phrases(texts, vocabulary, total, most_words, least_count)

    # A phrase is part of a longer one as its beginning, as its end, or through one that is.
    begun = prefixes.select("words", F.col("longest_n").alias("longer"))
    ended = phrases.where(F.size("words") > 2).select(F.expr("slice(words, 2, size(words) - 1)").alias("words"), F.col("a").alias("longer"))
    longer = begun.unionByName(ended).groupBy("words").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, "words", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < subsumed_percent * F.col("a"))
    )

    cuts = kept.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    first = prefixes.select(F.col("words").alias("first"), F.col("n").alias("l"))
    rest = prefixes.select(F.col("words").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.withColumn("first", F.expr("slice(words, 1, k)")).withColumn("rest", F.expr("slice(words, k + 1, size(words) - k)"))
    cuts = cuts.join(first, "first").join(rest, "rest")
    score = F.expr(f"{SCORE_SCALE}BD * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("words", "a").agg(lowest).select("words", "a", "cut.l", "cut.r", "cut.score")

    spelled = vocabulary.where(F.col("n") >= least_count).select(F.col("w0").alias("key"), "lang", "word")
    named = scored.select("*", F.posexplode("words").alias("at", "key")).join(spelled, "key")
    spelling = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    named = named.groupBy("words", "a", "l", "r", "score").agg(F.first("lang").alias("lang"), spelling.alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")
