"""Benchmark text in training documents, found with a suffix automaton of the test items.

The items' words form one generalised suffix automaton. A document's words stream through
it and the automaton reports, at each word, the longest run ending there that some item
holds. Runs of at least the window length are contaminated spans.

Items are read in blocks of at most BLOCK_WORDS words, one automaton and one pass over the
documents for each block, so an automaton sent to the executors has a bounded size however
many items there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import cut_spans, pack, stage, unpack
from vitrine.llm.words import LETTERS_AND_DIGITS, Words, lower, split, utf8, word_chunks

WINDOW_WORDS = 10
BLOCK_WORDS = 100_000


class SuffixAutomaton:
    """Suffix automaton of several word sequences, with the items each state occurs in.

    window is the least run of words that counts; an item with fewer words counts whole.
    """

    def __init__(self, items: Iterable[tuple[object, list[int]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.names: list[object] = []
        self.held: dict[int, set[int]] = {}
        self.whole: dict[int, set[int]] = {}
        for name, words in items:
            if words:
                self._add(len(self.names), words)
                self.names.append(name)
        self._spread()
        self.vocabulary = np.array(sorted({w for step in self.next for w in step}), np.uint64)
        self.shortest = min([window, *(self.length[s] for s in self.whole)])

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.next.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _clone(self, before: int, word: int, state: int) -> int:
        clone = self._state(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = clone
        while before != -1 and self.next[before].get(word) == state:
            self.next[before][word] = clone
            before = self.link[before]
        return clone

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        return new

    def _add(self, item: int, words: list[int]) -> None:
        state = 0
        for word in words:
            state = self._extend(state, word)
            self.held.setdefault(state, set()).add(item)
        if len(words) < self.window:
            self.whole.setdefault(state, set()).add(item)

    def _spread(self) -> None:
        """Give each state the items of the longer states that end in its words."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0 and self.length[self.link[state]] >= self.window:
                self.held.setdefault(self.link[state], set()).update(self.held.get(state, ()))

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """(end, length, items) wherever a window or a whole short item ends."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            length += 1
            if length < self.shortest:
                continue
            at = state
            if length >= self.window:
                while self.length[self.link[at]] >= self.window:
                    at = self.link[at]
                yield end, length, self.held[at]
            while at > 0:
                if at in self.whole and self.length[at] <= length:
                    yield end, self.length[at], self.whole[at]
                at = self.link[at]


def find_spans(automaton: SuffixAutomaton, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[int]]:
    """Disjoint (first word, end word) spans that items hold, and the items."""
    spans: list[tuple[int, int]] = []
    items: set[int] = set()
    if not len(automaton.vocabulary) or len(hashes) < automaton.shortest:
        return spans, items
    at = np.minimum(np.searchsorted(automaton.vocabulary, hashes), len(automaton.vocabulary) - 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], automaton.vocabulary[at] == hashes, [0]])))
    for begin, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= automaton.shortest].tolist():
        for stop, length, held in automaton.matches(hashes[begin:end].tolist()):
            items |= held
            start = begin + stop - length
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, begin + stop))
    return spans, items


def item_blocks(items: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> Iterator[SuffixAutomaton]:
    """Automata of the items' words, each of at most block_words words or of one item."""
    block: list[tuple[str | None, list[int]]] = []
    words = 0
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    for row in rows.toLocalIterator():
        data, offsets = utf8(pa.array([row["text"]], pa.string()))
        found = split(lower(data[: offsets[-1]]), offsets, LETTERS_AND_DIGITS).hashes.tolist()
        if block and words + len(found) > block_words:
            yield SuffixAutomaton(block, window)
            block, words = [], 0
        block.append((row["item_id"], found))
        words += len(found)
    yield SuffixAutomaton(block, window)


def _search(docs: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    """docs with n_words, and with what the automaton finds added to spans and items."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.names
        for batch in batches:
            for at, end, _, words in word_chunks(batch["text"], LETTERS_AND_DIGITS):
                part = batch.slice(at, end - at)
                spans, items = part["spans"].to_pylist(), part["items"].to_pylist()
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                    found, held = find_spans(shared.value, words.hashes[a:b])
                    if found:
                        spans[i] = _merged(
                            [(s["first"], s["last"]) for s in spans[i]] + found, words, a, int(words.offsets[i])
                        )
                        items[i] = sorted({*items[i], *(names[k] for k in held)} - {None})
                columns = {name: part[name] for name in part.schema.names} | {
                    "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "spans": pa.array(spans, part["spans"].type),
                    "items": pa.array(items, part["items"].type),
                }
                yield pa.record_batch(columns)

    return docs.mapInArrow(search, docs.schema)


def _merged(spans: list[tuple[int, int]], words: Words, first_word: int, text_start: int) -> list[dict[str, int]]:
    """Disjoint spans in order, with their places in bytes."""
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(last, merged[-1][1])
        else:
            merged.append([first, last])
    return [
        {
            "first": first,
            "last": last,
            "first_byte": int(words.starts[first_word + first]) - text_start,
            "last_byte": int(words.ends[first_word + last - 1]) - text_start,
        }
        for first, last in merged
    ]


def contaminated_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """docs with n_words, and the spans and items of benchmark text that each document holds.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z as
    a-z. spans lists disjoint runs in order, as structs of the first word, the word after the
    last, and the same places in bytes of the UTF-8 text. items lists the ids, as strings, of
    items of which a window occurs.

    Documents and items that are null or without words match nothing. Items without an id
    mark spans but are not listed; a repeated id is listed once. Repeated documents are kept.
    Columns of docs with the added columns' names are replaced.
    """
    found = docs.withColumns(
        {
            "n_words": F.lit(0).cast("bigint"),
            "spans": F.array().cast("array<struct<first:bigint,last:bigint,first_byte:bigint,last_byte:bigint>>"),
            "items": F.array().cast("array<string>"),
        }
    )
    for i, automaton in enumerate(item_blocks(items, window)):
        found = _search(stage(found, "decontamination") if i else found, automaton)
    return found


def remove_benchmark_text(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, max_coverage: float = 0.5
) -> DataFrame:
    """docs with contaminated spans cut out of text, without mostly contaminated documents.

    A document goes when more than max_coverage of its words lie in such spans. Documents that
    hold no benchmark text stay exactly as they are.
    """
    found = contaminated_spans(pack(docs), items, window)
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    kept = found.where(covered <= max_coverage * F.col("n_words"))
    return unpack(cut_spans(kept, "spans"), docs.columns)
