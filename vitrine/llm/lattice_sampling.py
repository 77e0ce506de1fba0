"""Sampled SentencePiece segmentations without replacement, and their decoding.

All ways to cut a text into pieces form a lattice. Each segmentation has a Gumbel-perturbed
log-probability; the k largest belong to k different segmentations, drawn without replacement. An
A-star search finds them without listing the others: the best segmentation below a branch of the
lattice has a perturbed value that can be drawn at once, so a queue of branches yields the next
sample each time ("Stochastic Beams and Where to Find Them", 2019; "A* Sampling", 2014).

Pieces of a BPE model carry ranks, not probabilities; by Zipf's law a piece of rank r counts
1 / (r + 2). As no piece but runs of spaces, which aren't used, spans two words, the lattice is
built once for each different word of a chunk of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import text_key
from vitrine.llm.words import chunks, mix, split, utf8

SAMPLES = 2
#: Texts that share lattices: more of them repeat more words, but need more memory.
CHUNK_BYTES = 1 << 18
#: Log-probability of a single byte where no piece fits, below that of any piece.
BYTE_LOG = -16.0

#: Samples that are decoded at a time; a batch of them all would need many times its own size.
DECODED_ROWS = 512

_EVERY = np.ones(256, bool)
_BASE = np.uint64(0xD1342543DE82EF95)
#: Hashes are multiplied with it, as those of strings with the same start lie close together.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: The leading bits of a hash that tell most strings without a piece.
_HEAD_BITS = 16
_IS_PIECE, _BEGINS_PIECE = 1, 2


@dataclass
class Pieces:
    """Hash, id and log-probability of the pieces of each length in bytes, sorted by hash.

    The fourth array of a length has the place of the first hash with each value of the leading bits.
    heads[length, leading bits of a hash] tells whether a string of that length can be a piece or
    begin a longer one.
    """

    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    heads: np.ndarray
    byte_ids: np.ndarray
    texts: list[bytes]


def load_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece BPE model with byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts, byte_ids, found = [], np.zeros(256, np.int32), {}
    heads = [(1, 0, 0)]
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(name[3:5], 16)
            byte_ids[value] = i
            texts.append(bytes([value]))
            continue
        special = model.is_control(i) or model.is_unknown(i)
        texts.append(b"" if special else name.replace("▁", " ").encode())
        if texts[-1] and b" " not in texts[-1][1:]:
            value = 0
            for length, byte in enumerate(texts[-1], 1):
                value = (value * int(_BASE) + byte + 1) % 2**64
                kind = _IS_PIECE if length == len(texts[-1]) else _BEGINS_PIECE
                spread = value * int(_SPREAD) % 2**64
                heads.append((length, spread >> (64 - _HEAD_BITS), kind))
            found.setdefault(len(texts[-1]), []).append((spread, i, -np.log(2 - model.get_score(i))))
    tables = {}
    for length, rows in found.items():
        hashes, ids, logs = zip(*sorted(rows), strict=True)
        hashes = np.array(hashes, np.uint64)
        begins = np.searchsorted(hashes, np.arange(1 << _HEAD_BITS, dtype=np.uint64) << np.uint64(64 - _HEAD_BITS))
        begins = np.minimum(begins, len(hashes) - 1).astype(np.int32)
        tables[length] = hashes, np.array(ids, np.int32), np.array(logs), begins
    lengths, leading, kinds = np.array(heads).T
    table = np.zeros((lengths.max() + 1, 1 << _HEAD_BITS), np.uint8)
    np.bitwise_or.at(table, (lengths, leading), kinds.astype(np.uint8))
    return Pieces(tables, table, byte_ids, texts)


class Lattice:
    """Lattices of different words one after another; node s is a byte's place in all of them.

    Edges are sorted by the node they leave. Their probabilities are those of a sampled path that
    has come to the node.
    """

    def __init__(self, data: np.ndarray, left: np.ndarray, pieces: Pieces):
        """left is the number of bytes from each place to the end of its word."""
        starts, lengths, ids, logs = [], [], [], []

        def add(at: np.ndarray, length: int, own_ids: np.ndarray, own_logs: np.ndarray | float) -> None:
            starts.append(at)
            lengths.append(length)
            ids.append(own_ids)
            logs.append(np.broadcast_to(own_logs, len(at)))

        values = np.zeros(len(data), np.uint64)
        at = np.arange(len(data))
        for length in range(1, len(pieces.heads)):
            values = values * _BASE + data[at + length - 1] + np.uint64(1)
            spread = values * _SPREAD
            leading = (spread >> np.uint64(64 - _HEAD_BITS)).astype(np.int64)
            heads = pieces.heads[length][leading]
            fits = np.flatnonzero(heads & _IS_PIECE)
            if len(fits):
                hashes, own_ids, own_logs, begins = pieces.by_length[length]
                wanted, place = spread[fits], begins[leading[fits]]
                beyond = np.flatnonzero(hashes[place] < wanted)
                while len(beyond):
                    place[beyond] += 1
                    beyond = beyond[place[beyond] < len(hashes) - 1]
                    beyond = beyond[hashes[place[beyond]] < wanted[beyond]]
                place = np.minimum(place, len(hashes) - 1)
                same = hashes[place] == wanted
                fits, place = fits[same], place[same]
                add(at[fits], length, own_ids[place], own_logs[place])
            if length == 1:
                other = np.delete(at, fits)
                add(other, 1, pieces.byte_ids[data[other]], BYTE_LOG)
            longer = np.flatnonzero(((heads & _BEGINS_PIECE) > 0) & (left[at] > length))
            at, values = at[longer], values[longer]
        # Edges are put in their places, by the bytes left and the node, without a sort of them all.
        counts = np.bincount(np.concatenate(starts), minlength=len(data))
        by_left = np.argsort(left.astype(np.min_scalar_type(left.max(initial=0))), kind="stable")
        places = np.zeros(len(data), np.int64)
        places[by_left] = np.cumsum(counts[by_left]) - counts[by_left]
        start, length, piece = (np.zeros(counts.sum(), kind) for kind in (np.int64, np.int64, np.int32))
        log, final = np.zeros(len(start)), np.zeros(len(start), np.int64)
        # Long pieces are the likely ones, so a draw mostly ends at a node's first edges.
        ends = np.cumsum(counts)
        for own, size, own_ids, own_logs in zip(starts, lengths, ids, logs, strict=True):
            at = places[own]
            places[own] += 1
            ends[own] -= 1
            start[at], length[at], piece[at], log[at], final[at] = own, size, own_ids, own_logs, ends[own]
        total = np.zeros(len(data) + 1)
        edges_at = np.searchsorted(left[start], np.arange(1, left.max(initial=0) + 2))
        for begin, end in zip(edges_at[:-1], edges_at[1:], strict=True):
            own, size = start[begin:end], length[begin:end]
            beyond = np.where(left[own] > size, total[own + size], 0.0)
            log[begin:end] += beyond
            first = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[first]] = np.logaddexp.reduceat(log[begin:end], first)
        order = np.zeros(len(start), np.int64)
        order[final] = np.arange(len(start))
        self.start, self.length, self.piece = start[order], length[order], piece[order]
        self.log = np.minimum(log[order] - total[self.start], 0.0)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        summed = np.concatenate([[0.0], np.cumsum(np.exp(self.log))])
        base = summed[self.first[self.start]]
        self.upto = (summed[1:] - base) / (summed[self.first[self.start + 1]] - base)
        self.left = left
        # Log-probability of any other edge at the edge's node.
        with np.errstate(divide="ignore"):
            self.other = np.log(-np.expm1(self.log))
        self.other[np.diff(self.first)[self.start] == 1] = -np.inf

    def walk(self, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A sampled path from each place to its word's end: edges in order, and whose they are.

        keys seed the draws.
        """
        steps = []
        sizes = np.zeros(len(at), np.int64)
        active, left = np.arange(len(at)), self.left[at]
        while len(active):
            draws = _uniform(keys[active] + np.uint64(len(steps) + 1))
            edges = self.first[at]
            beyond = np.flatnonzero(self.upto[edges] <= draws)
            while len(beyond):
                edges[beyond] += 1
                beyond = beyond[self.upto[edges[beyond]] <= draws[beyond]]
            steps.append((active, edges))
            sizes[active] += 1
            length = self.length[edges]
            on = np.flatnonzero(left > length)
            active, at, left = active[on], (at + length)[on], (left - length)[on]
        path = np.zeros(sizes.sum(), np.int64)
        begin = np.cumsum(sizes) - sizes
        for step, (active, edges) in enumerate(steps):
            path[begin[active] + step] = edges
        return path, np.repeat(np.arange(len(sizes)), sizes)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend on nothing but the keys."""
    return ((mix(keys * _BASE) >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


class Sample:
    """A drawn segmentation, and the best of those not yet drawn that leave its path.

    edges is its path and words tells the word of each edge. Segmentations that leave the path
    before the edge begin belong to other samples, and so do those that go on there with an edge of
    used. turn is where the best one leaves, value its perturbed log-probability.
    """

    def __init__(
        self, lattice: Lattice, edges: np.ndarray, words: np.ndarray, begin: int, used: list[int], value: float, key: np.uint64
    ):
        self.edges, self.words, self.begin, self.used, self.key = edges, words, begin, used, key
        logs = lattice.log[edges]
        upto = np.cumsum(logs)
        self.log = float(upto[-1]) if len(upto) else 0.0
        self.leaving = upto - logs + lattice.other[edges]
        self.leaving[:begin] = -np.inf
        if used:
            rest = lattice.log[unused_edges(lattice, edges[begin], [*used, edges[begin]])]
            self.leaving[begin] = upto[begin] - logs[begin] + np.log(np.exp(rest).sum()) if len(rest) else -np.inf
        self.find_best(value)

    def find_best(self, bound: float) -> None:
        """Draw turn and value, given that value is below bound.

        The largest of several Gumbel variables is one itself, so they needn't be drawn one by one.
        """
        most = self.leaving.max(initial=-np.inf)
        if most == -np.inf:
            self.value = -np.inf
            return
        shares = np.cumsum(np.exp(self.leaving - most))
        self.key = mix(self.key[None] + _BASE)[0]
        place, height = _uniform(self.key + np.arange(2, dtype=np.uint64))
        self.turn = int(np.searchsorted(shares, place * shares[-1]))
        self.value = -float(np.logaddexp(-bound, np.log(-np.log(height)) - most - np.log(shares[-1])))


def unused_edges(lattice: Lattice, edge: int, used: list[int]) -> np.ndarray:
    """Edges that leave the same node as edge, without used."""
    node = lattice.start[edge]
    return np.array([e for e in range(lattice.first[node], lattice.first[node + 1]) if e not in used], np.int64)


def sample_texts(
    lattice: Lattice, nodes: np.ndarray, first: np.ndarray, keys: np.ndarray, samples: int
) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to samples different segmentations of each text: edges, log-probability and inclusion probability.

    nodes lists the places of all words in the lattice; those of text i are first[i] to first[i + 1].
    """

    def seeds_of(key: np.ndarray, word: np.ndarray) -> np.ndarray:
        return mix(key + word.astype(np.uint64) * np.uint64(1 << 20))

    text = np.repeat(np.arange(len(keys)), np.diff(first))
    numbers = np.arange(len(nodes))
    edges, words = lattice.walk(nodes, seeds_of(keys[text], numbers - first[text]))
    cuts = np.searchsorted(words, first)
    values = -np.log(-np.log(_uniform(keys)))
    found = [
        [Sample(lattice, edges[cuts[i] : cuts[i + 1]], words[cuts[i] : cuts[i + 1]], 0, [], values[i], key)]
        for i, key in enumerate(keys)
    ]
    for _ in range(1, samples):
        turns, places, tails, seeds = [], [], [], []
        for i, drawn in enumerate(found):
            best = max(drawn, key=lambda sample: sample.value)
            if best.value == -np.inf:
                continue
            turn, value = best.turn, best.value
            used = [*(best.used if turn == best.begin else []), int(best.edges[turn])]
            rest = unused_edges(lattice, best.edges[turn], used)
            key = mix(best.key[None])[0]
            shares = np.cumsum(np.exp(lattice.log[rest]))
            edge = int(rest[np.searchsorted(shares, _uniform(key[None])[0] * shares[-1])])
            best.leaving[turn] = -np.inf
            best.find_best(value)
            node, word = lattice.start[edge], best.words[turn]
            inside = lattice.left[node] > lattice.length[edge]
            tail = numbers[word if inside else word + 1 : first[i + 1]]
            at = nodes[tail]
            if inside:
                at[0] = node + lattice.length[edge]
            turns.append((drawn, best, turn, edge, used, value, key))
            places.append(at)
            tails.append(tail)
            seeds.append(seeds_of(key, tail - first[i]))
        if not turns:
            break
        edges, owner = lattice.walk(np.concatenate(places), np.concatenate(seeds))
        words = np.concatenate(tails)[owner]
        cuts = np.searchsorted(owner, np.cumsum([0, *map(len, tails)]))
        for (drawn, best, turn, edge, used, value, key), begin, end in zip(turns, cuts[:-1], cuts[1:], strict=True):
            path = np.concatenate([best.edges[:turn], [edge], edges[begin:end]])
            own = np.concatenate([best.words[: turn + 1], words[begin:end]])
            drawn.append(Sample(lattice, path, own, turn, used, value, key))
    out = []
    for drawn in found:
        value = max(sample.value for sample in drawn)
        out.append([(s.edges, s.log, float(-np.expm1(-np.exp(min(s.log - value, 50.0))))) for s in drawn])
    return out


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = SAMPLES) -> DataFrame:
    """Distinct sampled segmentations of each text: doc_id, sample (from 1), ids, log_prob, inclusion.

    The first sample follows the model's distribution; inclusion is the probability that a
    segmentation is drawn, given the best value left out, so 1 / inclusion weighs it without bias.
    The same doc_id and text always give the same samples. A text with fewer segmentations has
    them all, each with inclusion 1. Null and empty texts have one, without ids. Rows without a
    doc_id are seeded by their text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            keys = batch["seed"].to_numpy().view(np.uint64)
            for begin, end in chunks(offsets, CHUNK_BYTES):
                bounds = offsets[begin : end + 1] - offsets[begin]
                full = np.diff(bounds) > 0
                # A space before each text, as SentencePiece has it, begins its first word.
                part = np.insert(data[offsets[begin] : offsets[end]], bounds[:-1][full], 32)
                bounds = bounds + np.concatenate([[0], np.cumsum(full)])
                words = split(part, np.append(np.flatnonzero(part == 32), len(part)), _EVERY)
                _, one_of, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
                sizes = (words.ends - words.starts)[one_of]
                places = np.cumsum(sizes) - sizes
                ends = np.repeat(places + sizes, sizes)
                at = np.arange(sizes.sum())
                lattice = Lattice(part[at + np.repeat(words.starts[one_of] - places, sizes)], ends - at, shared.value)
                nodes = places[kind]
                first = np.searchsorted(words.starts, bounds)
                rows: list[list] = [[], [], [], [], []]
                for i, found in enumerate(sample_texts(lattice, nodes, first, keys[begin:end], samples), begin):
                    for n, values in enumerate(found, 1):
                        for column, value in zip(rows, (i, n, *values), strict=True):
                            column.append(value)
                ends = np.cumsum([0, *map(len, rows[2])]).astype(np.int32)
                ids = lattice.piece[np.concatenate(rows[2])] if ends[-1] else np.zeros(0, np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(pa.array(rows[0], pa.int64())),
                        "sample": pa.array(rows[1], pa.int32()),
                        "ids": pa.ListArray.from_arrays(ends, ids),
                        "log_prob": pa.array(rows[3], pa.float64()),
                        "inclusion": pa.array(rows[4], pa.float64()),
                    }
                )

    seed = F.when(F.col("doc_id").isNull(), text_key(F.col("text"))).otherwise(F.xxhash64("doc_id"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", seed.alias("seed"))
    return rows.mapInArrow(encode, "doc_id bigint, sample int, ids array<int>, log_prob double, inclusion double")


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """rows with the text that the column ids decodes to, in place of any column text. Null ids have an empty one."""
    shared = rows.sparkSession.sparkContext.broadcast(load_pieces(model_file).texts)
    kept = rows.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(shared.value, pa.binary())
        for batch in (whole.slice(at, DECODED_ROWS) for whole in batches for at in range(0, whole.num_rows, DECODED_ROWS)):
            lengths = pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy()
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(ends, texts.take(batch["ids"].flatten()))
            # Encoding puts a space before each text.
            text = pc.utf8_slice_codeunits(pc.binary_join(pieces, b"").cast(pa.string()), 1)
            yield pa.record_batch([*batch.columns, text], [*batch.schema.names, "text"])

    return kept.mapInArrow(decode, kept.withColumn("text", F.lit("")).schema)
