"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Each bit of a fingerprint says whether most of a text's word shingles have it set in their hash
(Charikar, STOC 2002), so texts that share most shingles differ in few bits. Close fingerprints
are found by multi-index hashing (Norouzi et al., CVPR 2012): of two fingerprints at most three
bits apart, the first or the second half differs in at most one bit. So each fingerprint is filed
under both its halves, looks under all halves one bit away, and what it finds there is verified
over all 64 bits.

Equal fingerprints count once. A table entry that many share is filed again by the halves of the
bits that it leaves open, until the groups are small; groups give a spanning forest of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrine.llm.staging import stage
from vitrine.llm.words import CHUNK_BYTES
from vitrine.operators.graph import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS, MOST_DIFFERENT = 64, 3
#: Fingerprints of one table entry that are compared with each other; larger entries are filed again.
GROUP_ROWS = 8192

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_runs(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """Words of a text, a bounded number of bytes at a time; runs repeat the last overlap words."""
    at, words = 0, []
    while at < len(text):
        cut = _SPACE.search(text, at + CHUNK_BYTES)
        end = cut.end() if cut else len(text)
        words = words[max(0, len(words) - overlap) :] + text[at:end].split()
        at = end
        yield words


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z as a-z. Fewer words than
    shingle_words are one shingle; without words the fingerprint is 0.
    """
    total, ones, short = 0, np.zeros(BITS, np.int64), []
    for words in _word_runs((text or "").encode().lower(), shingle_words - 1):
        short = words
        n = len(words) - shingle_words + 1
        if n > 0:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
            total += n
            ones += _set_bits(np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", n))
    if not total and short:
        total = 1
        ones = _set_bits(np.array([xxh64_intdigest(b" ".join(short), HASH_SEED)], ">u8"))
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, from the highest bit to the lowest."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
    # Sums of up to 255 bits fit a byte, which is several times as fast.
    whole = len(bits) // 255 * 255
    sums = bits[:whole].reshape(-1, 255, BITS).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return sums + bits[whole:].sum(0, dtype=np.uint8)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of each row of docs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(read, "doc_id bigint, fingerprint bigint")


def spanning_links(values: np.ndarray, most_different: int = MOST_DIFFERENT) -> list[tuple[int, int]]:
    """Links that connect all values at most that many bits apart, without closing a circle."""
    links, left = [], np.unique(values)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= most_different
            if near.any():
                found = left[near]
                links += zip(repeat(int(one)), found.tolist(), strict=False)
                reached += list(found)
                left = left[~near]
    return links


def _filed(rows: DataFrame, width: int) -> DataFrame:
    """rows under each half of their open bits, and under the halves with one set bit cleared.

    Of two halves that differ in one bit, one has it set and so comes to the other's entry.
    """
    half = width // 2
    mask = (1 << half) - 1
    low, high = F.col("open").bitwiseAND(F.lit(mask)), F.shiftrightunsigned("open", half).bitwiseAND(F.lit(mask))

    def under(part: int, own: Column, other: Column) -> DataFrame:
        cleared = F.transform(F.array(*(F.lit(1 << bit) for bit in range(half))), lambda bit: own.bitwiseAND(F.bitwise_not(bit)))
        keys = F.concat(F.array(own), F.filter(cleared, lambda key: key != own))
        placed = rows.select("fingerprint", "entry", other.alias("still_open"), F.posexplode(keys).alias("visit", "key"))
        entry = F.xxhash64("entry", F.lit(part), "key").alias("entry")
        return placed.select(entry, (F.col("visit") == 0).alias("own"), "fingerprint", F.col("still_open").alias("open"))

    return under(0, low, high).unionByName(under(1, high, low))


def close_links(fingerprints: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (src, dst) that connect all fingerprints at most MOST_DIFFERENT bits apart."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for group in batch["members"] for pair in spanning_links(group.values.to_numpy())]
            ends = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch({"src": ends[:, 0], "dst": ends[:, 1]})

    rows = stage(fingerprints.select("fingerprint").distinct(), "fingerprints")
    rows = rows.select("fingerprint", F.lit(0).cast("bigint").alias("entry"), F.col("fingerprint").alias("open"))
    links, width = [], BITS
    while True:
        filed = _filed(rows, width)
        width //= 2
        shared = filed.groupBy("entry").agg(F.count("*").alias("n"), F.max("own").alias("has_own"))
        shared = stage(shared.where("n > 1 and has_own").select("entry", "n"), "shared-entries")
        met = stage(filed.join(shared.hint("merge"), "entry"), "entry-members")
        # With 8 bits left open, an entry holds a bounded number of fingerprints.
        small = F.lit(True) if width <= 8 else F.col("n") <= group_rows
        groups = met.where(small).groupBy("entry").agg(F.collect_set("fingerprint").alias("members"))
        links.append(stage(groups.select("members").mapInArrow(link, "src bigint, dst bigint"), "fingerprint-links"))
        rows = met.where(~small).select("fingerprint", "entry", "open")
        if rows.isEmpty():
            break
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of each row of docs.

    component_id is the smallest doc_id that links between fingerprints at most three bits apart
    reach. Null, empty and blank texts have fingerprint 0 and are linked like any other; texts may
    have any length. Repeated rows stay and share a component. Rows without a doc_id never name a
    component, so component_id is null if no row of it has one. An empty table gives no rows, and
    other columns of docs are ignored.
    """
    rows = stage(with_fingerprints(docs), "document-fingerprints")
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    linked = connected_components(close_links(rows)).withColumnsRenamed({"node": "fingerprint"})
    known = stage(least.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "classes")
    names = known.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = stage(known.join(names, "component").select("fingerprint", "component_id"), "named-classes")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return rows.join(classes, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
