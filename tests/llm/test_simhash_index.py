"""Fingerprints and their components against brute-force versions, on made-up rows."""

import random
import re

import numpy as np
import xxhash

from vitrine.llm.simhash_index import close_links, fingerprint, fingerprint_components

DOCS = "doc_id long, text string, fingerprint string, component_id string"


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, most=3):
    """The smallest value that steps of few bits reach from each value."""
    name = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= most and name[a] != name[b]:
                low, high = sorted((name[a], name[b]))
                name = {v: low if n == high else n for v, n in name.items()}
    return name


def test_fingerprints_of_odd_texts():
    long = " ".join(random.Random(1).choices(["É", "b b", "Cc", "d", "ee"], k=2000))
    for text in (None, "", " \n", "One", "one  two", "a\tb\x0bc\x0cd", "ÀB ß İ", long):
        assert fingerprint(text) == plain_fingerprint(text)
    # Texts longer than what is read at a time.
    words = [f"w{i % 977}" for i in range(400_000)]
    assert fingerprint(" ".join(words)) == fingerprint("\n".join(words).upper())


def test_components_equal_brute_force(spark):
    choose = random.Random(2)
    base = [f"w{choose.randrange(900)}" for _ in range(400)]
    rows = [(1, None), (2, ""), (3, "x"), (3, "x"), (None, "lonely words"), (None, " ".join(base))]
    for i in range(40):
        words = list(base)
        for _ in range(i // 8):
            words[choose.randrange(400)] = "new"
        rows.append((100 - i, " ".join(words)))
    found = fingerprint_components(spark.createDataFrame([(*row, "a", "b") for row in rows], DOCS)).collect()
    prints = [plain_fingerprint(text) for _, text in rows]
    name = components(set(prints))
    least = {}
    for (i, _), value in zip(rows, prints, strict=True):
        if i is not None:
            least[name[value]] = min(i, least.get(name[value], i))
    expected = [(i, f"{value:016x}", least.get(name[value])) for (i, _), value in zip(rows, prints, strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert fingerprint_components(spark.createDataFrame([], DOCS)).count() == 0


def test_crowded_entries_lose_no_link(spark):
    choose = random.Random(3)
    values = set()
    for centre in (choose.getrandbits(64), 0, (1 << 64) - 1):
        for _ in range(150):
            value = centre
            for _ in range(choose.randrange(6)):
                value ^= 1 << choose.randrange(64)
            values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), group_rows=4).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)
    expected = components(values)
    name = {v: v for v in values}
    for a, b in links:
        low, high = sorted((name[a & (1 << 64) - 1], name[b & (1 << 64) - 1]))
        name = {v: low if n == high else n for v, n in name.items()}
    assert name == expected
