"""Telling phrases against a plain count, on made-up texts."""

import random
import re
from collections import Counter

from vitrine.llm import collocations
from vitrine.llm.collocations import mine_collocations

DOCS = "doc_id long, lang string, text string, phrase string, n string, word string"


def plain_count(rows, least=10, top=2000, most=3):
    counts, totals, out = Counter(), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p in phrases for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and 100 * phrases[p] >= 50 * counts[(p[0], *p[i:j])]}
    for lang in totals:
        scored = []
        for phrase, a in phrases.items():
            if phrase[0] == lang and phrase not in inside:
                parts = [(k, counts[phrase[: k + 1]], counts[(lang, *phrase[k + 1 :])]) for k in range(1, len(phrase) - 1)]
                score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, x, y in parts)
                scored.append((-score, -a, " ".join(phrase[1:]).encode(), left, right))
        out += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts():
    choose = random.Random(5)
    words = ["New", "york", "is", "a", "city", "é", "(x)", "b c", "of", "the"]
    rows = [(lang, "".join(w + choose.choice([" ", " ", "\t", "  ", ", ", "\n"]) for w in choose.choices(words, k=60))) for lang in ("en", "fr", None) for _ in range(40)]
    return [*rows, ("en", None), ("en", ""), ("de", " .,; \n"), ("en", "to be or not to be " * 3000), rows[0], ("und", "new york city " * 12)]


def mine(spark, rows, **options):
    table = spark.createDataFrame([(i, *row, "a", "b", "c") for i, row in enumerate(rows)], DOCS)
    return sorted(map(tuple, mine_collocations(table.repartition(5), **options).collect()))


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_texts()
    assert mine(spark, rows) == plain_count(rows)
    assert mine(spark, rows, top=3, least_count=30) == plain_count(rows, least=30, top=3)
    assert mine(spark, []) == []
    assert mine(spark, [("en", "once only")]) == []


def test_longer_phrases(spark):
    rows = made_up_texts()
    assert mine(spark, rows, most_words=4, least_count=20) == plain_count(rows, least=20, most=4)


def test_stripes_merge_over_batches():
    import pyarrow as pa

    rows = [(5, 0, [0, 7], [1, 2]), (5, 0, [7, 8], [9, 1]), (6, 0, [7], [3]), (6, 1, [9], [20])]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("w0", "part", "following", "counts"), row, strict=True))]) for row in rows]
    merged = [row for batch in collocations._merged(iter(batches), 1, 10) for row in batch.to_pylist()]
    assert merged == [
        {"w0": 5, "total": 13, "following": [7], "counts": [11]},
        {"w0": 6, "total": 3, "following": [], "counts": []},
        {"w0": 6, "total": 20, "following": [9], "counts": [20]},
    ]
