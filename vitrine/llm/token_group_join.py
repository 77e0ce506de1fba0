"""Near-duplicate documents by an exact Jaccard join over a token-group matrix.

Similar documents are partitioned into groups and each group keeps the union of its
members' shingles. A query document can reach the wanted similarity with a member only if
the union holds enough of the query's own shingles, so a group whose union holds fewer is
never opened. Opened groups are compared exactly.

Which documents are compared at all comes from min-hash buckets: documents at the threshold share
at least one of BANDS buckets but for a chance of about 3e-10. Most are settled by a look at one
document of their bucket. For the others the bound is applied before any group is opened, through
the rarest shingles of each document. Copies count once, however
many there are, large groups are cut into blocks, and links leave a block as a spanning
forest, so that no step makes all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import stage, text_key
from vitrine.llm.words import NOT_SPACE, mix, shingle_sets, word_chunks
from vitrine.operators.graph import connected_components

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 40, 3
BLOCK_MEMBERS, BLOCK_QUERIES = 128, 512

_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of min-hash values of a set; none for an empty set."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(folded), 4096):
        np.minimum(least, (folded[None, at : at + 4096] * _FACTORS[:, None]).min(1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0xD1342543DE82EF95) + column)
    return keys.view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, end, _, words in word_chunks(batch["text"], NOT_SPACE):
            sets = shingle_sets(words, shingle_words)
            keys = [bucket_keys(s) for s in sets]
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][at:end],
                    "text_key": batch["text_key"][at:end],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "buckets": pa.ListArray.from_arrays(ends, np.concatenate(keys)),
                }
            )


def _links_in_block(table: pa.Table, shingle_words: int, percent: int) -> pa.Table:
    """Spanning links between the queries and the members of one block."""
    keys = table["text_key"].to_pylist()
    sets = [s for *_, words in word_chunks(table["text"], NOT_SPACE) for s in shingle_sets(words, shingle_words)]
    is_member = table["is_member"].to_pylist()
    members = [i for i, yes in enumerate(is_member) if yes]
    tokens = np.concatenate([sets[i] for i in members])
    owner = np.repeat(np.arange(len(members)), [len(sets[i]) for i in members])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    union, first, held = np.unique(tokens, return_index=True, return_counts=True)
    sizes = np.array([len(sets[i]) for i in members])
    label = np.arange(len(members))
    links = []
    for i, yes in enumerate(is_member):
        query = sets[i]
        if yes or not len(query):
            continue
        at = np.minimum(np.searchsorted(union, query), len(union) - 1)
        at = at[union[at] == query]
        if 100 * len(at) < percent * len(query):
            continue
        runs = held[at]
        spots = np.repeat(first[at] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        shared = np.bincount(owner[spots], minlength=len(members))
        linked = np.flatnonzero(100 * shared >= percent * (sizes + len(query) - shared))
        linked = linked[[keys[members[m]] != keys[i] for m in linked]]
        if len(linked):
            groups, one_of = np.unique(label[linked], return_index=True)
            links += [(keys[i], keys[members[m]]) for m in linked[one_of]]
            label[np.isin(label, groups)] = groups[0]
    return pa.table(
        {"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())}
    )


def near_duplicate_links(
    texts: DataFrame, profiles: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Links (src, dst) between text keys that connect all texts of at least the similarity.

    texts has text_key and text, profiles what document_profiles returns.
    """
    placed = (
        profiles.where("n_shingles > 0")
        .select("text_key", "buckets")
        .dropDuplicates(["text_key"])
        .select("text_key", F.explode("buckets").alias("bucket"))
    )
    counts = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("text_key").alias("hub")).where("n > 1")
    shared = stage(placed.join(counts.hint("merge"), "bucket"), "shared-buckets")
    one_each = texts.join(shared.select("text_key").distinct().hint("merge"), "text_key", "left_semi")
    one_each = stage(one_each.dropDuplicates(["text_key"]), "shared-texts")

    # Most texts of a large bucket are like its first one, and then needn't be compared any more.
    asked = shared.where("text_key != hub").select("text_key", F.col("hub").alias("block")).distinct()
    hubs = shared.where("text_key != hub").select(F.col("hub").alias("text_key"), F.col("hub").alias("block")).distinct()
    near_hubs = stage(_compare(one_each, hubs, asked, shingle_words, percent), "links-to-hubs")
    groups = connected_components(near_hubs).withColumnsRenamed({"node": "text_key", "component": "linked"})
    known = stage(shared.join(groups, "text_key", "left"), "linked-buckets")
    own = F.coalesce("linked", "text_key")
    open_buckets = known.groupBy("bucket").agg(F.min(own).alias("low"), F.max(own).alias("high")).where("low != high")
    known = known.join(open_buckets.select("bucket").hint("merge"), "bucket", "left_semi").select("text_key", "linked")
    known = stage(known.distinct(), "open-texts")
    known = stage(_rare_shingles(one_each, known, shingle_words, percent), "rare-shingles")

    # Blocks hold linked texts, or unlinked ones that share a rare shingle.
    home = known.groupBy("text_key", "linked").agg(F.max(F.struct("n", "bucket"))["bucket"].alias("bucket"))
    home = home.select("text_key", "linked", F.coalesce("linked", "bucket").alias("home"))
    sizes = home.groupBy("home").agg(F.ceil(F.count("*") / F.lit(BLOCK_MEMBERS)).alias("blocks"))
    blocks = home.join(sizes, "home").select(
        "text_key",
        F.col("linked").alias("held"),
        F.xxhash64("home", F.col("linked").isNull(), F.pmod(F.xxhash64("text_key"), "blocks")).alias("block"),
    )
    blocks = stage(blocks, "blocks")
    in_bucket = known.select("bucket", "text_key").join(blocks, "text_key").select("bucket", "block", "held").distinct()
    # Linked texts ask the unlinked ones, and of two linked groups one asks the other.
    queries = (
        known.select("bucket", "text_key", "linked")
        .join(in_bucket, "bucket")
        .where("held is null or linked < held")
        .select("text_key", "block")
        .distinct()
    )
    others = _compare(one_each, blocks.select("text_key", "block"), stage(queries, "queries"), shingle_words, percent)
    return near_hubs.unionByName(others)


def _rare_shingles(texts: DataFrame, wanted: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """For each wanted text the shingles that a group's union must hold some of to be opened.

    A union that holds enough of a text's shingles holds one of any few more than may be missing.
    Those are taken from the rarest shingles, and ones that no other text has can't be met, so texts
    that share a common passage but little else have none left. Returns wanted with bucket, the
    shingle, and n, the number of texts that have it.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, _, words in word_chunks(batch["text"], NOT_SPACE):
                sets = shingle_sets(words, shingle_words)
                sizes = np.array([len(s) for s in sets])
                owner = pa.array(np.repeat(np.arange(at, end), sizes))
                may_miss = sizes - -(-sizes * percent // 100)
                yield pa.record_batch(
                    {
                        "text_key": batch["text_key"].take(owner),
                        "bucket": np.concatenate(sets).view(np.int64),
                        "size": np.repeat(sizes, sizes),
                        "may_miss": np.repeat(may_miss, sizes),
                    }
                )

    rows = texts.join(wanted.hint("merge"), "text_key", "left_semi")
    rows = stage(rows.mapInArrow(split, "text_key bigint, bucket bigint, size bigint, may_miss bigint"), "open-shingles")
    counts = stage(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared-shingles")
    shared = rows.join(counts.hint("merge"), "bucket")
    own = Window.partitionBy("text_key")
    place = F.row_number().over(own.orderBy("n", "bucket")) + F.col("size") - F.count("*").over(own)
    rare = shared.withColumn("place", place).where(F.col("place") <= F.col("may_miss") + 1)
    return rare.select("text_key", "bucket", "n").join(wanted, "text_key")


def _compare(texts: DataFrame, blocks: DataFrame, queries: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between the texts that queries asks about a block and the members that blocks gives it."""
    parts = queries.groupBy("block").agg(F.ceil(F.count("*") / F.lit(BLOCK_QUERIES)).cast("int").alias("parts"))
    asked = queries.join(parts, "block").select(
        "text_key", "block", F.pmod(F.xxhash64("text_key", F.lit(1)), "parts").cast("int").alias("part"), F.lit(False).alias("is_member")
    )
    held = blocks.join(parts, "block").select(
        "text_key", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("is_member")
    )

    def compare(block: pa.Table) -> pa.Table:
        return _links_in_block(block, shingle_words, percent)

    wanted = asked.unionByName(held).join(texts, "text_key")
    return wanted.groupBy("block", "part").applyInArrow(compare, "src bigint, dst bigint")


def document_profiles(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key, n_shingles and min-hash buckets of each document."""
    schema = "doc_id bigint, text_key bigint, n_shingles bigint, buckets array<bigint>"
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")
    return rows.mapInArrow(partial(_profiles, shingle_words=shingle_words), schema)


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least percent.

    Words are runs of anything but ASCII white space, with A-Z as a-z. A document's set
    holds its distinct runs of shingle_words words, or its whole sequence if it is shorter.
    Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Null and blank texts have no shingles and are components of their own. Every input row
    gives a row: repeated rows share a component, and rows without a doc_id never name one
    (component_id is null if no row of the component has an id). Other columns are ignored.
    """
    profiles = stage(document_profiles(docs, shingle_words), "profiles")
    texts = docs.select(text_key(F.col("text")).alias("text_key"), "text")
    links = near_duplicate_links(texts, profiles, shingle_words, percent)
    roots = connected_components(links).withColumnsRenamed({"node": "text_key", "component": "root"})
    least = profiles.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("least"))
    linked = roots.join(least, "text_key")
    of_root = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    joined = linked.join(of_root, "root").select("text_key", "component_id")
    classes = least.join(joined, "text_key", "left").select("text_key", F.coalesce("component_id", "least").alias("component_id"))
    rows = profiles.select("doc_id", "text_key", "n_shingles")
    return (
        rows.where("n_shingles > 0")
        .join(classes, "text_key")
        .select("doc_id", "n_shingles", "component_id")
        .unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def keep_one_per_component(docs: DataFrame) -> DataFrame:
    """docs with one document of each near-duplicate component, that of the smallest doc_id.

    Documents without shingles or without a doc_id all stay. Rows that repeat a doc_id are one
    document, so they stay or go together.
    """
    found = near_duplicate_components(docs).select("doc_id", "component_id").distinct()
    dropped = found.where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
