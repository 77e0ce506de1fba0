import random

from pyspark.sql import functions as F

from vitrine.operators.graph import connected_components
from vitrine.operators.ordering import with_position


def test_position_follows_a_total_order_across_partitions(spark):
    rng = random.Random(7)
    rows = [(None if rng.random() < 0.1 else f"2018-0{rng.randint(1, 9)}", f"s{i:04d}") for i in range(500)]
    frame = spark.createDataFrame(rows, "first string, shop string").repartition(13)
    numbered = with_position(frame, [F.col("first").asc_nulls_last(), F.col("shop").asc()]).collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    got = sorted(numbered, key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, 501))
    assert [(r["first"], r["shop"]) for r in got] == expected


def _brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # A long chain, a hub with many spokes, repeated edges, self loops and small islands.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    edges += [("h", f"x{i:03d}") for i in range(40)]
    edges += [(f"y{rng.randint(0, 30):02d}", f"y{rng.randint(0, 30):02d}") for _ in range(40)]
    edges += [("n010", "n020"), ("n020", "n010"), ("z", "z")]
    frame = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    expected = {n: c for n, c in _brute_force(edges).items() if not (n == "z")}
    assert got == expected


def test_linked_shop_groups_cover_every_shop(spark, sf001):
    from vitrine.plans import jobs

    groups = jobs.linked_shop_groups(spark, sf001)
    shops = spark.read.parquet(f"{sf001}/shops.parquet")
    assert groups.count() == shops.count()
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n"), F.max("group_size").alias("size"))
    assert sizes.where("n != size").count() == 0
    assert groups.where("group_id > shop_id").count() == 0


def test_shop_groups_match_union_find_on_the_tables(spark, sf001):
    from vitrine.plans import jobs

    shops = spark.read.parquet(f"{sf001}/shops.parquet").select("shop_id", "seller_id").collect()
    products = (
        spark.read.parquet(f"{sf001}/products.parquet")
        .where("created_by is not null and shop_id is not null")
        .select("shop_id", "created_by")
        .distinct()
        .collect()
    )
    known = {s["shop_id"] for s in shops}
    edges = [("s:" + s["shop_id"], "o:" + s["seller_id"]) for s in shops]
    edges += [("s:" + p["shop_id"], "c:" + p["created_by"]) for p in products if p["shop_id"] in known]
    component = _brute_force(edges)
    members = {}
    for shop in known:
        members.setdefault(component["s:" + shop], []).append(shop)
    expected = {shop: (min(m), len(m)) for m in members.values() for shop in m}
    got = {r["shop_id"]: (r["group_id"], r["group_size"]) for r in jobs.linked_shop_groups(spark, sf001).collect()}
    assert got == expected


def test_position_is_exact_when_the_input_comes_from_a_shuffle(spark):
    # Far more rows than the range partitioner samples, produced by an aggregate so that
    # their order inside each partition is not fixed.
    keys = spark.range(0, 60000).select((F.col("id") * 7919 % 50000).alias("k")).groupBy("k").count()
    numbered = with_position(keys.repartition(17), [F.col("k").asc()])
    got = numbered.agg(
        F.count("*").alias("n"),
        F.min("position").alias("lo"),
        F.max("position").alias("hi"),
        F.sum((F.col("position") != F.col("k") + 1).cast("int")).alias("misplaced"),
    ).first()
    assert (got["n"], got["lo"], got["hi"], got["misplaced"]) == (50000, 1, 50000, 0)
