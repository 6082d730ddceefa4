import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.operators import draws, sampling


@pytest.fixture(scope="module")
def sites(spark):
    # 700 rows of class 1 and 300 of class 0, keys 0..999.
    return spark.range(1000).select(F.col("id").alias("site_id"), (F.col("id") % 10 < 7).cast("int").alias("landslide"))


def keyset(df, key="site_id"):
    return {r[0] for r in df.select(key).collect()}


def test_sample_exact_size_and_stability(spark, sites):
    a = sampling.sample_exact(sites, "site_id", 137, seed=5)
    b = sampling.sample_exact(sites.repartition(7, "landslide").orderBy(F.rand()), "site_id", 137, seed=5)
    assert a.count() == 137
    assert keyset(a) == keyset(b)
    assert keyset(a) != keyset(sampling.sample_exact(sites, "site_id", 137, seed=6))
    assert sampling.sample_exact(sites, "site_id", 5000).count() == 1000


def test_small_buckets_exercise_boundaries(spark, sites):
    q = spark.range(1).select(F.lit(333).cast("bigint").alias("quota"))
    for bits in (1, 3, 8):
        got = draws.take_smallest(sites, "site_id", 42, "t", q, bucket_bits=bits)
        assert got.count() == 333
    ranked = draws.rank_by_draw(sites, "site_id", 42, "t", bucket_bits=4)
    ranks = sorted(r[0] for r in ranked.select("rank").collect())
    assert ranks == list(range(1000))
    full = sorted(r.site_id for r in ranked.orderBy("rank").limit(333).collect())
    assert full == sorted(keyset(draws.take_smallest(sites, "site_id", 42, "t", q, bucket_bits=2)))


def test_balance(spark, sites):
    bal = sampling.balance_classes(sites, "site_id", "landslide", seed=42)
    counts = {r.landslide: r["count"] for r in bal.groupBy("landslide").count().collect()}
    assert counts == {0: 300, 1: 300}
    minority = keyset(sites.where("landslide = 0"))
    assert minority <= keyset(bal)
    one_class = sites.where("landslide = 1")
    assert sampling.balance_classes(one_class, "site_id").count() == 0


def test_split_quotas_and_disjoint(spark, sites):
    sp = sampling.stratified_split(sites, "site_id", "landslide", 0.3, 42)
    assert sp.count() == 1000
    c = {(r.landslide, r.split): r["count"] for r in sp.groupBy("landslide", "split").count().collect()}
    assert c[(1, "test")] == 210 and c[(0, "test")] == 90
    assert keyset(sp.where("split = 'test'")).isdisjoint(keyset(sp.where("split = 'train'")))


def test_split_largest_remainder(spark):
    # 7 rows of class 0 and 4 of class 1: test = ceil(3.3) = 4; shares 2.545 and 1.454.
    df = spark.createDataFrame([(i, 0 if i < 7 else 1) for i in range(11)], "site_id long, landslide int")
    sp = sampling.stratified_split(df, "site_id", "landslide", 0.3, 42)
    c = {r.landslide: r["count"] for r in sp.where("split = 'test'").groupBy("landslide").count().collect()}
    assert c == {0: 3, 1: 1}


def test_folds_even(spark, sites):
    f = sampling.stratified_folds(sites.repartition(5), "site_id", "landslide", 5, 42)
    overall = [r["count"] for r in f.groupBy("fold").count().collect()]
    assert max(overall) - min(overall) <= 1
    for cls in (0, 1):
        per = [r["count"] for r in f.where(F.col("landslide") == cls).groupBy("fold").count().collect()]
        assert len(per) == 5 and max(per) - min(per) <= 1


def test_shuffle_positions(spark, sites):
    s = sampling.shuffle_rows(sites, "site_id", 42)
    pos = sorted(r[0] for r in s.select("position").collect())
    assert pos == list(range(1000))


def test_minority_size(spark, sites):
    r = sampling.minority_size(sites).first()
    assert (r.positives, r.negatives, r.n_min, r.minority) == (700, 300, 300, 0)


@settings(max_examples=8, deadline=None)
@given(st.integers(1, 9), st.integers(0, 3))
def test_balance_and_split_ignore_partitioning(spark, parts, seed):
    df = spark.range(400).select(F.col("id").alias("site_id"), (F.col("id") % 5 < 3).cast("int").alias("landslide"))
    shuffled = df.repartition(parts).orderBy(F.rand(seed))
    a = keyset(sampling.balance_classes(df, "site_id", "landslide", seed))
    b = keyset(sampling.balance_classes(shuffled, "site_id", "landslide", seed))
    assert a == b and len(a) == 2 * 160
    sa = {(r.site_id, r.split) for r in sampling.stratified_split(df, "site_id", "landslide", 0.3, seed).collect()}
    sb = {(r.site_id, r.split) for r in sampling.stratified_split(shuffled, "site_id", "landslide", 0.3, seed).collect()}
    assert sa == sb
