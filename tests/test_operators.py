"""Connected components, approximate views and sampling, checked against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hireflow.operators.components import connected_components
from hireflow.plans import analytics, approx, identity
from hireflow.sources.tables import hiring_tables


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for n, g in pairs:
        find(n)
        by_group[g].append(n)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in parent}
    smallest = {}
    for n, c in comp.items():
        smallest[c] = min(smallest.get(c, n), n)
    return {n: smallest[c] for n, c in comp.items()}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 12)), min_size=1, max_size=60))
def test_components_match_union_find(spark, pairs):
    df = spark.createDataFrame(pairs, "node long, group long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(pairs)


def test_long_chain_converges(spark):
    pairs = [(i, i) for i in range(200)] + [(i + 1, i) for i in range(199)]
    df = spark.createDataFrame(pairs, "node long, group long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert set(got.values()) == {0} and len(got) == 200


def test_identity_clusters_brute_force(spark, odd_dir):
    hires = hiring_tables(spark, odd_dir).hires
    rows = identity.hire_identity_clusters(hires).collect()
    from hireflow.functions.hire_time import with_hire_time
    from hireflow.functions.names import normalised_name

    keyed = (
        with_hire_time(hires.where(F.col("id").isNotNull()))
        .withColumn("k", F.struct(normalised_name("name"), F.col("department_id"), F.col("hire_date")))
        .where(F.col("k.col1").isNotNull() & F.col("department_id").isNotNull() & F.col("hire_date").isNotNull())
        .select("id", F.to_json("k").alias("g"))
        .distinct()
        .collect()
    )
    expect = union_find([(r.id, r.g) for r in keyed])
    ids = {r.id for r in hires.where(F.col("id").isNotNull()).select("id").distinct().collect()}
    for i in ids:
        expect.setdefault(i, i)
    sizes = Counter(expect.values())
    assert {(r.id, r.cluster_id, r.cluster_size) for r in rows} == {(i, c, sizes[c]) for i, c in expect.items()}


def test_approx_distinct_within_five_percent(spark, small_dir):
    hires = hiring_tables(spark, small_dir).hires
    est = {r.department_id: r.names_approx for r in approx.approx_distinct_names_per_department(hires).collect()}
    exact = {
        r.department_id: r.n
        for r in hires.where("name IS NOT NULL AND department_id IS NOT NULL")
        .groupBy("department_id")
        .agg(F.count_distinct("name").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_at_positions(spark, small_dir):
    t = hiring_tables(spark, small_dir)
    got = {r.department_id: r for r in approx.approx_daily_hire_quantiles(t.hires, t.departments).collect()}
    daily = analytics.daily_hires_in_year(t.hires, t.departments, 2021).collect()
    per = defaultdict(list)
    for r in daily:
        per[r.department_id].append(r.hires)
    for dep, counts in per.items():
        full = sorted(counts + [0] * (365 - len(counts)))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert getattr(got[dep], name) == full[math.ceil(q * 365) - 1]


def test_top_jobs_are_the_largest(spark, small_dir):
    hires = hiring_tables(spark, small_dir).hires
    top = approx.approx_top_jobs(hires).collect()
    exact = sorted(
        (r for r in hires.where("job_id IS NOT NULL").groupBy("job_id").count().collect()),
        key=lambda r: (-r["count"], r.job_id),
    )
    assert [(r.job_id, r.hires_approx) for r in top] == [(r.job_id, r["count"]) for r in exact[:10]]


def test_sample_is_repeatable_and_a_sub_bag(spark, small_dir):
    hires = hiring_tables(spark, small_dir).hires
    a = Counter(tuple(r) for r in approx.sample_hires_by_department(hires, 0.2, seed=7).collect())
    b = Counter(tuple(r) for r in approx.sample_hires_by_department(hires, 0.2, seed=7).collect())
    table = Counter(tuple(r) for r in hires.collect())
    assert a == b and all(table[k] >= v for k, v in a.items())
    n = sum(a.values())
    total = sum(table.values())
    assert abs(n - 0.2 * total) < 5 * math.sqrt(total * 0.2 * 0.8)
