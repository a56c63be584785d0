"""Queries without DuckDB SQL: checked against brute force, exact answers or bounds."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from quayside.operators.components import component_roots
from quayside.plans import passenger_reports as pr
from quayside.plans import voyage_reports as vr
from quayside.plans.passenger_etl import clean_rows
from quayside.plans.workspace import Workspace
from quayside.sources.manifests import manifest_records
from quayside.sources.tables import read_table


def _union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for member, key in edges:
        find(member)
        by_key[key].append(member)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for m in parent:
        groups[find(m)].append(m)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_travel_groups_on_a_small_graph(spark):
    # Made-up graph: a chain a-b-c through two keys, d alone, e linked to itself only.
    edges = spark.createDataFrame(
        [(1, "c", "T", "k1"), (1, "a", "T", "k1"), (1, "b", "C", "k2"), (1, "c", "C", "k2"), (1, "d", "T", "k3"), (2, "a", "T", "k1"), (1, "e", "P", "e")],
        "voyage_id int, PassengerId string, kind string, token string",
    )
    got = {tuple(r) for r in vr.travel_groups(edges, Workspace(spark, "cc")).collect()}
    assert got == {(1, "a", "a", 3), (1, "b", "a", 3), (1, "c", "a", 3), (1, "d", "d", 1), (1, "e", "e", 1), (2, "a", "a", 1)}


def test_component_roots_match_union_find(spark):
    # Made-up graph: a long chain in shuffled order, a star, random links, repeats and a link to oneself.
    rng = random.Random(5)
    names = list(range(100, 160))
    rng.shuffle(names)
    links = list(zip(names, names[1:])) + [(7, n) for n in range(8, 20)] + [(7, 8), (50, 50)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    want = _union_find_groups([(m, i) for i, link in enumerate(links) for m in link])
    rows = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    got = {r["node"]: r["root"] for r in component_roots(rows, "a", "b", Workspace(spark, "cr").path("cr")).collect()}
    assert got == {m: root for m, (root, _) in want.items() if root != m}
    none = component_roots(rows.limit(0), "a", "b", Workspace(spark, "cr").path("cr"))
    assert none.count() == 0


def test_travel_groups_match_union_find(spark, sf001):
    recs = manifest_records(read_table(spark, sf001, "manifest_lines"))
    edges = vr.travel_group_edges(recs).collect()
    expect = _union_find_groups(
        [((r["voyage_id"], r["PassengerId"]), (r["voyage_id"], r["kind"], r["token"])) for r in edges]
    )
    got = {(r["voyage_id"], r["PassengerId"]): (r["group_id"], r["size"]) for r in vr.travel_group_components(spark, sf001).collect()}
    assert len(got) == len(expect)
    # Union-find labels are (voyage, id) pairs; the group id is the id part.
    assert all(got[k] == (v[0][1], v[1]) for k, v in expect.items())


def test_stratified_sample_is_seeded_and_near_one_percent(spark, sf001):
    a = pr.stratified_sample_by_class(spark, sf001)
    b = pr.stratified_sample_by_class(spark, sf001)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    sizes = {r["Pclass"]: r["count"] for r in clean_rows(spark, sf001).groupBy("Pclass").count().collect()}
    got = {r["Pclass"]: r["count"] for r in a.groupBy("Pclass").count().collect()}
    for cls, n in sizes.items():
        k = got.get(cls, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1e-9, (cls, n, k)


def test_approx_quartiles_are_within_one_percent_of_rank(spark, sf001):
    clean = clean_rows(spark, sf001).where(~F.isnan("Age"))
    ages = defaultdict(list)
    for r in clean.select("Pclass", "Age").collect():
        ages[r["Pclass"]].append(r["Age"])
    for r in pr.approx_age_quantiles_by_class(spark, sf001).collect():
        values = sorted(ages[r["Pclass"]])
        n = len(values)
        for p, q in [(0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r["Pclass"], p)


def test_classifier_beats_majority_on_held_out_rows(spark, sf001):
    from quayside.operators.classifier import accuracy

    scored = pr.survival_classifier(spark, sf001)
    row = accuracy(scored).first()
    assert row["rows"] > 0 and row["accuracy"] >= 0.75 and row["accuracy"] > row["majority_rate"]
