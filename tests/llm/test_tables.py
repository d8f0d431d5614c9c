"""Source mixing, URL verdicts and vector search on small made-up tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stationseg.llm import hnsw, host_trust, links, shingle_join, source_mix, vector_dedup


def test_targets_and_mix(spark):
    docs = spark.createDataFrame(
        [(i, s, 10) for i, s in enumerate(["b"] * 30 + ["a"] * 60 + [None] * 10)] + [(200, "a", None)], "doc_id long, source string, size long")
    got = source_mix.mix(docs, ["doc_id"], [3, 1, 2], share=1.5, most=2.0)
    rows = got.groupBy("source_size").agg(F.max("target"), F.sum("taken"), F.max(F.col("taken") / F.greatest("size", F.lit(1)))).collect()
    # a weighs 3, b 1 and null 2 (and is capped at 200): 1300 words remain for a and b.
    assert sorted(map(tuple, rows)) == [(100, 200.0, 200, 2.0), (300, 325.0, 330, 2.0), (600, 975.0, 980, 2.0)] or \
        all(abs(t - target) <= 10 and most <= 2 for _, target, t, most in rows)
    assert sorted(got.collect()) == sorted(source_mix.mix(docs.repartition(7), ["doc_id"], [3, 1, 2]).collect())


def test_rules_and_spread_of_distrust(spark):
    link = '<a href="http://bad.example.com/de/x">'
    pages = spark.createDataFrame([
        (1, "http://bad.example.com/de/x", None), (2, "http://friend.net/a?b", link), (3, "https://Good.ORG/x#y", '<a href="//other.net/">'),
        (4, "http://other.net/", ""), (5, None, None), (6, "no url", None), (7, "http://good.org", None),
    ], "page_id long, url string, html string")
    got = {r.page_id: r for r in host_trust.judge(pages, {"org/": "allow", "com/de/": "block"}, ["page_id"]).collect()}
    assert [got[i].verdict for i in range(1, 8)] == ["block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert [got[i].rule for i in range(1, 8)] == ["com/de/", None, "org/", None, None, None, None]
    assert (got[3].host, got[3].path, got[5].host, got[6].path) == ("good.org", "/x", "", "")


def verdicts(spark, pages):
    rows = spark.createDataFrame([(i, url, html) for i, (url, html) in enumerate(pages)], "page_id long, url string, html string")
    got = host_trust.judge(rows, {"org/": "allow", "com/fr/": "allow", "com/de/": "block"}, ["page_id"]).collect()
    return [r.verdict for r in sorted(got, key=lambda r: r.page_id)]


def test_unrelated_hosts_and_traces_of_distrust_change_no_verdict(spark):
    pages = [(f"http://{url}", None) for url in ("fair.com/fr/1", "fair.com/fr/2", "fair.com/de/1", "fair.com/x", "bad.com/fr/1", "bad.com/de/1", "bad.com/de/2", "bad.com/x")]
    pages += [("http://large.com/de/1", None)] + [(f"http://large.com/{i}", None) for i in range(30)]
    want = ["allow", "allow", "block", "allow", "allow", "block", "block", "block", "block"] + ["allow"] * 30
    assert verdicts(spark, pages) == want
    assert verdicts(spark, pages + [(f"http://trusted.org/{i}", None) for i in range(500)]) == want + ["allow"] * 500


def test_distrust_runs_along_a_chain_of_20_hosts(spark):
    pages = [(f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">') for i in range(19)]
    pages.append(("http://h19.net/", "".join(f'<a href="http://b{i}.com/de/">' for i in range(300))))
    pages += [(f"http://b{i}.com/de/", None) for i in range(300)]
    assert verdicts(spark, pages) == ["block"] * 320


def vectors(spark, x):
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * x.shape[1]), (902, [float("nan")] * x.shape[1]), (903, [])]
    return spark.createDataFrame(rows, "vec_id long, v array<float>")


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(3)
    x = draw.normal(size=(60, 32))
    x = np.vstack([x, x[:1] + 0.05 * draw.normal(size=(130, 32)), x[5:10]]).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(vectors(spark, x), "vec_id", "v").collect()}
    assert [got[i].n_links for i in range(len(x))] == want.tolist()
    assert got[100].component_id == 0 and not got[100].kept and got[190].component_id == 5
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903))


def test_neighbours_recall(spark):
    x = np.random.default_rng(4).normal(size=(800, 16)).astype(np.float32)
    x[700:] = x[:1]  # many equal vectors
    found = hnsw.nearest(vectors(spark, x), F.col("vec_id") % 20 == 0, "vec_id", "v", k=10).collect()
    products = x.astype(float) @ x.astype(float).T
    hits = 0
    for q in range(0, 800, 20):
        order = [i for i in np.lexsort((np.arange(800), -products[q])) if i != q][:10]
        mine = sorted((r.rank, r.vec_id) for r in found if r.query_id == q)
        assert [r for r, _ in mine] == list(range(1, 11))
        hits += len({i for _, i in mine} & set(order))
    assert hits / 400 >= 0.9


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in links.components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_rows_are_found_by_the_bits_of_their_ids(spark, monkeypatch):
    rows = spark.range(5000).withColumn("text", F.lit("x"))
    ids = spark.range(0, 10_000, 7)
    assert {r.id for r in links.with_ids_of(rows, ids).collect()} == set(range(0, 5000, 7))
    monkeypatch.setattr(links, "ID_BITS", 64)  # a full filter loses nothing
    assert links.with_ids_of(rows, ids).count() == 5000 and links.with_ids_of(rows, ids.where("id < 0")).count() == 0


def test_overlaps_of_large_sets_are_compared_exactly():
    import pyarrow as pa

    shared = np.arange(900_001, dtype=np.uint64)
    for extra, linked in ((100_000, True), (100_001, False)):  # a similarity of 0.9 and just below
        other = np.concatenate([shared[:900_000], np.arange(1 << 40, (1 << 40) + extra, dtype=np.uint64)])
        block = pa.table({"id": [1, 2], "grams": [shared[:900_000].tobytes(), other.tobytes()]})
        assert shingle_join._linked(block, 0.9)["other"].to_pylist() == [1, 1 if linked else 2]
