"""Vector joins, URL rules and archive audits against plain versions on small rows."""

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm import url_filter, vector_join, warc_fixity


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 16))
    rows = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.15, base[:20] * 3, np.repeat(base[:1], 40, axis=0)])
    rows = rows.astype(np.float32)
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0]]
    data = [(i, row.tolist(), 1) for i, row in enumerate(rows)] + [(1000 + i, x, 1) for i, x in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>, copies int")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[x].min() for x in near])
    want = {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(rows))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    for block_rows in (8, 8192):
        got = vector_join.near_duplicate_vectors(frame, block_rows=block_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert vector_join.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_far_blocks_of_clustered_vectors_are_skipped(spark, caplog):
    rng = np.random.default_rng(12)
    rows = np.repeat(rng.normal(size=(60, 32)), 32, axis=0) + rng.normal(size=(1920, 32)) * 0.1
    rows = rows[rng.permutation(len(rows))].astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
    with caplog.at_level("INFO", logger=vector_join.__name__):
        got = vector_join.near_duplicate_vectors(frame, block_rows=16).collect()
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()))
    near, pairs = caplog.records[0].args
    assert near < 0.3 * pairs, (near, pairs)


def test_vectors_of_each_length_are_compared(spark):
    data = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [1.0, 0.0, 0.0]),
            (7, [1.0] * 9), (8, [None] * 12)]
    got = vector_join.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7), 8: (0, 8)}


def test_rules_and_aliases(spark):
    link = '<html><link href="{}" rel="canonical"></html>'.format
    pages = [(1, "http://Example.com/en/x?q#f", ""), (2, "https://www.example.com/en/x", ""), (3, "http://a.net/es/", None),
             (4, "http://a.net/de/", link("/es/1")), (5, "http://free.org", link("http://b.net/fr/2")), (6, None, "x"), (7, "no scheme", ""),
             (8, "http://c.org/a", '<meta http-equiv="refresh" content="0; url=http://free.org/">'), (9, "http://d.org/", link("http://ok.com/")),
             (10, "http://d.org/", link("http://b.net/fr/2")), (11, "http://notexample.com/en/", "")]
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, decision string")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(frame, rules).collect()}
    assert got[1] == ("example.com", "/en/x", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[3] == ("a.net", "/es/", "net/es/", "block")
    assert got[4][2:] == (None, "block") and got[6] == got[7] == ("", "", None, "allow")
    # 5 and 8 are aliases of a blocked page; 9 joins them to one that a rule allows.
    assert [got[k][2:] for k in (5, 8, 9, 10)] == [(None, "allow")] * 4 and got[11][2] == "com/"
    without = url_filter.judge_pages(frame.where("page_id != 9"), rules).where("page_id in (5, 8, 10)").select("verdict").distinct()
    assert [r.verdict for r in without.collect()] == ["block"]
    assert url_filter.judge_pages(frame.limit(0), rules).count() == 0


def test_every_link_of_a_page_makes_an_alias(spark):
    link, refresh = '<link rel="canonical" href="http://{}.org/">'.format, '<meta http-equiv="refresh" content="0; url=http://{}.org/">'.format
    pages = [(1, "http://a.net/es/", link("b") + link("c") + refresh("d") + refresh("e"))]
    pages += [(k, f"http://{name}.org/", "") for k, name in enumerate("bcdef", 2)]
    rules = spark.createDataFrame(url_filter.RULES[3:], "host string, path string, decision string")
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in got} == dict.fromkeys(range(1, 6), "block") | {6: "allow"}


def test_audit_finds_damage_and_nothing_else(spark):
    pages = [(i, f"http://x.org/{i}", "page " * (i * 7 % 900)) for i in range(400)] + [(None, None, None), (3, "http://x.org/3", "again")]
    records = warc_fixity.warc_records(spark.createDataFrame(pages, "page_id long, url string, html string"), archive_bytes=1 << 19)
    assert records.count() == len(pages) and warc_fixity.fixity_audit(records, records).count() == 0
    at = {r.page_id: (r.archive, r.offset) for r in records.select("page_id", "archive", "offset").where("page_id in (7, 200, 399)").collect()}
    damaged = F.when(F.col("page_id") == 7, F.lit(b"damaged")).otherwise(F.col("record"))  # made up for the test
    replica = records.where("page_id is null or page_id != 200").withColumn("record", damaged)
    found = {(r.archive, r.offset): r.fault for r in warc_fixity.fixity_audit(records, replica).collect()}
    assert found == {at[7]: "altered", at[200]: "missing"}
    assert warc_fixity.fixity_audit(replica, records).where("fault = 'added'").count() == 1
    assert warc_fixity.fixity_audit(records, records.limit(0)).count() == len(pages)
