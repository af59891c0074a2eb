import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import same_rows
from tidemark.operators import graph as G
from tidemark.operators import links as L
from tidemark.plans import graph as plans
from tidemark.sources import adjacency_io

# Invented pages; E is not well-formed and Talk~A has a rejected name.
DUMP = [
    'A:<html><a href="./Z.html"/><div id="bodyContent"><div><a href="./B.html"/></div>'
    '<a href="../x/%43.html"/></div></html>',
    'B:<div id="bodyContent"><a href="./C.html"/><a href="http://x/Y.html"/>'
    '<a href="./User~x.html"/><a/></div>',
    'D:<div id="bodyContent"></div>',
    'Talk~A:<div id="bodyContent"><a href="./A.html"/></div>',
    'E:<div id="bodyContent"><a href="./A.html"></div>',
    'no colon here',
]


@pytest.fixture()
def links(spark):
    lines = spark.createDataFrame([(x,) for x in DUMP], "line string")
    return plans.page_links_of(lines)


def test_links_and_vertices(links):
    got = {r.page: list(r.links) for r in links.collect()}
    assert got == {"A": ["B", "C"], "B": ["C"], "D": []}
    assert sorted(r.id for r in G.vertex_set(links).collect()) == ["A", "B", "C", "D"]


def test_one_step_example(links):
    adj = G.adjacency_lists(links, G.vertex_set(links))
    graph = G.RankGraph(adj)
    ranks = {r.id: r.rank for r in graph.step(graph.start()).collect()}
    assert ranks == pytest.approx({"A": 0.14375, "B": 0.25, "C": 0.4625, "D": 0.14375})


def test_decoding_and_trimming(spark):
    lines = spark.createDataFrame([(
        'P:<DIV id="BODYCONTENT"><a href="./x/Caf%C3%A9_%28a%29.html"/><a href="./A+B.html"/>'
        '<a href="./bad%zz.html"/><a href="./%20T%20.html"/><a href="./Z.html#frag"/></DIV>',)], "line string")
    got = plans.page_links_of(lines).first().links
    assert list(got) == ["Café_(a)", "A B", "bad%zz", "T"]


def test_ranks_agree_across_forms(spark, links, scratch):
    adj = G.adjacency_lists(links, G.vertex_set(links))
    direct = G.pagerank(adj, 10).collect()
    assert sum(r.rank for r in direct) == pytest.approx(1.0)
    paths = plans.build_matrix_datasets(links, scratch + "/m")
    names = plans.read_names(spark, paths["names"])
    for strategy in ("row", "column"):
        ranks = plans.rank_matrix_datasets(spark, paths, 10, strategy)
        named = ranks.join(names, "id").select(F.col("name").alias("id"), "rank").collect()
        assert same_rows(named, direct, rel=1e-12, abs_=1e-15) is None
    resumed = plans.resumable_pagerank(adj, scratch + "/state", 10, stop_after=3)
    assert resumed.count() == 4
    final = plans.resumable_pagerank(adj, scratch + "/state", 10).collect()
    assert same_rows(final, direct, rel=1e-12, abs_=1e-15) is None
    again = plans.resumable_pagerank(adj, scratch + "/state", 10).collect()
    assert same_rows(again, direct, rel=1e-12, abs_=1e-15) is None


def test_snapshot_round_trip(spark, links, scratch):
    adj = G.adjacency_lists(links, G.vertex_set(links))
    adjacency_io.write_adjacency(adj, scratch + "/snap", rank_col=None)
    back = adjacency_io.read_adjacency(spark, scratch + "/snap")
    assert sorted((r.id, list(r.links), r.rank) for r in back.collect()) == \
        [("A", ["B", "C"], None), ("B", ["C"], None), ("C", [], None), ("D", [], None)]
    brackets = spark.createDataFrame([("A\t0.5\t[B, C]",), ("D\t-1\t[]",)], "value string")
    parsed = sorted((r.id, list(r.links), r.rank) for r in adjacency_io.parse_adjacency(
        brackets, bracketed=True).collect())
    assert parsed == [("A", ["B", "C"], 0.5), ("D", [], None)]


def test_snapshot_keeps_names_with_marks(spark, scratch):
    names = ["[x]", "tab\there", "line\r\nbreak", "a~b", "100%7E", "[a, b]"]
    adj = spark.createDataFrame([(name, [name, names[0]]) for name in names], "id string, links array<string>")
    adjacency_io.write_adjacency(adj, scratch + "/marks", rank_col=None)
    back = adjacency_io.read_adjacency(spark, scratch + "/marks").collect()
    assert {r.id: r.links for r in back} == {name: [name, names[0]] for name in names}


def test_ranks_settle(spark, links):
    adj = G.adjacency_lists(links, G.vertex_set(links))
    rows = G.settled_pagerank(adj, 1e-4).collect()
    steps = rows[0].steps
    assert {(r.steps, r.change) for r in rows} == {(steps, rows[0].change)} and rows[0].change < 1e-4
    assert same_rows([(r.id, r.rank) for r in rows], G.pagerank(adj, steps).collect(), rel=1e-12) is None


def test_top_pages_from_snapshots(spark, links, scratch):
    top = plans.top_pages_by_snapshots(links, scratch + "/top", k=2).collect()
    assert [r.page for r in top] == ["C", "B"]


def test_vertex_ids_dense_and_sorted(spark):
    names = spark.createDataFrame([(f"n{i:04d}",) for i in range(500)], "id string")
    ids = G.assign_vertex_ids(names).collect()
    assert sorted((r.name, r.id) for r in ids) == [(f"n{i:04d}", i) for i in range(500)]


def test_transition_weights_sum_to_one(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "a"), ("c", "a")], "src string, dst string")
    got = sorted(tuple(r) for r in G.transition_matrix(edges).collect())
    assert got == [("a", "a", pytest.approx(1 / 3)), ("a", "b", pytest.approx(2 / 3)), ("c", "a", 1.0)]


def test_lenient_mode_reads_tag_soup(spark):
    from tidemark.operators import links as L
    pages = spark.createDataFrame(
        [("p", '<nav id="Menu"><ul><li><a href="/a">x</a><br><li><a href="/b&c">y</a></ul></nav>'
               '<a href="/outside">z</a>')], "page string, html string")
    got = L.extract_hrefs(pages, scope=("nav", "id", "menu"), strict=False).first()
    assert list(got.hrefs) == ["/a", "/b&c"] and got.well_formed
    strict = L.extract_hrefs(pages, scope=("nav", "id", "menu")).first()
    assert list(strict.hrefs) == [] and not strict.well_formed


def test_frontier_and_pages_are_all_vertices(spark, sf01):
    frontier = plans.crawl_frontier(spark, sf01).collect()
    pages = {r.page for r in plans.page_links(spark, sf01).select("page").collect()}
    assert {r.id for r in frontier} | pages == {r.id for r in plans.graph_vertices(spark, sf01).collect()}
    assert not {r.id for r in frontier} & pages and len({r.id for r in frontier}) == len(frontier)
    assert all(1 <= r.citing_pages <= r.links and r.rank > 0 for r in frontier)
    assert {r.status for r in frontier} == {"dropped", "missing"}


def test_related_vertices_match_set_comparison(spark, odd):
    links = plans.page_links_of(spark.read.parquet(f"{odd}/page_dump.parquet"))
    citing = {}
    for page, targets in links.collect():
        for target in targets:
            citing.setdefault(target, set()).add(page)
    want = {}
    for page, own in citing.items():
        scored = [(-len(own & other) / len(own | other), name, len(own & other))
                  for name, other in citing.items() if name != page and own & other]
        for position, (score, name, common) in enumerate(sorted(scored)[:3], 1):
            want[page, position] = (name, common, pytest.approx(-score))
    got = {(r.page, r.position): (r.related, r.common, r.similarity)
           for r in G.related_vertices(links, 3).collect()}
    assert got == want


def test_pages_are_parsed_a_few_at_a_time():
    page = '<div id="bodyContent"><a href="../a/x.html"/></div>'
    whole = pa.record_batch({"page": [str(n) for n in range(1000)], "html": [page] * 999 + [None]})
    got = list(L._parse_batches([whole], ["page"], "html", ("div", "id", "bodyContent"), True))
    assert max(batch.num_rows for batch in got) <= L.PARSED_PAGES < 1000
    rows = pa.Table.from_batches(got).to_pylist()
    assert [r["page"] for r in rows] == [str(n) for n in range(1000)]
    assert [r["hrefs"] for r in rows] == [["../a/x.html"]] * 999 + [[]] and not rows[-1]["well_formed"]


def test_a_rank_step_copies_no_ranks_to_all_tasks(spark):
    pages = spark.createDataFrame([(str(n), [str(n * 7 % 50), "x"]) for n in range(40)], "page string, links array<string>")
    graph = G.RankGraph(G.adjacency_lists(pages, G.vertex_set(pages)), 4)
    step = graph.step(graph.stored(graph.start()))
    assert step.agg({"rank": "sum"}).first()[0] == pytest.approx(1)
    plan = step._jdf.queryExecution().sparkPlan().toString()
    # Only the one row with the rank of pages without links is copied.
    assert plan.count("SortMergeJoin") >= 2 and plan.count("BroadcastHashJoin") + plan.count("BroadcastNestedLoopJoin") <= 1
