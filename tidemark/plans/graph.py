"""Link-graph and ranking jobs over the ``page_dump`` table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import graph as G
from tidemark.operators import links as L
from tidemark.operators.joins import top_with_names
from tidemark.operators.ordering import top_k
from tidemark.plans.tables import table
from tidemark.session import cut_lineage, work_dir
from tidemark.sources import adjacency_io, matrix_io
from tidemark.sources.pages import split_page_lines
from tidemark.sources.tables import read_if_there

log = logging.getLogger(__name__)


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Dump lines (``line``) to ``(page, links)`` plus a ``well_formed`` check.

    Keeps every line that has a colon and an acceptable name, with
    ``well_formed`` false for pages that are not well-formed XML.
    """
    pages = L.filter_page_names(split_page_lines(lines, "line").drop("line"))
    return L.extract_hrefs(pages)


def page_links_of(lines: DataFrame) -> DataFrame:
    return L.page_links(parse_dump_lines(lines)).select("page", "links")


def stored_links(lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The links of all dump lines, parsed once and stored, and what was dropped on the way.

    Counted in the same pass: ``lines``, ``no_colon``, ``bad_name`` and ``ill_formed``.
    """
    count_if = lambda name, condition: F.coalesce(F.count_if(condition), F.lit(0)).alias(name)
    read, named, parsed = Observation(), Observation(), Observation()
    seen = lines.observe(read, F.count(F.lit(1)).alias("lines"), count_if("no_colon", F.coalesce(F.instr("line", ":"), F.lit(0)) == 0))
    pages = split_page_lines(seen, "line").drop("line").observe(named, count_if("bad_name", ~L.is_page_name("page")))
    tried = L.extract_hrefs(L.filter_page_names(pages)).observe(parsed, count_if("ill_formed", ~F.col("well_formed")))
    links = cut_lineage(L.page_links(tried).select("page", "links"), "page-links")
    dropped = {**read.get, **named.get, **parsed.get}
    log.info("page dump: %(lines)d lines; dropped %(no_colon)d without a colon, %(bad_name)d with a name that is "
             "no article, %(ill_formed)d that are not well-formed", dropped)
    return links, dropped


def dump_stats(lines: DataFrame) -> DataFrame:
    """One row counting input lines, lines without a colon, rejected names and ill-formed pages."""
    counts = stored_links(lines)[1]
    return lines.sparkSession.createDataFrame([tuple(counts.values())], ", ".join(f"{name} bigint" for name in counts))


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_links(table(spark, data_dir, "page_dump"))[0]


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    pl = _links(spark, data_dir)
    return G.adjacency_lists(pl, G.vertex_set(pl))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _links(spark, data_dir)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.vertex_set(_links(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _adjacency(spark, data_dir)


def vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.assign_vertex_ids(graph_vertices(spark, data_dir))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.transition_matrix(G.edges_of(_links(spark, data_dir)))


def _n(adj: DataFrame) -> int:
    return adj.count()


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    adj = _adjacency(spark, data_dir)
    return G.dangling_vertices(adj, _n(adj))


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices = graph_vertices(spark, data_dir)
    return G.initial_ranks(vertices, vertices.count())


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    adj = _adjacency(spark, data_dir)
    n = _n(adj)
    dangling = G.dangling_vertices(adj, n)
    mass = G.dangling_mass(G.initial_ranks(adj, n), dangling)
    count = dangling.agg(F.count(F.lit(1)).alias("dangling"))
    return (count.withColumn("_k", F.lit(1)).join(mass.withColumn("_k", F.lit(1)), "_k")
            .select(F.lit(n).cast("bigint").alias("vertices"), F.col("dangling").cast("bigint"),
                    "mass", (F.col("mass") / F.lit(float(n))).alias("share")))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = G.RankGraph(_adjacency(spark, data_dir))
    return graph.step(graph.start())


def pagerank_ranks(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    return G.pagerank(_adjacency(spark, data_dir), iterations)


def pagerank_convergence(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Ranks iterated until they settle, with the number of steps taken."""
    return G.settled_pagerank(_adjacency(spark, data_dir), tolerance)


def crawl_frontier(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """All link targets without a usable page, with their citations and rank."""
    lines = table(spark, data_dir, "page_dump")
    links = stored_links(lines)[0]
    ranks = G.pagerank(G.adjacency_lists(links, G.vertex_set(links)), iterations)
    return G.uncrawled_targets(links, split_page_lines(lines).select("page")).join(ranks, "id")


def related_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every page, the pages most often linked together with it."""
    return G.related_vertices(_links(spark, data_dir), k)


# ---- resumable ranking -------------------------------------------------------

def _last_saved_step(spark: SparkSession, state_dir: str) -> int:
    progress = read_if_there(spark, f"{state_dir}/progress")
    return 0 if progress is None else int(progress.agg(F.max("step")).first()[0] or 0)


def resumable_pagerank(adj: DataFrame, state_dir: str, iterations: int = 10,
                       alpha: float = G.ALPHA, stop_after: int | None = None) -> DataFrame:
    """Rank steps that save the rank vector and step number after every step.

    A restart reads the last completed step's ranks and applies only the
    remaining steps; after completion a restart changes nothing. Ranks of
    step s live in ``state_dir/ranks/step=s``; a step counts as complete once
    its number is appended to ``state_dir/progress`` (after its ranks are
    written), so a crash in the middle of a step leaves the previous step as
    the resume point. ``stop_after`` ends the run early (to stop part-way).
    """
    spark = adj.sparkSession
    graph = G.RankGraph(adj)
    done = _last_saved_step(spark, state_dir)
    ranks = (graph.start() if done == 0
             else spark.read.parquet(f"{state_dir}/ranks/step={done}"))
    for step in range(done + 1, iterations + 1):
        if stop_after is not None and step > stop_after:
            break
        graph.step(ranks, alpha).write.mode("overwrite").parquet(f"{state_dir}/ranks/step={step}")
        spark.createDataFrame([(step,)], "step int").write.mode("append").parquet(f"{state_dir}/progress")
        ranks = spark.read.parquet(f"{state_dir}/ranks/step={step}")
    return ranks


def pagerank_resume(spark: SparkSession, data_dir: str, iterations: int = 10,
                    stop_after: int = 4) -> DataFrame:
    """Stop after ``stop_after`` steps, restart from the saved state, finish."""
    state = work_dir(spark, "pagerank_resume")
    adj = _adjacency(spark, data_dir)
    resumable_pagerank(adj, state, iterations, stop_after=stop_after)
    return resumable_pagerank(adj, state, iterations)


# ---- matrix form ------------------------------------------------------------

def build_matrix_datasets(page_links_df: DataFrame, out: str) -> dict[str, str]:
    """Write the name, matrix, dangling and rank datasets keyed by dense ids.

    ``names``: ``name TAB id``; ``matrix``: ``src TAB (dst,weight)~...`` rows;
    ``dangling``: ``id TAB 1/N``; ``ranks``: ``id TAB 1/N``. The links are read several times.
    """
    vertices = G.vertex_set(page_links_df)
    names = cut_lineage(G.assign_vertex_ids(vertices))
    n = names.count()
    (names.select(F.concat_ws("\t", "name", F.col("id").cast("string")).alias("value"))
     .write.mode("overwrite").text(f"{out}/names"))
    weights = G.transition_matrix(G.edges_of(page_links_df))
    ids = names.select(F.col("name"), F.col("id"))
    by_id = (weights.join(ids.withColumnRenamed("name", "src").withColumnRenamed("id", "src_id"), "src")
             .join(ids.withColumnRenamed("name", "dst").withColumnRenamed("id", "dst_id"), "dst")
             .select(F.col("src_id").alias("i"), F.col("dst_id").alias("j"), F.col("weight").alias("v")))
    matrix_io.write_matrix_rows(
        by_id.groupBy("i").agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("cells")),
        f"{out}/matrix")
    has_links = by_id.select(F.col("i").alias("id")).distinct()
    dangling = ids.select("id").join(has_links, "id", "left_anti")
    matrix_io.format_vector(dangling.withColumn("v", F.lit(1.0 / n)), "id", "v") \
        .write.mode("overwrite").text(f"{out}/dangling")
    matrix_io.format_vector(ids.select("id").withColumn("v", F.lit(1.0 / n)), "id", "v") \
        .write.mode("overwrite").text(f"{out}/ranks")
    return {k: f"{out}/{k}" for k in ("names", "matrix", "dangling", "ranks")}


def rank_matrix_datasets(spark: SparkSession, paths: dict[str, str], iterations: int = 10,
                         strategy: str = "row") -> DataFrame:
    """Iterate on stored datasets; returns ``(id, rank)`` keyed by dense id."""
    rows = matrix_io.read_matrix_rows(spark, paths["matrix"])
    # Stored by source row; the product needs (i = destination, j = source).
    matrix = rows.select(F.col("i").alias("src"), F.inline("cells")).select(
        F.col("j").alias("i"), F.col("src").alias("j"), "v")
    dangling = matrix_io.parse_vector(spark.read.text(paths["dangling"]), "id", "w")
    ranks = matrix_io.parse_vector(spark.read.text(paths["ranks"]), "id", "rank")
    return G.pagerank_matrix(matrix, dangling.select("id"), ranks, iterations, strategy)


def read_names(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(
        F.get(parts, 0).alias("name"), F.get(parts, 1).cast("long").alias("id"))


def pagerank_matrix_ranks(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Ranks from the stored matrix datasets with both strategies, checked to agree."""
    paths = build_matrix_datasets(_links(spark, data_dir), work_dir(spark, "pagerank_matrix"))
    row = rank_matrix_datasets(spark, paths, iterations, "row")
    col = rank_matrix_datasets(spark, paths, iterations, "column")
    worst = (row.join(col.withColumnRenamed("rank", "other"), "id", "full_outer")
             .agg(F.max(F.abs(F.col("rank") - F.col("other"))).alias("d"),
                  F.count(F.when(F.col("rank").isNull() | F.col("other").isNull(), 1)).alias("m"))
             .first())
    if worst["m"] or (worst["d"] or 0.0) > 1e-12:
        raise AssertionError(f"row and column strategies disagree: {worst}")
    names = read_names(spark, paths["names"])
    return row.join(names, "id").select(F.col("name").alias("id"), "rank")


# ---- top pages --------------------------------------------------------------

def snapshot_step(spark: SparkSession, snapshot: str, out: str, n: int,
                  alpha: float = G.ALPHA) -> None:
    """Read one adjacency snapshot, apply one rank step, write the next snapshot."""
    adj = adjacency_io.read_adjacency(spark, snapshot)
    new = G.rank_step(adj, n, alpha)
    adjacency_io.write_adjacency(adj.select("id", "links").join(new, "id"), out)


def top_pages_by_snapshots(page_links_df: DataFrame, out: str, k: int = 100,
                           iterations: int = 10, alpha: float = G.ALPHA) -> DataFrame:
    """Raw links to the top ``k`` pages, writing an adjacency snapshot per step."""
    spark = page_links_df.sparkSession
    adj = G.adjacency_lists(page_links_df, G.vertex_set(page_links_df))
    adjacency_io.write_adjacency(adj, f"{out}/snapshot-0", rank_col=None)
    n = spark.read.text(f"{out}/snapshot-0").count()
    first = adjacency_io.read_adjacency(spark, f"{out}/snapshot-0")
    adjacency_io.write_adjacency(first.withColumn("rank", F.lit(1.0 / n)), f"{out}/snapshot-start")
    current = f"{out}/snapshot-start"
    for step in range(1, iterations + 1):
        nxt = f"{out}/snapshot-{step}"
        snapshot_step(spark, current, nxt, n, alpha)
        current = nxt
    final = adjacency_io.read_adjacency(spark, current)
    top = top_k(final.select(F.col("id").alias("page"), "rank"),
                [F.col("rank").desc(), F.col("page")], k)
    (top.select(F.concat_ws("\t", "page", F.col("rank").cast("string")).alias("value"))
     .coalesce(1).write.mode("overwrite").text(f"{out}/top"))
    return top.select(F.col("position").cast("int"), "page", "rank")


def top_pages_adjacency(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return top_pages_by_snapshots(_links(spark, data_dir), work_dir(spark, "top_pages_adjacency"), k)


def top_pages_matrix(spark: SparkSession, data_dir: str, k: int = 100,
                     strategy: str = "row") -> DataFrame:
    """Dump to matrix datasets, iterate by id, take the top ``k`` ids, then join names."""
    paths = build_matrix_datasets(_links(spark, data_dir), work_dir(spark, "top_pages_matrix"))
    ranks = rank_matrix_datasets(spark, paths, 10, strategy)
    return top_with_names(ranks, read_names(spark, paths["names"]), k)
