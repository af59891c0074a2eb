"""Link graphs and PageRank.

With N vertices, jump probability alpha and dangling mass delta (rank held by
vertices without out-links), one step is

    r'(v) = alpha / N + (1 - alpha) * (delta / N + sum over links u->v of r(u) / outdeg(u))

Repeated links and self-links all count, and every vertex keeps a row at every
step, so the ranks sum to 1 after each step.

Iteration layout: the link lists are stored once, dealt to buckets by vertex, and
every rank vector is stored in the same buckets. A step joins the two where they
lie and only shuffles the shares that vertices receive, summed up per task
beforehand. These are merge joins at any size: copying a vector of ranks to all
tasks would send it through the driver at every step. Stored ranks also keep the
plan from growing with the number of steps.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.operators.linalg import HOT_PRODUCTS, matmul, matvec
from tidemark.operators.ordering import number_rows
from tidemark.session import cut_lineage, work_dir
from tidemark.sources.tables import stored_by_key

ALPHA = 0.15

log = logging.getLogger(__name__)


def edges_of(page_links: DataFrame, page: str = "page", links: str = "links") -> DataFrame:
    """One ``(src, dst)`` row per link occurrence."""
    return page_links.select(F.col(page).alias("src"), F.explode(links).alias("dst"))


def vertex_set(page_links: DataFrame, page: str = "page", links: str = "links") -> DataFrame:
    """Distinct union of page names and link targets: ``(id)``."""
    return page_links.select(F.explode(F.concat(F.array(page), links)).alias("id")).distinct()


def uncrawled_targets(page_links: DataFrame, dropped: DataFrame) -> DataFrame:
    """Link targets that are not pages themselves: ``id``, ``status``, ``citing_pages``, ``links``.

    ``status`` is 'dropped' for the names in ``dropped`` (column ``page``), whose
    page was fetched but not kept, else 'missing'. Links are counted per citing
    page first, so a target that every page links to is no hot key.
    """
    cited = edges_of(page_links).groupBy("dst", "src").agg(F.count("*").alias("links")).groupBy(
        F.col("dst").alias("id")).agg(F.count("*").alias("citing_pages"), F.sum("links").alias("links"))
    seen = dropped.select(F.col("page").alias("id")).distinct().withColumn("status", F.lit("dropped"))
    return cited.join(page_links.select(F.col("page").alias("id")), "id", "left_anti").join(seen, "id", "left").select(
        "id", F.coalesce("status", F.lit("missing")).alias("status"), "citing_pages", "links")


def related_vertices(page_links: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vertices most often linked together with each vertex.

    Two vertices are related if a page links to both; ``similarity`` is the share of
    such pages among all that link to either. The counts are the product of the
    link matrix with itself, keyed by dense ids in name order: pages with very many
    links are split over tasks there, and ties by id are ties by name.
    """
    edges = cut_lineage(edges_of(page_links).distinct())
    names = cut_lineage(assign_vertex_ids(vertex_set(page_links)))
    cites = cut_lineage(
        edges.join(names.select(F.col("name").alias("src"), F.col("id").alias("i")), "src")
        .join(names.select(F.col("name").alias("dst"), F.col("id").alias("j")), "dst")
        .select("i", "j", F.lit(1).alias("v")))
    together = matmul(cites.select(F.col("j").alias("i"), F.col("i").alias("j"), "v"), cites).where("i <> j")
    cited = cites.groupBy("j").agg(F.count(F.lit(1)).alias("n"))
    scored = (together.join(cited.select(F.col("j").alias("i"), F.col("n").alias("n_i")), "i")
              .join(cited.select("j", F.col("n").alias("n_j")), "j")
              .withColumn("similarity", F.col("v") / (F.col("n_i") + F.col("n_j") - F.col("v"))))
    best = Window.partitionBy("i").orderBy(F.desc("similarity"), "j")
    return (scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .join(names.select(F.col("id").alias("i"), F.col("name").alias("page")), "i")
            .join(names.select(F.col("id").alias("j"), F.col("name").alias("related")), "j")
            .select("page", "position", "related", F.col("v").alias("common"), "similarity"))


def adjacency_lists(page_links: DataFrame, vertices: DataFrame,
                    page: str = "page", links: str = "links") -> DataFrame:
    """``(id, links, out_degree)`` for every vertex; links sorted, repeats kept."""
    out = (page_links.groupBy(F.col(page).alias("id"))
           .agg(F.array_sort(F.flatten(F.collect_list(links))).alias("links")))
    adj = vertices.join(out, "id", "left").select(
        "id", F.coalesce(F.col("links"), F.array().cast("array<string>")).alias("links"))
    return adj.withColumn("out_degree", F.size("links").cast("int"))


def assign_vertex_ids(vertices: DataFrame, col: str = "id") -> DataFrame:
    """Dense ids 0..N-1 in ascending code-point order of the name: ``(name, id)``."""
    named = vertices.select(F.col(col).alias("name"))
    return number_rows(named, ["name"], out="id", start=0).select("name", "id")


def transition_matrix(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` with weight = (links src->dst) / outdeg(src).

    Both counts are added up per task before they move, so a page with very many
    links is spread over tasks by its targets. ``edges`` are read twice.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("cnt"))
    totals = edges.groupBy("src").agg(F.count(F.lit(1)).alias("total"))
    return pairs.join(totals, "src").select("src", "dst", (F.col("cnt") / F.col("total")).alias("weight"))


def dangling_vertices(adj: DataFrame, n: int) -> DataFrame:
    """Vertices without out-links, each weighted 1 / N."""
    return (adj.where(F.col("out_degree") == 0)
            .select("id", F.lit(1.0 / n).alias("weight")))


def initial_ranks(vertices: DataFrame, n: int) -> DataFrame:
    return vertices.select("id", F.lit(1.0 / n).alias("rank"))


def dangling_mass(ranks: DataFrame, dangling: DataFrame) -> DataFrame:
    """One row: ``mass`` = total rank of dangling vertices (0 if none)."""
    held = ranks.join(dangling.select("id"), "id", "left_semi")
    return held.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("mass"))


def _with_jump_and_dangling(ranks_ids: DataFrame, inflow: DataFrame, mass: DataFrame, n: int,
                            alpha: float) -> DataFrame:
    """Every vertex's new rank from its inflow and the one-row dangling mass.

    The mass stays a one-row DataFrame joined on a constant key (a broadcast
    of one row), so a step is a single Spark job with no driver round trip.
    """
    one = mass.select(F.lit(1).alias("_k"), F.col("mass"))
    scaled = (F.lit(alpha / n) + F.lit(1.0 - alpha)
              * (F.col("mass") / F.lit(float(n)) + F.coalesce(F.col("inflow"), F.lit(0.0))))
    return (ranks_ids.join(inflow.hint("merge"), "id", "left").withColumn("_k", F.lit(1))
            .join(F.broadcast(one), "_k")
            .select("id", scaled.alias("rank")))


def rank_step(held: DataFrame, n: int, alpha: float = ALPHA, ids: DataFrame | None = None) -> DataFrame:
    """One update of every vertex's rank.

    ``held`` has ``id``, ``links``, ``out_degree`` and ``rank`` for each of the ``n``
    vertices; ``ids`` are its ids, if they can be had without the ranks.
    """
    received = (held.where("out_degree > 0")
                .select(F.explode("links").alias("id"), (F.col("rank") / F.col("out_degree")).alias("share"))
                .groupBy("id").agg(F.sum("share").alias("inflow")))
    mass = held.where("out_degree = 0").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("mass"))
    return _with_jump_and_dangling(held.select("id") if ids is None else ids, received, mass, n, alpha)


class RankGraph:
    """A graph prepared for repeated rank steps: link lists in buckets by vertex, and N."""

    def __init__(self, adj: DataFrame, partitions: int | None = None):
        spark = adj.sparkSession
        self.partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = work_dir(spark, "rank-graph")
        self.lists = stored_by_key(adj.select("id", "links", "out_degree").repartition(self.partitions, "id"),
                                   "id", self.partitions, f"{self.folder}/links")
        self.n = self.lists.count()

    def start(self) -> DataFrame:
        return initial_ranks(self.lists, self.n)

    def step(self, ranks: DataFrame, alpha: float = ALPHA) -> DataFrame:
        return rank_step(self.lists.join(ranks.hint("merge"), "id"), self.n, alpha, self.lists.select("id"))

    def stored(self, ranks: DataFrame) -> DataFrame:
        """``ranks`` written in the buckets of the link lists."""
        return stored_by_key(ranks, "id", self.partitions, f"{self.folder}/ranks-{uuid.uuid4().hex}")


def pagerank(adj: DataFrame, iterations: int = 10, alpha: float = ALPHA) -> DataFrame:
    """Ranks after ``iterations`` steps from 1/N, with no convergence test."""
    graph = RankGraph(adj)
    ranks = graph.start()
    for _ in range(iterations):
        ranks = graph.stored(graph.step(ranks, alpha))
    return ranks


def settled_pagerank(adj: DataFrame, tolerance: float = 1e-6, alpha: float = ALPHA) -> DataFrame:
    """Ranks after the first step that changes them by less than ``tolerance`` in total.

    Returns ``(id, rank, steps, change)``, the last two the same in every row. Each
    step shrinks the change to ``1 - alpha`` of the one before at most, so the loop ends.
    """
    graph = RankGraph(adj)
    ranks, steps, change = graph.start(), 0, float("inf")
    while graph.n and change >= tolerance:
        new = graph.stored(graph.step(ranks, alpha))
        change = new.join(ranks.withColumnRenamed("rank", "old").hint("merge"), "id").agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks, steps = new, steps + 1
        log.info("rank step %d changed the ranks by %g", steps, change)
    return ranks.select("id", "rank", F.lit(steps).alias("steps"), F.lit(change).alias("change"))


def matrix_step(matrix: DataFrame, ranks: DataFrame, dangling_ids: DataFrame, n: int,
                strategy: str = "row", alpha: float = ALPHA, hot_rows: float = HOT_PRODUCTS) -> DataFrame:
    """One rank update from a weighted matrix ``(i = dst id, j = src id, v = weight)``.

    ``row`` copies the rank vector to every task (broadcast, size-checked);
    ``column`` joins matrix and vector on the shared index, which moves no cell of a
    matrix stored in buckets by ``j``. Columns with more than ``hot_rows`` cells are split.
    """
    vector = ranks.select(F.col("id").alias("k"), F.col("rank").alias("x"))
    product = matvec(matrix, vector, "replicate" if strategy == "row" else "join", hot_rows, x_size=n)
    inflow = product.select(F.col("i").alias("id"), F.col("v").alias("inflow"))
    return _with_jump_and_dangling(ranks.select("id"), inflow, dangling_mass(ranks, dangling_ids),
                                   n, alpha)


def pagerank_matrix(matrix: DataFrame, dangling_ids: DataFrame, ranks: DataFrame,
                    iterations: int = 10, strategy: str = "row", alpha: float = ALPHA) -> DataFrame:
    """``iterations`` steps of :func:`matrix_step` from the given start vector."""
    spark = ranks.sparkSession
    n, hot_rows = ranks.count(), HOT_PRODUCTS
    store = lambda df, key, name: cut_lineage(df)
    if strategy == "column":
        # In buckets by column the matrix meets the vector where it lies.
        buckets, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), work_dir(spark, "rank-matrix")
        store = lambda df, key, name: stored_by_key(df, key, buckets, f"{folder}/{name}")
        matrix = matrix.repartition(buckets, "j")
    matrix = store(matrix.select("i", "j", "v"), "j", "matrix")
    if strategy == "column" and matrix.groupBy("j").count().where(F.col("count") > hot_rows).isEmpty():
        hot_rows = float("inf")
    for step in range(iterations):
        ranks = store(matrix_step(matrix, ranks, dangling_ids, n, strategy, alpha, hot_rows), "id", f"ranks-{step + 1}")
    return ranks
