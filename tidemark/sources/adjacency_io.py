"""Graph snapshots: ``page TAB rank TAB links`` lines.

Links are written joined with ``~`` (names may contain commas); the reader takes
the bracketed ``[a, b]`` form if asked to. Tabs, line breaks, ``~`` and ``%`` inside
names are written as percent codes. A negative rank means "not set yet".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.formats import escaped, restored

# Characters with a meaning in a snapshot line; "%" is escaped first and restored last.
CODES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D", "~": "%7E"}


def _escaped(name: Column) -> Column:
    return escaped(name, CODES)


def _restored(name: Column) -> Column:
    return restored(name, CODES)


def format_adjacency(adj: DataFrame, id_col: str = "id", links_col: str = "links",
                     rank_col: str | None = "rank") -> DataFrame:
    rank = F.col(rank_col).cast("string") if rank_col else F.lit("-1.0")
    return adj.select(F.concat_ws("\t", _escaped(F.col(id_col)), F.coalesce(rank, F.lit("-1.0")),
                                  F.array_join(F.transform(links_col, _escaped), "~")).alias("value"))


def write_adjacency(adj: DataFrame, path: str, id_col: str = "id", links_col: str = "links",
                    rank_col: str | None = "rank") -> None:
    """Write one snapshot line per vertex; rank -1 when ``rank_col`` is None."""
    format_adjacency(adj, id_col, links_col, rank_col).write.mode("overwrite").text(path)


def parse_adjacency(lines: DataFrame, col: str = "value", bracketed: bool = False) -> DataFrame:
    """Parse snapshot lines to ``(id, rank, links, out_degree)``; rank null when unset.

    ``bracketed``: links are written as ``[a, b]``, without percent codes.
    """
    parts = F.split(F.col(col), "\t", 3)
    raw_links = F.coalesce(F.get(parts, 2), F.lit(""))
    inner = F.regexp_extract(raw_links, r"^\[(.*)\]$", 1)
    text, found = (inner, F.split(inner, ", ")) if bracketed else (
        raw_links, F.transform(F.split(raw_links, "~"), _restored))
    links = F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(found)
    name = F.get(parts, 0) if bracketed else _restored(F.get(parts, 0))
    rank = F.get(parts, 1).cast("double")
    return (lines.select(name.alias("id"),
                         F.when(rank >= 0, rank).alias("rank"),
                         links.alias("links"))
            .withColumn("out_degree", F.size("links")))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    return parse_adjacency(spark.read.text(path))
