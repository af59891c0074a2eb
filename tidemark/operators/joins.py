"""Multi-table joins: cost per unit, cheapest rows with details, season reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import top_k


def cost_per_unit(costs: DataFrame, units: DataFrame, keys: Sequence[str] = ("player_id", "year_id", "team_id"),
                  cost: str = "salary", unit: str = "hr", extra: Sequence[str] = ("stint",)) -> DataFrame:
    """Pair every cost row with every unit row sharing ``keys``; ``ratio = cost / unit``.

    Pairs where either measure is 0 (or the unit is null) are dropped; the
    filters run before the join so only useful rows are shuffled.
    """
    c = costs.where(F.col(cost) != 0).select(*keys, cost)
    u = units.where(F.col(unit).isNotNull() & (F.col(unit) != 0)).select(*keys, *extra, unit)
    return (c.join(u, list(keys), "inner")
            .select(*keys, *extra, cost, unit, (F.col(cost) / F.col(unit)).alias("ratio")))


def cheapest_with_details(ratios: DataFrame, dim: DataFrame, k: int = 5,
                          order: Sequence[str] = ("ratio", "player_id", "year_id", "team_id", "stint"),
                          key: str = "player_id", details: Sequence[str] = ("name_first", "name_last"),
                          rank: str = "rank") -> DataFrame:
    """Take the ``k`` lowest rows first, then inner-join the detail table.

    The limit comes before the join on purpose: rows whose key is missing
    from ``dim`` take a place and then drop out, so fewer than ``k`` rows can
    result. The ``k`` rows are broadcast (their size is bounded by ``k``).
    """
    top = top_k(ratios, list(order), k, position=rank)
    return (F.broadcast(top).join(dim.select(key, *details), key, "inner")
            .orderBy(rank))


def season_report(dim: DataFrame, costs: DataFrame, units: DataFrame,
                  keys: Sequence[str] = ("player_id", "year_id")) -> DataFrame:
    """One row per player and year with salary > 0 and home runs > 0.

    Each fact table is aggregated to (player, year) before the join (partial
    aggregation in the map tasks), then the two are inner-joined and the
    player table is left-joined for the name. ``team`` is the smallest team
    that paid the player that year.
    """
    pay = (costs.groupBy(*keys)
           .agg(F.sum("salary").alias("salary"),
                F.min(F.when(F.col("salary") > 0, F.col("team_id"))).alias("team")))
    hits = (units.where(F.col("hr").isNotNull()).groupBy(*keys)
            .agg(F.sum("hr").cast("bigint").alias("hr")))
    names = dim.select("player_id",
                       F.concat(F.col("name_given"), F.lit(" "), F.col("name_last")).alias("name"))
    both = (pay.where(F.col("salary") > 0).join(hits.where(F.col("hr") > 0), list(keys), "inner"))
    return (both.join(names, "player_id", "left")
            .select(*keys, "name", "salary", "hr", "team",
                    (F.col("salary") / F.col("hr")).alias("ratio")))


def lowest_ratio(report: DataFrame, order: Sequence[str] = ("ratio", "player_id", "year_id")) -> DataFrame:
    """The single row with the smallest ratio (ties by player, then year)."""
    return top_k(report, list(order), 1, position=None)


def top_with_names(ranks: DataFrame, names: DataFrame, k: int = 100, id_col: str = "id",
                   rank_col: str = "rank", name_col: str = "name") -> DataFrame:
    """Top ``k`` ids by rank turned back into names (ties by id).

    Ids number the names in ascending order, so ties follow the names, and only
    the ``k`` rows found are joined to the dictionary.
    """
    best = top_k(ranks.select(id_col, rank_col), [F.col(rank_col).desc(), F.col(id_col)], k, position="position")
    top = names.select(id_col, name_col).join(F.broadcast(best), id_col, "inner").orderBy("position")
    return top.select(F.col("position").cast("int"), F.col(name_col).alias("page"), rank_col)


def align_predictions(inputs: DataFrame, predictions: DataFrame, key: str = "row_id",
                      order_col: str = "row_id") -> DataFrame:
    """Every input row with its prediction (null where none), in input order."""
    return (inputs.join(predictions.select(key, "prediction"), key, "left")
            .orderBy(order_col))


def player_careers(players: DataFrame, batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """One row per player of any of the three tables, with career sums and bests.

    Each table is brought to one row per player before the join, so no row counts
    twice. Nulls add nothing; sums and counts without rows are 0, years and the best
    year's pay are null.
    """
    known = F.col("h").isNotNull() & F.col("ab").isNotNull()
    at_bats = F.sum(F.when(known, F.col("ab")))
    played = batting.groupBy("player_id").agg(
        F.min("year_id").alias("first_year"), F.max("year_id").alias("last_year"),
        F.count_distinct("year_id").alias("seasons"), F.count_distinct("team_id").alias("teams"),
        F.sum("g").alias("games"), F.sum("hr").alias("home_runs"),
        F.when(at_bats != 0, F.sum(F.when(known, F.col("h"))) / at_bats).alias("average"))
    paid = (salaries.groupBy("player_id", "year_id").agg(F.sum("salary").alias("year"))
            .groupBy("player_id").agg(F.sum("year").alias("paid"), F.max("year").alias("best_paid")))
    names = players.groupBy("player_id").agg(F.max(F.concat("name_given", F.lit(" "), "name_last")).alias("name"))
    zero = lambda column, kind: F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)
    return names.join(played, "player_id", "full").join(paid, "player_id", "full").where(
        "player_id is not null").select(
        "player_id", "name", "first_year", "last_year", *[zero(c, "bigint") for c in (
            "seasons", "teams", "games", "home_runs")], "average", zero("paid", "double"), "best_paid")
