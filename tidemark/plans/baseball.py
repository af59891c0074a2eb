"""Salary-per-home-run jobs over ``salaries``, ``batting`` and ``players``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import joins
from tidemark.plans.tables import table
from tidemark.sources.tables import read_table

# Field positions of the headed CSV files the jobs also accept.
SALARY_FIELDS = {"year_id": (0, "int"), "team_id": (1, "string"),
                 "player_id": (3, "string"), "salary": (4, "double")}
BATTING_FIELDS = {"player_id": (0, "string"), "year_id": (1, "int"), "stint": (2, "int"),
                  "team_id": (3, "string"), "hr": (11, "int")}
PLAYER_FIELDS = {"player_id": (0, "string"), "name_first": (13, "string"),
                 "name_last": (14, "string"), "name_given": (15, "string")}


def read_csv_tables(spark: SparkSession, salaries: str, batting: str, players: str):
    """The three tables from headed CSV files, picked and cast by field position."""
    return (read_table(spark, salaries, SALARY_FIELDS), read_table(spark, batting, BATTING_FIELDS),
            read_table(spark, players, PLAYER_FIELDS))


def _inputs(spark: SparkSession, data_dir: str):
    return (table(spark, data_dir, "salaries"), table(spark, data_dir, "batting"),
            table(spark, data_dir, "players"))


def stint_costs(salaries: DataFrame, batting: DataFrame) -> DataFrame:
    """Salary per home run of every batting stint that has a matching salary row."""
    return joins.cost_per_unit(salaries, batting).select(
        "player_id", "year_id", "team_id", "stint", "salary", "hr", "ratio")


def salary_per_home_run(spark: SparkSession, data_dir: str) -> DataFrame:
    salaries, batting, _ = _inputs(spark, data_dir)
    return stint_costs(salaries, batting)


def cheapest_home_run_seasons(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    salaries, batting, players = _inputs(spark, data_dir)
    ratios = joins.cost_per_unit(salaries, batting)
    return joins.cheapest_with_details(ratios, players, k).select(
        "rank", "player_id", "year_id", "team_id", "stint", "ratio", "name_first", "name_last")


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career line of every player, also of those missing from one of the tables."""
    salaries, batting, players = _inputs(spark, data_dir)
    return joins.player_careers(players, batting, salaries)


def season_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    salaries, batting, players = _inputs(spark, data_dir)
    return joins.season_report(players, salaries, batting)


def lowest_cost_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.lowest_ratio(season_cost_report(spark, data_dir))


# Reference SQL (DuckDB).

SALARY_PER_HOME_RUN_SQL = """
SELECT s.player_id, s.year_id, s.team_id, b.stint, s.salary, b.hr, s.salary / b.hr AS ratio
FROM salaries s JOIN batting b
  ON s.player_id = b.player_id AND s.year_id = b.year_id AND s.team_id = b.team_id
WHERE s.salary <> 0 AND b.hr IS NOT NULL AND b.hr <> 0
"""

CHEAPEST_STINTS_WITH_NAMES_SQL = f"""
WITH r AS ({SALARY_PER_HOME_RUN_SQL}),
top AS (SELECT *, row_number() OVER (ORDER BY ratio, player_id, year_id, team_id, stint) AS rank
        FROM r QUALIFY rank <= 5)
SELECT rank::INTEGER AS rank, t.player_id, t.year_id, t.team_id, t.stint, t.ratio,
       p.name_first, p.name_last
FROM top t JOIN players p ON p.player_id = t.player_id
"""

SEASON_COST_SQL = """
WITH pay AS (SELECT player_id, year_id, sum(salary) AS salary,
                    min(CASE WHEN salary > 0 THEN team_id END) AS team
             FROM salaries GROUP BY 1, 2),
hits AS (SELECT player_id, year_id, sum(hr)::BIGINT AS hr FROM batting WHERE hr IS NOT NULL GROUP BY 1, 2)
SELECT p.player_id, p.year_id, m.name_given || ' ' || m.name_last AS name, p.salary, h.hr, p.team,
       p.salary / h.hr AS ratio
FROM pay p JOIN hits h ON p.player_id = h.player_id AND p.year_id = h.year_id
LEFT JOIN players m ON m.player_id = p.player_id
WHERE p.salary > 0 AND h.hr > 0
"""

LOWEST_COST_SEASON_SQL = f"""
SELECT * FROM ({SEASON_COST_SQL}) ORDER BY ratio, player_id, year_id LIMIT 1
"""


PLAYER_CAREERS_SQL = """
WITH b AS (SELECT player_id, min(year_id) AS first_year, max(year_id) AS last_year,
                  count(DISTINCT year_id) AS seasons, count(DISTINCT team_id) AS teams,
                  sum(g) AS games, sum(hr) AS home_runs,
                  sum(CASE WHEN ab IS NOT NULL THEN h END)::DOUBLE
                      / nullif(sum(CASE WHEN h IS NOT NULL THEN ab END), 0) AS average
           FROM batting WHERE player_id IS NOT NULL GROUP BY player_id),
y AS (SELECT player_id, year_id, sum(salary) AS year FROM salaries WHERE player_id IS NOT NULL GROUP BY ALL),
s AS (SELECT player_id, sum(year) AS paid, max(year) AS best_paid FROM y GROUP BY player_id),
p AS (SELECT player_id, max(name_given || ' ' || name_last) AS name FROM players
      WHERE player_id IS NOT NULL GROUP BY player_id),
ids AS (SELECT player_id FROM b UNION SELECT player_id FROM s UNION SELECT player_id FROM p)
SELECT player_id, name, first_year, last_year, coalesce(seasons, 0)::BIGINT, coalesce(teams, 0)::BIGINT,
       coalesce(games, 0)::BIGINT, coalesce(home_runs, 0)::BIGINT, average, coalesce(paid, 0)::DOUBLE, best_paid
FROM ids LEFT JOIN p USING (player_id) LEFT JOIN b USING (player_id) LEFT JOIN s USING (player_id)
"""
