from tidemark.operators import joins

SCHEMAS = {
    "salaries": "player_id string, year_id int, team_id string, salary double",
    "batting": "player_id string, year_id int, team_id string, stint int, hr int",
    "players": "player_id string, name_first string, name_last string, name_given string",
}


def tables(spark):
    salaries = spark.createDataFrame(  # invented players
        [("p1", 2000, "T", 1000.0), ("p2", 2000, "T", 500.0), ("p3", 2000, "T", 300.0),
         ("p4", 2000, "T", 0.0)], SCHEMAS["salaries"])
    batting = spark.createDataFrame(
        [("p1", 2000, "T", 1, 4), ("p1", 2000, "T", 2, 1), ("p2", 2000, "T", 1, 0),
         ("p3", 2000, "T", 1, 3), ("p4", 2000, "T", 1, 9), ("p1", 2000, "U", 1, None)],
        SCHEMAS["batting"])
    players = spark.createDataFrame(
        [("p1", "Ann", "Lee", "Ann Marie"), ("p2", "Bo", "Ray", None)], SCHEMAS["players"])
    return salaries, batting, players


def test_cost_per_unit_per_stint(spark):
    s, b, _ = tables(spark)
    got = sorted((r.player_id, r.stint, r.ratio) for r in joins.cost_per_unit(s, b).collect())
    assert got == [("p1", 1, 250.0), ("p1", 2, 1000.0), ("p3", 1, 100.0)]


def test_cheapest_limit_before_join(spark):
    s, b, p = tables(spark)
    got = [(r.rank, r.player_id, r.ratio) for r in
           joins.cheapest_with_details(joins.cost_per_unit(s, b), p, k=2).collect()]
    assert got == [(2, "p1", 250.0)]


def test_season_report_and_lowest(spark):
    s, b, p = tables(spark)
    report = {r.player_id: (r.salary, r.hr, r.team, r.ratio, r.name)
              for r in joins.season_report(p, s, b).collect()}
    assert report == {"p1": (1000.0, 5, "T", 200.0, "Ann Marie Lee"), "p3": (300.0, 3, "T", 100.0, None)}
    low = joins.lowest_ratio(joins.season_report(p, s, b)).collect()
    assert [r.player_id for r in low] == ["p3"]


def test_read_table_by_position(spark, scratch):
    from tidemark.sources.tables import read_table
    path = f"{scratch}/s.csv"
    with open(path, "w") as fh:
        fh.write("yearID,teamID,lgID,playerID,salary\n1985,ATL,NL,barkele01,870000\n"
                 "1985,ATL,NL,short\n1986,ATL,NL,x,notanumber\n")
    got = read_table(spark, path, {"year_id": (0, "int"), "player_id": (3, "string"),
                                   "salary": (4, "double")}).collect()
    assert [tuple(r) for r in got] == [(1985, "barkele01", 870000.0), (1986, "x", None)]
