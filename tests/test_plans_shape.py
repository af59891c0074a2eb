"""Plan-shape checks and cross-checks between equivalent paths on the real tables."""

import pytest

from tests.helpers import same_rows
from tidemark.operators import features as M
from tidemark.operators.graph import RankGraph
from tidemark.plans import presence


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_line_filter_equals_block_filter(spark, sf01, odd):
    for folder in (sf01, odd):
        for name in ("checklists", "checklists_unlabelled"):
            lines = spark.read.parquet(f"{folder}/{name}.parquet")
            fast = M.examples_from_lines(lines)
            slow = M.assemble_examples(M.split_blocks(lines))
            assert same_rows(fast.collect(), slow.collect()) is None


def test_survey_lines_are_cut_up_once(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/checklists.parquet")
    plan = plan_text(M.split_blocks(lines.where(M.line_is_complete())))
    assert plan.count("split(line#") == 1
    # The counts come from a stored table; only the names of the species are still read from the lines.
    assert plan_text(presence.species_by_month(spark, sf01)).count("checklists.parquet") == 1


def test_cleaned_split_counts(spark, sf01):
    cleaned = presence.clean_checklists(spark, sf01)
    n = cleaned.count()
    train = cleaned.where("split = 'TRAIN'").count()
    assert abs(train - 0.75 * n) <= 4 * (0.1875 * n) ** 0.5 + 1


@pytest.fixture()
def no_broadcast(spark):
    """Joins as between tables that are too large to copy, planned at once."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rank_steps_leave_the_links_where_they_lie(spark, no_broadcast):
    rows = [(f"v{k}", [f"v{k * 7 % 50}", f"v{k * 3 % 50}"][:k % 3], min(k % 3, 2)) for k in range(50)]
    graph = RankGraph(spark.createDataFrame(rows, "id string, links array<string>, out_degree int"))
    plan = plan_text(graph.step(graph.stored(graph.start())))
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 1, plan
    # What is moved are sums per task, not links or ranks.
    below = plan[plan.index(moved[0]):].splitlines()[1]
    assert "HashAggregate" in below and "partial_sum" in below
