import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ensemble as E
from tidemark.operators import features as M
from tidemark.sources.examples_io import format_examples, parse_examples


def survey_line(event="S1", year="2010", target="X", loc="L1"):
    """An invented wide survey line: checklist (953 fields), core (20) and extended (86)."""
    c = ["0"] * 953
    c[0], c[1], c[4], c[5], c[6], c[7] = event, loc, year, "5", "130", "7.5"
    c[11], c[12], c[13], c[16] = "P22", "?", "?", "?"
    c[26], c[19], c[20] = target, "3", "?"
    core = ["?"] * 20
    core[0], core[6] = event, "-2"
    ext = ["?"] * 86
    ext[0] = event
    return ",".join(c + core + ext)


def test_split_blocks_whole_field_match(spark):
    header = "SAMPLING_EVENT_ID,LOC_ID"
    line = "S1,L,S10,x,S1,a,b,S1,c"
    df = spark.createDataFrame([(1, header), (2, line)], "row_id long, line string")
    got = M.split_blocks(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.event_id, list(r.checklist), list(r.core), list(r.extended)) == \
        ("S1", ["S1", "L", "S10", "x"], ["S1", "a", "b"], ["S1", "c"])


def test_feature_example(spark):
    df = spark.createDataFrame([(1, survey_line()), (2, survey_line(year="?")),
                                (3, survey_line(loc=" ")), (4, survey_line(target="0"))],
                               "row_id long, line string")
    got = {r.row_id: (r.label, dict(r.features)) for r in M.assemble_examples(M.split_blocks(df)).collect()}
    assert set(got) == {1, 4}
    label, feats = got[1]
    assert label == 1.0
    assert feats == {2: 2010.0, 3: 5.0, 4: 130.0, 5: 7.5, 6: 3.0, 7: 0.5, 9: 1.0, 19: 1.0, 953: -2.0}
    assert got[4][0] == 0.0


def test_protocol_codes(spark):
    df = spark.createDataFrame([(["", "", "", "", "", "", "", "", "", "", "", v],) for v in
                                ["P22", "P29", "?", "P2X", "PX", None]], "checklist array<string>")
    got = [r[0] for r in df.select(M.protocol_code()).collect()]
    assert got == [3.0, 7.0, 7.0, 7.0, 7.0, 7.0]


def test_split_and_bags_repeatable(spark):
    rows = spark.range(0, 4000).withColumnRenamed("id", "row_id")
    a = M.train_test_split(rows.repartition(3), seed=1)
    b = M.train_test_split(rows.repartition(7), seed=1)
    assert sorted(a.collect()) == sorted(b.collect())
    n_train = a.where("split = 'TRAIN'").count()
    assert abs(n_train - 3000) <= 4 * (0.1875 * 4000) ** 0.5 + 1
    bags = M.bag_samples(rows, bags=10, rate=0.63, seed=1)
    sizes = [r["count"] for r in bags.groupBy("bag").count().collect()]
    assert len(sizes) == 10
    assert all(abs(s - 2520) <= 4 * (0.63 * 0.37 * 4000) ** 0.5 + 1 for s in sizes)
    assert bags.groupBy("row_id", "bag").count().where("count > 1").count() == 0


def test_example_text_round_trip(spark):
    df = spark.createDataFrame([(1.0, {2: 2010.0, 953: -2.0, 19: 1.0}), (0.0, {})],
                               "label double, features map<int,double>")
    lines = [r.value for r in format_examples(df).collect()]
    assert lines == ["0:1.0,2:2010.0,19:1.0,953:-2.0", "0:0.0"]
    back = parse_examples(spark.createDataFrame([(x,) for x in lines + ["0:X,5:1.0"]], "value string"))
    assert [(r.label, dict(r.features)) for r in back.collect()] == \
        [(1.0, {2: 2010.0, 19: 1.0, 953: -2.0}), (0.0, {}), (1.0, {5: 1.0})]


def test_scoring_thresholds(spark):
    scores = spark.createDataFrame([(1.0, 0.48), (1.0, 0.5), (0.0, 0.47), (0.0, 0.9)],
                                   "label double, score double")
    assert [r.prediction for r in E.predict_labels(scores).collect()] == [0, 0, 0, 1]
    acc = E.accuracy(scores).first()
    assert (acc.total, acc.correct, acc.percent) == (4, 3, 75.0)


def test_score_is_mean_of_models(spark):
    weights = spark.createDataFrame([(0, 1, 2.0), (1, 1, 4.0), (1, 2, 1.0)], "bag int, feature int, weight double")
    ex = spark.createDataFrame([(1, {1: 1.0, 2: 3.0, 9: 5.0})], "row_id long, features map<int,double>")
    assert E.score_ensemble(ex, weights, 2).first().score == pytest.approx((2 + 4 + 3) / 2)


def test_training_reaches_tube_on_separable_data(spark):
    rows = []
    for i in range(120):
        f = {1: 1.0, 2 + (i % 3): 1.0}
        label = 1.0 if i % 3 == 0 else 0.0
        for bag in range(2):
            rows.append((bag, label, f))
    bagged = spark.createDataFrame(rows, "bag int, label double, features map<int,double>")
    settings = E.SvrSettings(dimension=5, bags=2)
    weights, settings = E.train_ensemble(bagged, settings)
    w = {(r.bag, r.feature): r.weight for r in weights.collect()}
    for bag in range(2):
        pred_pos = w.get((bag, 1), 0) + w.get((bag, 2), 0)
        pred_neg = w.get((bag, 1), 0) + w.get((bag, 3), 0)
        assert pred_pos > 0.5 > pred_neg
    for gap in E.training_gaps(bagged, weights, settings).collect():
        off = [abs(label - sum(w.get((bag, k), 0) * v for k, v in f.items()))
               for bag, label, f in rows if bag == gap.bag]
        objective = (sum(v * v for (bag, _), v in w.items() if bag == gap.bag) / 2
                     + sum(max(0, r - 0.1) for r in off))
        assert gap.examples == 120
        assert gap.objective == pytest.approx(objective)
        assert gap.objective == pytest.approx(settings.objectives[gap.bag])
        assert 0 < gap.lower_bound <= gap.objective
        assert gap.gap <= 0.01


def test_training_an_empty_bag_and_unequal_scales(spark):
    draw = random.Random(3)
    rows = [(1, float(draw.random() < 0.4), {1: 2000.0 + i % 9, 2: draw.random(), 3 + i % 20: 1e-3})
            for i in range(300)]
    bagged = spark.createDataFrame(rows, "bag int, label double, features map<int,double>")
    weights, settings = E.train_ensemble(bagged, E.SvrSettings(dimension=30, bags=2))
    empty, full = E.training_gaps(bagged, weights, settings).orderBy("bag").collect()
    assert settings.zero_models == [0]
    assert tuple(empty) == (0, 0, 0.0, 0.0, 0.0)
    assert full.examples == 300 and full.gap <= 0.01
    zero = E.training_gaps(bagged, weights.limit(0), settings).orderBy("bag").collect()[1]
    assert zero.objective > full.objective >= zero.lower_bound
    assert zero.gap > 0.01


def test_thresholds_match_counting(spark):
    rows = [(float(i % 3 == 0), (i * 7 % 11) / 10) for i in range(40)]
    got = E.threshold_table(spark.createDataFrame(rows, "label double, score double")).collect()
    assert {r.threshold for r in got} == {score for _, score in rows}
    for r in got:
        called = [label for label, score in rows if score >= r.threshold]
        missed = [label for label, score in rows if score < r.threshold]
        assert (r.hits, r.false_alarms, r.misses, r.correct_absences) == (
            called.count(1), called.count(0), missed.count(1), missed.count(0))
        assert r.percent == pytest.approx(100 * (r.hits + r.correct_absences) / 40)
    absent = E.threshold_table(spark.createDataFrame([(0.0, 0.5)], "label double, score double")).first()
    assert (absent.precision, absent.recall, absent.percent) == (0.0, None, 0.0)


def test_masks_hold_the_same_bags_with_each_row_once(spark):
    rows = spark.range(0, 3000).withColumnRenamed("id", "row_id")
    bags = M.bag_samples(rows, bags=12, rate=0.3, seed=5).groupBy("row_id").agg(F.sort_array(F.collect_list("bag")).alias("b"))
    want = {r.row_id: list(r.b) for r in bags.collect()}
    masks = M.bag_masks(rows, bags=12, rate=0.3, seed=5).collect()
    assert len(masks) == len(want)
    assert {r.row_id: [b for b in range(12) if r.bags >> b & 1] for r in masks} == want
    with pytest.raises(ValueError):
        M.bag_masks(rows, bags=64)


def test_training_stores_each_example_once_for_all_bags(spark):
    draw = random.Random(6)
    rows = [(i, float(draw.random() < 0.5), {1: 1.0, 2: draw.random(), 3 + i % 5: 1.0}) for i in range(400)]
    examples = spark.createDataFrame(rows, "row_id long, label double, features map<int,double>")
    shared, single = M.bag_masks(examples, bags=4), M.bag_samples(examples, bags=4)
    assert E.prepare_training_rows(shared, 8).count() == shared.count() < single.count() / 2
    weights, settings = E.train_ensemble(shared, E.SvrSettings(dimension=8, bags=4))
    assert max(settings.gaps) <= 0.01
    for bagged in (shared, single):
        gaps = E.training_gaps(bagged, weights, settings).orderBy("bag").collect()
        assert [r.objective for r in gaps] == pytest.approx(settings.objectives) and max(r.gap for r in gaps) <= 0.01


def test_training_sends_only_vectors_to_the_driver(spark, monkeypatch):
    draw = random.Random(4)
    rows = [(bag, float(draw.random() < 0.5), {1: 1.0, 2 + i % 150: 1.0}) for i in range(300) for bag in range(2)]
    bagged = spark.createDataFrame(rows, "bag int, label double, features map<int,double>")
    received, collect = [], type(bagged).toArrow

    def noted(df):
        received.append(collect(df))
        return received[-1]

    monkeypatch.setattr(type(bagged), "toArrow", noted)
    _, settings = E.train_ensemble(bagged, E.SvrSettings(dimension=200, bags=2))
    assert max(settings.gaps) <= 0.01
    assert received and max(table.nbytes for table in received) < 2 * 8 * 2 * 200


def test_species_by_month_of_odd_lines(spark):
    """Made-up lines: months that are no number, an event id that comes back early, two headers, no text."""
    def changed(at, value):
        fields = survey_line().split(",")
        return ",".join(fields[:at] + [value] + fields[at + 1:])

    headers = [",".join(["SAMPLING_EVENT_ID"] + [f"{bird}{k}" for k in range(1, 953)]) for bird in ("wren", "auk")]
    months = [changed(5, month) for month in ("05", "7", "x", "", "-1", "99999999999", "?")]
    lines = [survey_line(), survey_line(), *months, changed(3, "S1"), changed(1, " "), *headers, None, "", "S2,L"]
    found = M.species_by_month(spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "row_id long, line string"))
    got = {(r.species, r.month): (r.name, r.checklists, r.reported, r.frequency) for r in found.collect()}
    assert got == {(k, month): (f"auk{k}", n, n * (k in (19, 26)), float(k in (19, 26)))
                   for k in range(19, 953) for month, n in ((5, 3), (7, 1))}
