"""Species presence jobs over the ``checklists`` and ``checklists_unlabelled`` tables.

The whole job: clean labelled lines into sparse examples, split them into
TRAIN and TEST, put TRAIN rows into bags, fit one linear SVR per bag, score
TEST rows with the mean of the models, report accuracy, then clean, score and
predict the unlabelled lines and list every input line with its prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ensemble as E
from tidemark.operators import features as M
from tidemark.operators.joins import align_predictions as align
from tidemark.plans.tables import table
from tidemark.session import cut_lineage, work_dir
from tidemark.sources.ensemble_io import load_ensemble, save_ensemble
from tidemark.sources.examples_io import format_examples

SPLIT_SEED = 2016
BAG_SEED = 7


def examples_of(lines: DataFrame) -> DataFrame:
    """Raw checklist lines (``row_id``, ``line``) to cleaned sparse examples."""
    return M.examples_from_lines(lines)


def split_checklist_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = (table(spark, data_dir, "checklists").select("row_id", "line")
             .unionByName(table(spark, data_dir, "checklists_unlabelled").select("row_id", "line")))
    return M.split_blocks(lines)


def checklist_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples_of(table(spark, data_dir, "checklists"))


def clean_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.train_test_split(checklist_features(spark, data_dir), seed=SPLIT_SEED)


def write_clean_outputs(cleaned: DataFrame, out: str) -> None:
    """Write TRAIN and TEST as separate outputs of ``0:label,idx:val,...`` lines."""
    formatted = format_examples(cleaned, keep=("split",))
    formatted.write.mode("overwrite").partitionBy("split").text(out)


def bag_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    train = clean_checklists(spark, data_dir).where(F.col("split") == "TRAIN")
    return M.bag_samples(train, seed=BAG_SEED).select("row_id", F.col("bag").cast("int"))


def _bagged(cleaned: DataFrame, bags: int = 10) -> DataFrame:
    train = cleaned.where(F.col("split") == "TRAIN")
    return M.bag_masks(train, bags=bags, seed=BAG_SEED).select("bags", "label", "features")


def train_and_store(cleaned: DataFrame, path: str, settings: E.SvrSettings | None = None) -> E.SvrSettings:
    """Train all bags in one distributed job sequence and store the ensemble at ``path``."""
    s = settings or E.SvrSettings()
    weights, s = E.train_ensemble(_bagged(cleaned, s.bags), s)
    save_ensemble(weights, path, s.as_dict())
    return s


def train_presence_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "presence_ensemble")
    train_and_store(clean_checklists(spark, data_dir), path)
    weights, _ = load_ensemble(spark, path)
    return weights


def presence_training_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each bag's stored model is from the best possible fit, with a proven bound."""
    cleaned, path = _trained(spark, data_dir)
    weights, stored = load_ensemble(spark, path)
    settings = E.SvrSettings(**{name: stored[name] for name in (
        "c", "epsilon", "dimension", "bags", "target_gap", "smoothing")})
    return E.training_gaps(_bagged(cleaned, settings.bags), weights, settings)


def score_test_rows(cleaned: DataFrame, ensemble_path: str) -> DataFrame:
    weights, settings = load_ensemble(cleaned.sparkSession, ensemble_path)
    test = cleaned.where(F.col("split") == "TEST")
    return E.score_ensemble(test, weights, int(settings["bags"])).select("row_id", "label", "score")


def _trained(spark: SparkSession, data_dir: str):
    cleaned = clean_checklists(spark, data_dir)
    path = work_dir(spark, "presence_ensemble")
    train_and_store(cleaned, path)
    return cleaned, path


def score_presence_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, path = _trained(spark, data_dir)
    return score_test_rows(cleaned, path)


def presence_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.accuracy(score_presence_ensemble(spark, data_dir))


def presence_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every possible decision threshold would mean on the TEST rows."""
    return E.threshold_table(cut_lineage(score_presence_ensemble(spark, data_dir)))


def species_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of checklists that report each species, month by month."""
    return M.species_by_month(table(spark, data_dir, "checklists"))


def predict_lines(lines: DataFrame, ensemble_path: str) -> DataFrame:
    """Clean unlabelled lines and predict: ``(row_id, event_id, prediction)``."""
    weights, settings = load_ensemble(lines.sparkSession, ensemble_path)
    scored = E.score_ensemble(examples_of(lines), weights, int(settings["bags"]))
    return E.predict_labels(scored).select("row_id", "event_id", F.col("prediction").cast("int"))


def align_lines(lines: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every non-header input line in row order with its prediction (null if dropped)."""
    inputs = M.split_blocks(lines).select("row_id", "event_id")
    return align(inputs, predictions.select("row_id", "prediction")).select(
        "row_id", "event_id", F.col("prediction").cast("int"))


def write_aligned(aligned: DataFrame, out: str) -> None:
    """``event_id,prediction`` CSV with a header, in files whose sequence is the input order."""
    (aligned.orderBy("row_id").select("event_id", "prediction")
     .write.mode("overwrite").option("header", "true").csv(out))


def predict_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    _, path = _trained(spark, data_dir)
    return predict_lines(table(spark, data_dir, "checklists_unlabelled"), path)


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, path = _trained(spark, data_dir)
    lines = table(spark, data_dir, "checklists_unlabelled")
    return align_lines(lines, predict_lines(lines, path))


def run_presence_job(labelled: DataFrame, unlabelled: DataFrame, out: str) -> DataFrame:
    """The whole presence job, writing every intermediate output under ``out``.

    Returns one summary row: TEST accuracy, model objectives and output counts.
    """
    cleaned = cut_lineage(M.train_test_split(examples_of(labelled), seed=SPLIT_SEED))
    write_clean_outputs(cleaned, f"{out}/clean")
    settings = train_and_store(cleaned, f"{out}/ensemble")
    scores = score_test_rows(cleaned, f"{out}/ensemble")
    acc = E.accuracy(scores).first()
    predictions = predict_lines(unlabelled, f"{out}/ensemble")
    aligned = align_lines(unlabelled, predictions)
    write_aligned(aligned, f"{out}/aligned")
    spark = labelled.sparkSession
    counts = spark.read.option("header", "true").csv(f"{out}/aligned").agg(
        F.count(F.lit(1)).alias("lines"), F.count("prediction").alias("predicted")).first()
    row = (int(acc["total"]), int(acc["correct"]), float(acc["percent"]),
           float(max(settings.objectives)), int(counts["lines"]), int(counts["predicted"]))
    return spark.createDataFrame(
        [row], "test_rows bigint, test_correct bigint, test_percent double, "
               "worst_bag_objective double, unlabelled_lines bigint, predicted_lines bigint")


def presence_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_presence_job(table(spark, data_dir, "checklists"),
                            table(spark, data_dir, "checklists_unlabelled"),
                            work_dir(spark, "presence_end_to_end"))


# Reference SQL (DuckDB, tables registered as views under their names).

SPECIES_BY_MONTH_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM checklists),
kept AS (SELECT f, CAST(f[6] AS INTEGER) AS month FROM f
         WHERE f[1] <> 'SAMPLING_EVENT_ID' AND f[5] <> '?' AND f[7] <> '?' AND trim(f[2]) <> ''
           AND regexp_full_match(f[6], '[0-9]+')),
fields AS (SELECT month, unnest(range(19, 953)) AS species, unnest(f[20:953]) AS value FROM kept),
names AS (SELECT species, min(name) AS name
          FROM (SELECT unnest(range(19, 953)) AS species, unnest(f[20:953]) AS name
                FROM f WHERE f[1] = 'SAMPLING_EVENT_ID') GROUP BY species)
SELECT species::INTEGER, month, any_value(name), count(*),
       count(*) FILTER (value NOT IN ('0', '?')) AS reported, reported / count(*)
FROM fields LEFT JOIN names USING (species) GROUP BY species, month
"""
