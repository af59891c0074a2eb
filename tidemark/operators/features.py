"""Survey checklist cleaning and sparse feature assembly.

A raw line holds three comma-separated blocks - checklist, core covariates and
extended covariates - each starting with the same event id. All steps are
column expressions over the split line (array functions and higher-order
functions), so cleaning runs in the map tasks with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.draws import keyed_uniform
from tidemark.session import cut_lineage

HEADER_FIRST_FIELD = "SAMPLING_EVENT_ID"
TARGET_SPECIES = 26              # checklist field holding the label species
SPECIES_FIRST, SPECIES_LAST = 19, 952
MONTH_FIELD = 5
# Feature index -> (block, field) for the climate/terrain and water covariates.
CORE_COVARIATES = {953: 6, 954: 7, 955: 10, 956: 13, 957: 14}
EXTENDED_COVARIATES = {958: 74, 959: 75, 960: 76, 961: 77, 962: 78, 963: 79}
# Effort fields -> (feature index, value used for '?').
EFFORT_DEFAULTS = {12: (7, 0.5), 13: (8, 0.0), 16: (9, 1.0)}
PROTOCOL_FIELD, PROTOCOL_FEATURE, PROTOCOL_MAX = 11, 6, 7
DIMENSION = 963


def _is_header(line: str) -> Column:
    return F.substring_index(line, ",", 1) == HEADER_FIRST_FIELD


def split_blocks(lines: DataFrame, line: str = "line", keep=("row_id",)) -> DataFrame:
    """Cut each non-header line into ``checklist``, ``core`` and ``extended`` arrays.

    Blocks start where a field equals the event id (field 0) as a whole field.
    """
    fields = F.split(F.col(line), ",", -1)
    with_fields = lines.where(~_is_header(line)).select(*keep, fields.alias("_f"))
    f, event, n = F.col("_f"), F.get(F.col("_f"), 0), F.size("_f")
    # 1-based starts of the second and third blocks (array_position is 0 when absent).
    after2 = F.array_position(F.slice(f, 2, F.greatest(n - 1, F.lit(1))), event)
    s2 = F.when(after2 > 0, after2 + 1)
    after3 = F.array_position(F.slice(f, F.coalesce(s2, n) + 1, F.greatest(n - F.coalesce(s2, n), F.lit(1))),
                              event)
    s3 = F.when(s2.isNotNull() & (after3 > 0), after3 + s2)
    with_fields = with_fields.withColumn("_s2", s2).withColumn("_s3", s3)
    s2, s3 = F.col("_s2"), F.col("_s3")
    checklist = F.slice(f, 1, F.coalesce(s2 - 1, n))
    core = F.when(s2.isNotNull(), F.slice(f, s2, F.coalesce(s3, n + 1) - s2))
    extended = F.when(s3.isNotNull(), F.slice(f, s3, n - s3 + 1))
    return with_fields.select(*keep, F.get("_f", 0).alias("event_id"),
                              checklist.alias("checklist"), core.alias("core"),
                              extended.alias("extended"))


def _field(block: str, pos: int) -> Column:
    return F.get(F.col(block), pos)


def _number(c: Column) -> Column:
    return c.try_cast("double")


def is_complete(checklist: str = "checklist") -> Column:
    """Year, month and day are known and the location id is not blank."""
    date_known = F.lit(True)
    for pos in (4, 5, 6):
        date_known = date_known & F.coalesce(_field(checklist, pos) != F.lit("?"), F.lit(False))
    loc = _field(checklist, 1)
    return date_known & loc.isNotNull() & (F.trim(loc) != F.lit(""))


def line_is_complete(line: str = "line") -> Column:
    """:func:`is_complete` evaluated on the raw line.

    Only the first seven fields are cut up, so this is cheap enough to run
    as a pushed-down filter before the line is cut into blocks.
    """
    def part(pos: int) -> Column:
        return F.split_part(F.substring_index(line, ",", 7), F.lit(","), F.lit(pos + 1))
    known = (part(4) != F.lit("?")) & (part(5) != F.lit("?")) & (part(6) != F.lit("?"))
    return known & (F.trim(part(1)) != F.lit(""))


def presence_label(checklist: str = "checklist", target: int = TARGET_SPECIES) -> Column:
    """1.0 unless the target species field is '?' or '0' ('X' counts as present)."""
    v = _field(checklist, target)
    return F.when(v.isin("?", "0"), F.lit(0.0)).otherwise(F.lit(1.0))


def protocol_code(checklist: str = "checklist") -> Column:
    """Third character of the count type as a digit, plus 1, at most 7; 7 if unknown."""
    digit = F.substring(_field(checklist, PROTOCOL_FIELD), 3, 1)
    code = F.when(digit.rlike("^[0-9]$"), F.least(digit.cast("int") + 1, F.lit(PROTOCOL_MAX)))
    return F.coalesce(code, F.lit(PROTOCOL_MAX)).cast("double")


def _entry(index: int, value: Column) -> Column:
    return F.struct(F.lit(index).alias("key"), value.alias("value"))


def feature_map(checklist: str = "checklist", core: str = "core",
                extended: str = "extended") -> Column:
    """The sparse feature vector ``map<int, double>`` (indexes 2..963).

    Checklist features (2..952) are kept only when above 0; covariates
    (953..963) are kept whenever readable, even if 0 or negative.
    """
    c = checklist
    time = _field(c, 7)
    head = [
        _entry(2, _number(_field(c, 4))),
        _entry(3, _number(_field(c, 5))),
        _entry(4, _number(_field(c, 6))),
        _entry(5, F.when(time != F.lit("?"), _number(time))),
        _entry(PROTOCOL_FEATURE, protocol_code(c)),
    ]
    for pos, (index, default) in EFFORT_DEFAULTS.items():
        v = _field(c, pos)
        head.append(_entry(index, F.when(v == F.lit("?"), F.lit(default)).otherwise(_number(v))))
    kept_head = F.filter(F.array(*head), lambda e: e["value"] > 0)
    # Species fields SPECIES_FIRST..SPECIES_LAST; the lambda uses only its own
    # arguments, so the array is computed once per row.
    count = SPECIES_LAST - SPECIES_FIRST + 1
    species = F.filter(
        F.transform(F.slice(F.col(c), SPECIES_FIRST + 1, count),
                    lambda v, i: F.struct((i + SPECIES_FIRST).alias("key"),
                                          F.when(~v.isin("?", "0") & (i + SPECIES_FIRST != TARGET_SPECIES),
                                                 F.lit(1.0)).alias("value"))),
        lambda e: e["value"].isNotNull())

    def covariate(block: str, pos: int) -> Column:
        raw = _field(block, pos)
        bad = raw.isNull() | (F.trim(raw) == F.lit("")) | raw.contains("?") | raw.contains("X")
        return F.when(~bad, _number(raw))

    covs = ([_entry(i, covariate(core, p)) for i, p in CORE_COVARIATES.items()]
            + [_entry(i, covariate(extended, p)) for i, p in EXTENDED_COVARIATES.items()])
    kept_covs = F.filter(F.array(*covs), lambda e: e["value"].isNotNull())
    return F.map_from_entries(F.concat(kept_head, species, kept_covs))


def assemble_examples(blocks: DataFrame) -> DataFrame:
    """Complete lines to ``(row_id, event_id, label, features)``."""
    return (blocks.where(is_complete())
            .select("row_id", "event_id", presence_label().alias("label"),
                    feature_map().alias("features")))


def examples_from_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Raw lines to ``(row_id, event_id, label, features)``, dropping incomplete lines first."""
    blocks = split_blocks(lines.where(line_is_complete(line)), line)
    return blocks.select("row_id", "event_id", presence_label().alias("label"),
                         feature_map().alias("features"))


def train_test_split(df: DataFrame, train: float = 0.75, seed: int = 17, key: str = "row_id") -> DataFrame:
    """Add ``split``: TRAIN with probability ``train``, else TEST, keyed on the row."""
    u = keyed_uniform(seed, "split", key)
    return df.withColumn("split", F.when(u < F.lit(train), F.lit("TRAIN")).otherwise(F.lit("TEST")))


def bag_samples(df: DataFrame, bags: int = 10, rate: float = 0.63, seed: int = 17,
                key: str = "row_id") -> DataFrame:
    """Each row joins each bag independently with probability ``rate``: ``+bag``."""
    exploded = df.withColumn("bag", F.explode(F.sequence(F.lit(0), F.lit(bags - 1))))
    return exploded.where(keyed_uniform(seed, "bag", key, "bag") < F.lit(rate))


def bag_masks(df: DataFrame, bags: int = 10, rate: float = 0.63, seed: int = 17, key: str = "row_id") -> DataFrame:
    """The same draws as :func:`bag_samples` with each row once: ``+bags``, where bit b stands for bag b.

    Rows that no bag draws are left out. Up to 63 bags fit.
    """
    if bags > 63:
        raise ValueError(f"{bags} bags don't fit in a mask of 63 bits")
    drawn = [F.when(keyed_uniform(seed, "bag", key, F.lit(bag)) < F.lit(rate), F.lit(1 << bag)).otherwise(F.lit(0)).cast("long")
             for bag in range(bags)]
    return df.withColumn("bags", reduce(Column.bitwiseOR, drawn)).where("bags != 0")


def species_by_month(lines: DataFrame, line: str = "line") -> DataFrame:
    """How often each species is reported, by month: one row per species field and month with complete lines.

    Columns: ``species`` (field number), ``month``, ``name`` (from the header
    lines, the smallest if they differ), ``checklists``, ``reported`` (neither
    '0' nor '?') and ``frequency``. The counts are stored first, so lines are cut
    up once; their month field counts the checklists.
    """
    everywhere = F.sequence(F.lit(SPECIES_FIRST), F.lit(SPECIES_LAST))
    month = F.when(_field("checklist", MONTH_FIELD).rlike("^[0-9]+$"), _field("checklist", MONTH_FIELD).try_cast("int"))
    dated = split_blocks(lines.where(line_is_complete(line)), line).select(month.alias("month"), "checklist")
    # Lines without a month have no fields here: a filter on the month would cut each line up once more.
    known = F.when(F.col("month").isNotNull(), F.col("checklist"))
    counts = cut_lineage(dated.select("month", F.posexplode(known).alias("species", "value")).where(
        (F.col("species") == MONTH_FIELD)
        | F.col("species").between(SPECIES_FIRST, SPECIES_LAST) & ~F.col("value").isin("0", "?")).groupBy(
        "month", "species").agg(F.count("*").alias("reported")), "species_counts")
    months = counts.where(F.col("species") == MONTH_FIELD).select(
        "month", F.col("reported").alias("checklists"), F.explode(everywhere).alias("species"))

    fields = F.split(F.col(line), ",", -1)
    names = lines.where(_is_header(line)).select(
        F.posexplode(F.slice(fields, SPECIES_FIRST + 1, SPECIES_LAST - SPECIES_FIRST + 1)).alias("at", "name")).groupBy(
        (F.col("at") + SPECIES_FIRST).alias("species")).agg(F.min("name").alias("name"))
    filled = F.coalesce("reported", F.lit(0))
    return months.join(counts, ["month", "species"], "left").join(names, "species", "left").select(
        "species", "month", "name", "checklists", filled.alias("reported"),
        (filled / F.col("checklists")).alias("frequency"))
