"""Judging URLs: fixed host rules first, mined association rules for the rest.

URLs that hold a listed spam word are the labels from which FP-growth finds parts
of URLs that go together with spam. Its rules are pruned by support and confidence
and matched through an index from URL part to rule: a rule fires if all its parts
are found. Listed words that are too rare for a rule of their own still count.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.steps import written

# Host, path prefix and verdict. A rule holds for its host and all hosts below it.
HOST_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
LABEL = "verdict=block"

# Words of gambling, drug, adult, advertising and spam sites. The first ones count
# anywhere in a URL, the others, which ordinary words contain, only on their own.
SPAM_STEMS = ["casino", "gambling", "jackpot", "porn", "viagra"]
SPAM_WORDS = ["ads", "adult", "bets", "betting", "cialis", "escorts", "pills", "poker", "spam", "xxx"]


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without a ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.translate(host, upper, upper.lower()), "path": path})


def fixed_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def is_spam() -> Column:
    """Whether a listed spam word stands anywhere in the URL."""
    return F.coalesce(F.col("url"), F.lit("")).rlike(
        f"(?i){'|'.join(SPAM_STEMS)}|(?<![a-z0-9])(?:{'|'.join(SPAM_WORDS)})(?![a-z0-9])")


def url_items() -> Column:
    """All parts of a URL: host labels, path steps and query keys, split at ``-``, ``_`` and ``.``.

    Letters count in lower case, and numbers as one part, whatever their value.
    """
    query = F.regexp_extract(F.coalesce("url", F.lit("")), r"\?([^#]*)", 1)
    named = lambda kind, text, ends: F.transform(
        F.filter(F.split(F.lower(text), ends), lambda x: x != ""),
        lambda x: F.concat(F.lit(kind), F.regexp_replace(x, "^[0-9]+$", "#")))
    return F.array_distinct(F.concat(
        named("host:", F.col("host"), r"[-_.]"), named("path:", F.col("path"), r"[-_./]"),
        named("query:", F.regexp_replace(query, "=[^&]*", ""), r"[-_.&]")))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.9) -> DataFrame:
    """Rules ``parts`` -> spam from ``items`` and ``spam`` (true or false) columns.

    FP-growth gets every part that is found often enough in spam; of parts that always
    come together one stands for all. ``min_support`` is the share of all URLs that are
    spam and hold the parts, two URLs at least. A rule that holds all parts of another one says nothing
    new and is left out.
    """
    n_urls = labelled.count()
    min_support = max(min_support, 1.5 / max(n_urls, 2))
    least = min_support * n_urls
    parts = [row["part"] for row in labelled.select(
        "spam", F.pmod(F.xxhash64("items"), F.lit(1 << 31)).alias("basket"), F.explode("items").alias("part")).groupBy(
        "part").agg(F.count("*").alias("n"), F.count_if("spam").alias("bad"), F.sum("basket").alias("baskets")).where(
        F.col("bad") >= least).groupBy("n", "bad", "baskets").agg(F.min("part").alias("part")).collect()]
    known = F.array(*[F.lit(part) for part in sorted(parts)]).cast("array<string>")
    baskets = labelled.select(F.concat(F.array_intersect("items", known), F.when(
        F.col("spam"), F.array(F.lit(LABEL))).otherwise(F.array().cast("array<string>"))).alias("items"))
    found = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    rules = written(found.where(F.col("consequent")[0] == LABEL).select(
        F.array_sort("antecedent").alias("parts"), "confidence", "support"), "url-rules")
    by_part = lambda name: rules.select(F.col("parts").alias(name), F.explode("parts").alias("part"))
    longer = by_part("parts").join(by_part("inner"), "part").groupBy("parts", "inner").agg(F.count("*").alias("n")).where(
        (F.col("n") == F.size("inner")) & (F.col("n") < F.size("parts"))).select("parts").distinct()
    return rules.join(longer, "parts", "left_anti")


def judge(urls: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined`` (parts of the mined rule that fires).

    URLs under a fixed rule take its verdict. Any other URL is blocked if it holds a
    listed spam word or if a mined rule fires, and else allowed; ``mined`` names the
    most confident rule (then the better supported, longer, alphabetically last one).
    Null URLs have empty parts and are allowed. Columns of these names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "mined"]
    split = with_parts(urls.drop(*added))
    rule, verdict = fixed_rule(HOST_RULES if rules is None else rules)
    known = split.withColumns({"rule": rule, "fixed": verdict, "items": url_items(), "spam": is_spam()})
    mined = written(mine_rules(known.select("items", "spam")), "url-rules")

    words = [row[0] for row in mined.select(F.explode("parts")).distinct().collect()]
    useful = F.array_sort(F.array_intersect("items", F.array(*[F.lit(w) for w in sorted(words)]).cast("array<string>")))
    keyed = known.withColumn("_parts", useful)
    index = mined.select(F.explode("parts").alias("part"), F.struct(
        "confidence", "support", F.size("parts").alias("size"), "parts").alias("hit"))
    fired = (keyed.where("rule is null").select("_parts").distinct()
             .select("_parts", F.explode("_parts").alias("part")).join(index, "part")
             .groupBy("_parts", "hit").agg(F.count("*").alias("n")).where("n = hit.size")
             .groupBy("_parts").agg(F.max("hit").alias("hit")))
    judged = keyed.join(fired, "_parts", "left")
    own = F.col("rule").isNull()
    return judged.withColumns({
        "verdict": F.coalesce("fixed", F.when(F.col("spam") | F.col("hit").isNotNull(), "block").otherwise("allow")),
        "mined": F.when(own, F.array_join("hit.parts", " "))}).drop("_parts", "hit", "fixed", "items", "spam")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "mined")
