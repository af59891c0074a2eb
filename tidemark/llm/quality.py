"""Quality rules: counts per document, and distance from the language's usual text.

Two histograms describe a document: its characters by class, and its words by
the language's most common words. Each is compared with the mean histogram of
the language over all documents by the Jensen-Shannon distance (0: equal, 1:
nothing in common). Text made of symbols, capitals or word lists lies far from
its language; ordinary prose, whatever its subject, lies near it.

Everything runs as built-in Spark expressions. The texts are read once; their
counts and histograms are written, give the references (a few rows, one per
language) and are then judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.steps import written

SPACE = r"[\x20\x09-\x0D]+"

# A text of so many words has characters enough for a histogram; shorter ones fail.
FEW_WORDS = 10
# The first digits of a text count as letters: a few telephone, card or account numbers say nothing about its prose.
USUAL_DIGITS = 40

# The most common words of each language that has a reference of its own.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "for", "that", "with"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "las", "por"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "est"],
}


def with_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    ``n_repeat_words`` counts the words that lie in a run of five words found
    more than once in the text. Null texts count as empty and give zeros.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({
        "_words": F.filter(F.split(text, SPACE, -1), lambda word: word != ""),
        "_lines": lines,
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_codes": F.transform("_words", lambda word: F.xxhash64(word)),
    })
    after = lambda i, k: F.get("_codes", i + k)
    out = out.withColumn("_runs", F.transform(
        F.slice("_codes", 1, F.greatest(F.size("_codes") - 4, F.lit(0))),
        lambda code, i: F.xxhash64(code, after(i, 1), after(i, 2), after(i, 3), after(i, 4))))
    # Only texts with a repeated run pay for the sort that finds its places.
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    out = out.withColumn("_places", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: (x["run"] == F.get("_sorted", i + 1)["run"]) |
                 ((i > 0) & (x["run"] == F.get("_sorted", F.greatest(i - 1, F.lit(0)))["run"]))),
        lambda x: x["at"])))
    covered = F.transform("_places", lambda at, i: F.least(
        F.lit(5), F.coalesce(F.get("_places", i + 1) - at, F.lit(5))))
    return out.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")).drop(
        "_lines", "_codes", "_runs", "_sorted", "_places")


def _language() -> Column:
    """The document's language if it has a word list, else an empty string."""
    return F.when(F.col("lang").isin(list(COMMON_WORDS)), F.col("lang")).otherwise("")


def with_histograms(counted: DataFrame) -> DataFrame:
    """Add the shares ``_chars`` (by class) and ``_common`` (by common word).

    Common words count as written in running text, in lower case and without
    marks. Texts in other languages are compared by characters only.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    listed = sorted({word for words in COMMON_WORDS.values() for word in words})
    out = counted.withColumns({
        "_language": _language(),
        "_upper": without(r"\p{Lu}+"), "_digits": F.greatest(without(r"[0-9]+") - USUAL_DIGITS, F.lit(0)),
        "_found": F.filter("_words", lambda word: word.isin(listed))})
    vocabulary = F.array(*[F.lit("")] * 10)
    for language, words in COMMON_WORDS.items():
        vocabulary = F.when(F.col("_language") == language,
                            F.array(*[F.lit(word) for word in words])).otherwise(vocabulary)
    space = F.length(text) - F.col("word_chars")
    rest = F.length(text) - space - F.col("_upper") - F.col("_digits") - F.col("n_symbols")
    classes = F.array("_upper", "_digits", "n_symbols", space, rest)
    out = out.withColumns({
        "_chars": F.transform(classes, lambda n: n / F.greatest(F.length(text), F.lit(1))),
        "_vocabulary": vocabulary})
    share = F.transform("_vocabulary", lambda word: (
        F.size("_found") - F.size(F.array_remove("_found", word))) / F.greatest("n_words", F.lit(1)))
    out = out.withColumn("_share", share)
    others = F.lit(1.0) - F.aggregate("_share", F.lit(0.0), lambda total, x: total + x)
    return out.withColumn("_common", F.concat("_share", F.array(others)))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with all counts and histograms; columns of those names are replaced."""
    names = [c for c in docs.columns if c not in ADDED + HISTOGRAMS]
    return with_histograms(with_counts(docs.select(names))).select(
        *names, *ADDED[:5], *HISTOGRAMS)


def language_references(measured: DataFrame, min_words: int) -> list[tuple[str, list[float], list[float | None]]]:
    """Mean histograms of each language over all documents long enough for them.

    Characters need ``FEW_WORDS`` words, common words ``min_words``; without such a
    document their means are null. At most one row per word list and one for all
    other languages.
    """
    means = lambda column, size, least: F.array(*[
        F.avg(F.when(F.col("n_words") >= least, F.get(column, F.lit(i)))) for i in range(size)])
    found = measured.where(F.col("n_words") >= FEW_WORDS).groupBy("_language").agg(
        means("_chars", 5, FEW_WORDS), means("_common", 11, min_words)).collect()
    return [tuple(row) for row in found]


def _distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of equal length."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(shares, reference, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)))


def judge(measured: DataFrame, min_words: int = 100, max_char_distance: float = 0.25,
          max_word_distance: float = 0.22) -> DataFrame:
    """Distances and verdict for documents that ``measure`` has described.

    ``base_failed``: fewer than ``FEW_WORDS`` words, or over 20 % of them in repeated
    runs. ``char_distance`` and ``word_distance``: distance from the language's
    references. ``kept``: false if ``base_failed`` or if a distance exceeds its
    limit; texts under ``min_words`` words are too short for a histogram of
    common words and are judged by their characters alone. Null and empty texts fail; a null language
    counts as unlisted. ``measured`` is read twice, so write it first.
    """
    references = language_references(measured, min_words)
    usual = {"_chars": F.col("_chars"), "_common": F.col("_common")}
    for language, chars, common in references:
        for name, values in (("_chars", chars), ("_common", common)):
            if values[0] is None:
                continue
            usual[name] = F.when(F.col("_language") == language,
                                 F.array(*[F.lit(float(v)) for v in values])).otherwise(usual[name])
    out = measured.withColumns({
        "char_distance": _distance(F.col("_chars"), usual["_chars"]),
        "word_distance": _distance(F.col("_common"), usual["_common"]),
        "base_failed": (F.col("n_words") < FEW_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))})
    near = (F.col("char_distance") <= max_char_distance) & (
        (F.col("n_words") < min_words) | (F.col("word_distance") <= max_word_distance))
    return out.withColumn("kept", ~F.col("base_failed") & near).drop(*HISTOGRAMS)


def keep_good(docs: DataFrame) -> DataFrame:
    """Those rows of ``docs`` that the rules keep, with the same columns."""
    marked = docs.select(F.struct(*docs.columns).alias("_row"), "text", "lang")
    return judge(written(measure(marked).drop("text", "lang"), "quality")).where("kept").select("_row.*")


HISTOGRAMS = ["_language", "_chars", "_common"]
ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_distance",
         "word_distance", "base_failed", "kept"]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge(written(measure(docs).drop("text", "lang"), "quality"))
