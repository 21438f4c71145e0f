"""Quality rules for web documents: a table of thresholds compiled into one Spark projection.

Each rule bounds one ratio of a document.  All ratios are built-in column
expressions, so the rules run inside the scan of the documents: no user
functions, no shuffle, and memory for one document at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is are was in it for on this at by from or "
    "der die das und ist in zu den von mit sich des auf für nicht ein eine im dem "
    "le la les de des et est un une en que qui dans pour pas sur par au du avec "
    "el la los las de y en que un una es por con para se del su al no"
).split()


class Rule(NamedTuple):
    """Keeps a document whose ``ratio`` lies between ``least`` and ``most``; null is no bound."""

    ratio: str
    least: float | None
    most: float | None


#: Bounds that prose in any of the four languages stays well inside of.
RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.5),
    Rule("capital_share", None, 0.5),
)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of eight words which the array holds twice or more.

    Windows are compared by a 64-bit hash.  Most texts repeat none, which a
    distinct count shows; in the others equal windows become neighbours by a
    sort, so the work is that of a sort for texts of any length.
    """
    n_windows = F.size(words) - (WINDOW - 1)

    def windows(hashes: Column) -> Column:
        every = F.transform(hashes, lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return F.slice(every, 1, n_windows)

    def twice(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["at"])

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda x, k: F.least(F.coalesce(F.get(starts, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    def repeated(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _bind(F.sort_array(_bind(F.sort_array(placed), twice)), covered)
        )

    hashes = _bind(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(n_windows < 2, F.lit(0)).otherwise(_bind(hashes, repeated))


def quality_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with a struct column ``quality`` of counts and ratios of the whole text.

    A null text counts as empty and has no words; its ratios are 0.  A column
    of the name ``quality`` is replaced, all others stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    either_case = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]

    def counts(parts: Column) -> Column:
        text, words, lines = parts["text"], parts["words"], parts["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _bind(words, repeated_window_words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(either_case))).cast("long").alias("n_stop_words"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        )

    parts = F.struct(text.alias("text"), words.alias("words"), lines.alias("lines"))
    counted = documents.withColumn("quality", _bind(parts, counts))
    q = F.col("quality")
    return counted.withColumn("quality", F.struct(
        "quality.*",
        share(q["word_chars"], q["n_words"]).alias("mean_word_chars"),
        share(q["n_symbols"], q["n_words"]).alias("symbols_per_word"),
        share(q["n_stop_words"], q["n_words"]).alias("stop_word_share"),
        share(q["n_dup_lines"], q["n_lines"]).alias("duplicate_line_share"),
        share(q["n_capitals"], q["word_chars"]).alias("capital_share"),
    ))


def base_failed(quality: Column) -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return (quality["n_words"] < 20) | (100 * quality["n_repeat_words"] > 30 * quality["n_words"])


def passes(quality: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a document's measures satisfy every rule of the table."""
    verdict = ~base_failed(quality)
    for rule in rules:
        if rule.least is not None:
            verdict &= quality[rule.ratio] >= rule.least
        if rule.most is not None:
            verdict &= quality[rule.ratio] <= rule.most
    return verdict


def keep_good_documents(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``documents`` whose text satisfies the rules, unchanged."""
    marked = quality_measures(documents.select(F.struct("*").alias("row"), "text"))
    return marked.where(passes(F.col("quality"), rules)).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    q = F.col("quality")
    return quality_measures(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[q[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(q).alias("base_failed"),
        passes(q).alias("kept"),
        *[q[rule.ratio].alias(rule.ratio) for rule in RULES],
    )
