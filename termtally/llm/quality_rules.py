"""Rule-based quality filter: a table of thresholds compiled into Spark expressions.

Words are runs without white space (blank, tab to carriage return); their case matters.
Everything runs as built-in expressions on the rows where they are read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with for in is was on as at by this it are from or an "
    "der die das und ist von den mit für im zu ein eine des dem nicht auf auch "
    "le la les de des et est un une du dans que qui pour sur en par au avec pas "
    "el los las del y se por con una para es lo su al no como más"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if the measure lies between the two bounds (None: no bound)."""

    measure: str
    least: float | None = None
    most: float | None = None


#: The table of thresholds.  Measures are named in ``ratios``.
RULES = (
    Rule("word_length", least=2.0, most=15.0),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.06),
    Rule("exclaimed_share", most=0.3),
    Rule("duplicate_line_share", most=0.3),
    Rule("repeated_word_share", most=0.3),
)


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in windows of 8 words that occur twice or more in the text.

    ``docs`` has ``words`` and ``n_words``.  Windows are compared by 64-bit hashes.  Texts
    with any equal pair have their hashes sorted with the window's position in the low
    bits, so equal windows become neighbours; the covered words are counted from there.
    """
    w = REPEAT_WINDOW
    hashed = docs.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))).withColumn(
        "windows",
        F.when(
            F.col("n_words") >= w,
            F.transform(
                F.sequence(F.lit(0), (F.col("n_words") - w).cast("int")),
                lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(w)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    marked = hashed.withColumn("repeats", F.size("windows") > F.size(F.array_distinct("windows"))).withColumn(
        "bits", F.length(F.bin("n_words"))
    )
    ordered = marked.withColumn(
        "ordered",
        F.when(
            F.col("repeats"),
            F.array_sort(F.transform("windows", _packed)),
        ),
    )
    same = lambda s, t: F.coalesce(_upper(s) == _upper(t), F.lit(False))
    places = ordered.withColumn(
        "places",
        F.array_sort(
            F.transform(
                F.filter(
                    "ordered",
                    lambda s, j: same(s, F.get("ordered", j - 1)) | same(s, F.get("ordered", j + 1)),
                ),
                lambda s: s.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bits")) - 1),
            )
        ),
    )
    return places.withColumn(
        "n_repeat_words",
        F.coalesce(
            F.aggregate(
                F.transform(
                    "places",
                    lambda p, j: F.least(F.lit(w).cast("bigint"), p - F.coalesce(F.get("places", j - 1), p - w)),
                ),
                F.lit(0).cast("bigint"),
                lambda total, n: total + n,
            ),
            F.lit(0).cast("bigint"),
        ),
    ).drop("hashes", "windows", "repeats", "bits", "ordered", "places")


def _packed(h: Column, i: Column) -> Column:
    return F.call_function("shiftleft", h, F.col("bits")).bitwiseOR(i.cast("bigint"))


def _upper(s: Column) -> Column:
    return F.call_function("shiftrightunsigned", s, F.col("bits"))


def measured(docs: DataFrame) -> DataFrame:
    """One row per document with the counts that rules are made of."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select("doc_id", text.alias("text")).withColumn("words", F.array_remove(F.split("text", WHITE_SPACE), ""))
    counted = words.withColumn("n_words", F.size("words").cast("bigint"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = repeated_words(counted).withColumn("lines", lines)
    counts = F.struct(
        "doc_id",
        "n_words",
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        F.size(F.filter("words", lambda w: w.endswith("!"))).cast("bigint").alias("n_exclaimed"),
    )
    # As rows of an array, the counts are worked out before any filter on them.
    return counted.select(F.inline(F.array(counts)))


def ratios() -> dict[str, Column]:
    """The measures that rules may name, from the columns of ``measured``."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "words": F.col("n_words"),
        "word_length": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "stop_word_share": F.col("n_stop_words") / n,
        "exclaimed_share": F.col("n_exclaimed") / n,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / n,
    }


def compiled(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression that is true if every rule holds."""
    known = ratios()
    passed = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            passed = passed & (known[rule.measure] >= rule.least)
        if rule.most is not None:
            passed = passed & (known[rule.measure] <= rule.most)
    return passed


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Measure every document and say whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short, or too many repeated words), kept, and the other counts.  A
    null text counts as empty and fails the base.  Each input row gives one row, repeated
    rows too; ids may be null or repeated, and other columns are not looked at.
    """
    n = F.col("n_words")
    base = (n < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * n)
    return measured(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & compiled(rules)).alias("kept"),
        "n_lines", "n_stop_words", "n_exclaimed",
    )
