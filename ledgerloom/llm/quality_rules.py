"""Quality rules by distribution divergence.

Clean prose of a language uses letters, capitals, digits and punctuation in
steady shares, and its most common words make up a steady part of the text.
Each document's histogram of character classes and of common words is compared
with its language's reference by Jensen-Shannon distance.  A text that is far
away (all capitals, tables of separators, symbol noise, word lists) is rejected.

The references are the median shares over all documents of a language, so they
follow the corpus.  Every expression is built in; nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import packed, text_or_empty, unpacked, words_of, written
from ledgerloom.sources.tables import read_table

#: The most common words of each language, most common first.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
}

#: Signs within and at the end of sentences, and signs that stand for symbol noise.
SENTENCE_SIGNS = r".,;:'\""
SYMBOLS = "#*$%&|<>"

#: Texts with fewer words, or with a larger share of repeated words in percent, fail the base rules.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Histograms of texts with fewer letters and signs than this are too coarse to judge.
MIN_HISTOGRAM_CHARS = 200

#: Texts from this length on shape the references.
MIN_REFERENCE_CHARS = 1000

#: Largest Jensen-Shannon distances (0 to 1) of clean text: a constant, and what is
#: added to it divided by the root of the number of words, as short texts vary more.
MAX_CLASS_DISTANCE = (0.15, 0.4)
MAX_WORD_DISTANCE = (0.24, 0.6)

_VERDICT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance",
            "base_failed", "kept"]


def language_key(lang: Column) -> Column:
    """Two letters of a language code, or ``und``: at most 677 different values."""
    code = F.lower(F.substring(lang, 1, 2))
    return F.when(code.rlike("^[a-z]{2}$"), code).otherwise(F.lit("und"))


def _kept_chars(text: Column | str, pattern: str) -> Column:
    """How many characters match the character class ``pattern``."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+", "")).cast("long")


def with_class_counts(df: DataFrame) -> DataFrame:
    """Adds ``n_symbols`` and ``class_counts``: the characters of ``text`` that are white
    space, capitals, digits, sentence signs and other signs, then all characters.  What
    is left of them are small letters and scripts without case."""
    # Prose is mostly small letters: without them, the counts read a tenth of the text.
    df = df.withColumn("_signs", F.regexp_replace("text", r"[\p{Ll}\x20\x09-\x0D]+", ""))
    df = df.select("*", _kept_chars("_signs", SYMBOLS).alias("n_symbols"), *[
        _kept_chars("_signs", p).alias(f"_{i}") for i, p in enumerate((r"\p{Lu}", "0-9", SENTENCE_SIGNS, r"\p{P}\p{S}"))])
    space = F.length("text") - F.col("word_chars")
    counts = F.array(*[c.cast("double") for c in (
        space, F.col("_0"), F.col("_1"), F.col("_2"), F.col("_3") - F.col("_2"), F.length("text"))])
    return df.withColumn("class_counts", counts).drop("_signs", "_0", "_1", "_2", "_3")


def with_word_counts(df: DataFrame) -> DataFrame:
    """Adds ``word_counts``: how often ``words`` has each common word of ``lang``, then the
    number of words.  NULL for a language without a word list."""
    lists = F.create_map(*[x for k, ws in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, ws)))])
    every = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    common = F.filter("words", lambda w: F.lower(w).isin(every))
    # Two spaces between words, so that neighbours don't share the one that ends a word.
    spaced = F.concat(F.lit(" "), F.lower(F.array_join(common, "  ")), F.lit(" "))
    df = df.select("*", spaced.alias("_found"), F.try_element_at(lists, F.col("lang")).alias("_common"))
    counts = F.transform(
        "_common",
        lambda w: (F.length("_found") - F.length(F.replace("_found", F.concat(F.lit(" "), w, F.lit(" ")), F.lit(""))))
        / (F.length(w) + 2),
    )
    return df.withColumn("word_counts", F.when(
        F.col("_common").isNotNull(), F.concat(counts, F.array(F.size("words").cast("double"))))).drop("_found", "_common")


def shares(counts: Column) -> Column:
    """Counts whose last entry is the total, as shares; the last becomes the rest."""
    total = F.element_at(counts, -1)
    parts = F.slice(counts, F.lit(1), F.size(counts) - 1)
    rest = total - F.aggregate(parts, F.lit(0.0), lambda s, x: s + x)
    return F.transform(F.concat(parts, F.array(F.greatest(rest, F.lit(0.0)))), lambda x: x / F.greatest(total, F.lit(1.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 if equal, 1 if they have nothing in common."""
    def term(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    parts = F.zip_with(p, q, lambda x, y: term(x, (x + y) / 2) + term(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def language_references(profiles: DataFrame) -> DataFrame:
    """One row per language of :func:`profiled` texts: its typical class and word shares.

    Each share is the median over the documents, so junk does not shift it while most
    texts are clean.  Short texts count only where a language has no others."""
    long = F.col("word_chars") >= MIN_REFERENCE_CHARS

    def typical(name: str, n: int) -> Column:
        def median(i: int, rows: Column) -> Column:
            return F.percentile_approx(F.when(rows, F.get(name, F.lit(i))), 0.5, 1000)

        values = F.array_compact(F.array(*[F.coalesce(median(i, long), median(i, ~long)) for i in range(n)]))
        whole = F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
        return F.when(F.size(values) > 0, F.transform(values, lambda x: x / F.greatest(whole, F.lit(1e-9))))

    n_words = max(map(len, COMMON_WORDS.values())) + 1
    return profiles.groupBy("lang").agg(typical("class_shares", 6).alias("class_reference"),
                                        typical("word_shares", n_words).alias("word_reference"))


def repeated_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: how many entries of ``words`` lie in a window of three
    words that the text has at least twice.

    Each window becomes one number: its digest, with the lowest bits replaced by its
    position.  Sorting the numbers makes equal windows neighbours, in n log n steps.
    The digest keeps 49 bits or more for texts of up to 30,000 words."""
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("words")))) - 1
    df = df.select("*", mask.alias("_mask"), F.bitwise_not(mask).alias("_high"))
    numbers = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
        .bitwiseAND(F.col("_high")).bitwiseOR(i.cast("long")))
    df = df.withColumn("_at", F.sort_array(numbers))
    same = lambda x, other: x.bitwiseXOR(other).bitwiseAND(F.col("_high")) == 0
    twice = F.filter("_at", lambda x, j: same(x, F.get("_at", j - 1)) | same(x, F.get("_at", j + 1)))
    df = df.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("_mask")))))
    new = F.transform("_starts", lambda x, j: F.least(F.coalesce(F.get("_starts", j + 1) - x, F.lit(3)), F.lit(3)))
    total = F.aggregate(new, F.lit(0).cast("long"), lambda s, x: s + x)
    return df.withColumn("n_repeat_words", total).drop("_mask", "_high", "_at", "_starts")


def profiled(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
             keep: Sequence[str] | None = None) -> DataFrame:
    """The packed rows with the counts and histograms of each text."""
    df = packed(docs, keep, text=text_or_empty(text_col), lang=language_key(F.col(lang_col)))
    df = df.withColumn("words", words_of(F.col("text"))).withColumn(
        "_lines", F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != ""))
    df = df.select(
        "*", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    ).drop("_lines")
    df = with_class_counts(with_word_counts(repeated_words(df)).drop("words")).drop("text")
    return df.select("*", shares(F.col("class_counts")).alias("class_shares"),
                     shares(F.col("word_counts")).alias("word_shares")).drop("class_counts", "word_counts")


def judge_quality(docs: DataFrame, references: DataFrame | None = None, text_col: str = "text",
                  lang_col: str = "lang", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the measures of each text and the verdict ``kept``.  ``keep`` names
    the input columns to return, by default all.

    ``references`` has the form that :func:`language_references` returns.  By default it is
    learned from ``docs``, whose profiles are then written to the shared folder once.

    - A NULL text counts as empty.  Empty and short texts fail the base rules.
    - A text whose language is NULL or unknown is compared with all such texts, by
      character classes alone.
    - Equal texts of a language get equal verdicts, and an empty table gives an
      empty result.
    - Input columns keep their names and values; one that is called like an
      added column gives way to it."""
    df = profiled(docs, text_col, lang_col, keep)
    if references is None:
        df = written(df, "quality-profiles")
        references = language_references(df)
    # At most 677 languages, see language_key.
    df = df.join(F.broadcast(references), "lang", "left").select(
        "*",
        jensen_shannon(F.col("class_shares"), F.col("class_reference")).alias("class_distance"),
        jensen_shannon(F.col("word_shares"), F.col("word_reference")).alias("word_distance"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .alias("base_failed"),
    )

    def far_off(distance: str, limit: tuple[float, float]) -> Column:
        most = F.lit(limit[0]) + F.lit(limit[1]) / F.sqrt(F.greatest("n_words", F.lit(1)))
        return F.coalesce(F.col(distance) > most, F.lit(False))

    far = far_off("class_distance", MAX_CLASS_DISTANCE) | far_off("word_distance", MAX_WORD_DISTANCE)
    df = df.withColumn("kept", ~F.col("base_failed") & ((F.col("word_chars") < MIN_HISTOGRAM_CHARS) | ~far))
    return unpacked(df, *_VERDICT)


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(read_table(spark, root, "documents"), keep=["doc_id"])
