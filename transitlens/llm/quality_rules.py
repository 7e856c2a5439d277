"""Quality rules from a document's own counts and from its distance to its language.

A document is described by two histograms: characters by class, and the most common function
words of its language against all other words. The sums over all documents of a language are
its references. A document whose histogram lies too far from the reference, by Jensen-Shannon
distance, is rejected, unless it is too short for the histogram to mean anything.

Everything here is a DataFrame expression; no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most common function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los"],
}
SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CHARACTERS_COMPARED = 200
MIN_WORDS_COMPARED = 100
MAX_CHARACTER_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.27


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count(text: Column, characters: str) -> Column:
    """How many characters of a text belong to a class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def letters(words: Column) -> Column:
    """Characters in words."""
    return F.length(F.array_join(words, "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the array."""

    def covered(windows: Column) -> Column:
        def repeated(ordered: Column) -> Column:
            last = F.size(ordered) - 1
            same = lambda x, i: (F.when(i > 0, F.get(ordered, i - 1)["hash"] == x["hash"]).otherwise(False)
                                 | F.when(i < last, F.get(ordered, i + 1)["hash"] == x["hash"]).otherwise(False))
            return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["start"]))

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        starts = _let(ordered, repeated)
        new = _let(starts, lambda s: F.transform(
            s, lambda x, i: F.when(i == 0, F.lit(WINDOW)).otherwise(F.least(F.lit(WINDOW), x - F.get(s, i - 1)))))
        total = F.aggregate(new, F.lit(0), lambda a, b: a + b)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(total)

    # Hashes of one word each become hashes of two, four and eight neighbours.
    def joined(hashes: Column, width: int) -> Column:
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + width))))

    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        hashes, width = joined(hashes, width), 2 * width
    windows = F.slice(hashes, 1, F.greatest(F.lit(0), F.size(words) - WINDOW + 1))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(windows, covered)).cast("long")


def histograms(text: Column, words: Column, language: Column) -> tuple[Column, Column]:
    """Character classes (capitals, punctuation, spaces, others) and common words (then others)."""
    lists = F.create_map(*(x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    common = F.coalesce(F.try_element_at(lists, F.coalesce(language, F.lit(""))), F.array().cast("array<string>"))
    classes = F.array(_count(text, "A-Z"), _count(text, r"\p{Punct}"), F.length(text).cast("long") - letters(words))
    rest = lambda all_of_them, parts: F.concat(parts, F.array(all_of_them - F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a + b)))
    characters = _let(classes, lambda c: rest(F.length(text).cast("long"), c))
    counts = _let(words, lambda w: F.transform(common, lambda c: (F.size(w) - F.size(F.array_remove(w, c))).cast("long")))
    return characters, _let(counts, lambda c: rest(F.size(words).cast("long"), c))


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms; null where either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b.cast("double"))
    term = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def divergence(sums: Column) -> Column:
        both = F.zip_with(counts, reference, lambda a, b: F.struct((a / sums["a"]).alias("p"), (b / sums["b"]).alias("q")))
        each = F.transform(both, lambda x: (term(x["p"], (x["p"] + x["q"]) / 2) + term(x["q"], (x["p"] + x["q"]) / 2)) / 2)
        return F.sqrt(F.greatest(F.lit(0.0), total(each)))

    sums = F.struct(total(counts).alias("a"), total(reference).alias("b"))
    return _let(sums, lambda s: F.when((s["a"] > 0) & (s["b"] > 0), divergence(s)))


def language_references(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Summed histograms of every language's documents: one row per language."""
    body = F.coalesce(F.col(text), F.lit(""))
    characters, common = histograms(F.col("body"), F.col("words"), F.col("language"))
    rows = docs.select(F.coalesce(F.col(language), F.lit("")).alias("language"), body.alias("body"), words_of(body).alias("words"))
    rows = rows.select("language", characters.alias("c"), common.alias("w"))
    width = max(map(len, COMMON_WORDS.values())) + 1
    sums = lambda name, n: F.array_compact(F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(n))))
    return rows.groupBy("language").agg(sums("c", 4).alias("character_reference"), sums("w", width).alias("word_reference"))


def rate(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The documents with their counts, distances and verdict; all their columns stay.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, character_distance,
    word_distance, base_failed and kept; input columns of these names are replaced. A null text
    has no words and fails. Documents without a language, or in one without a word list, are
    compared with each other by characters alone. One row per language is broadcast.
    """
    body, words = F.coalesce(F.col(text), F.lit("")), F.col("_words")
    characters, common = histograms(body, words, F.col(language))
    references = F.broadcast(language_references(docs, text, language).withColumnRenamed("language", "_language"))
    counted = docs.withColumn("_words", words_of(body)).withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": letters(words),
        "n_symbols": _count(body, "#*$%&|<>"),
        "n_dup_lines": duplicate_lines(body),
        "n_repeat_words": repeated_words(words),
        "_characters": characters,
        "_common": common,
    }).drop("_words")
    compared = counted.join(references, F.coalesce(F.col(language), F.lit("")) == F.col("_language"), "left")
    far = lambda name, limit, enough: F.coalesce((F.col(name) > limit) & enough, F.lit(False))
    return compared.withColumns({
        "character_distance": distance(F.col("_characters"), F.col("character_reference")),
        "word_distance": F.when(F.size("_common") > 1, distance(F.col("_common"), F.col("word_reference"))),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    }).withColumn(
        "kept",
        ~F.col("base_failed")
        & ~far("character_distance", MAX_CHARACTER_DISTANCE, F.length(body) >= MIN_CHARACTERS_COMPARED)
        & ~far("word_distance", MAX_WORD_DISTANCE, F.col("n_words") >= MIN_WORDS_COMPARED),
    ).drop("_characters", "_common", "_language", "character_reference", "word_reference")
