"""Keeping documents that look like their language: distribution divergence and plain text rules.

Two histograms describe a document: the shares of its character classes and the
shares of its language's commonest words. Both are compared with the language's own
histograms, summed over the whole corpus, by Jensen-Shannon distance. Markup, symbol
runs and word lists lie far from running text. Everything here is a DataFrame
expression. The texts are read once: their measures, a few numbers per document, are
written to the session's checkpoint folder and used both for the sums and for the verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolake.session import materialize

#: The commonest words of each language.
COMMON_WORDS = {
    "de": "der die das und in den von zu mit sich auf für ist im dem nicht ein eine als auch",
    "en": "the of and to in is that it was for on are as with be at by this from or",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
}
#: Character classes, as regular expressions of runs; white space and all else follow as the last two.
CHARACTER_CLASSES = {"lower": r"\p{Ll}+", "upper": r"\p{Lu}+", "digit": r"\p{Nd}+", "mark": r"[.,;:!?'\"()-]+"}
_SPACES = r"[\x20\x09-\x0D]+"
_WINDOW = 5
#: Up to this many languages, their histograms are broadcast (under 300 bytes each).
_BROADCAST_LANGUAGES = 20_000


def words_of(text: Column) -> Column:
    """The text's words, separated by ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACES), "")


def _pair_hashes(left: Column, right: Column, distance: int) -> Column:
    """A hash of each value of ``left`` and the value of ``right`` that lies ``distance`` places on."""
    return F.zip_with(left, F.slice(right, F.lit(distance + 1), F.size(right)), lambda x, y: F.xxhash64(x, y))


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the sorted ``starts``."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(so_far: Column, start: Column) -> Column:
        end = start + _WINDOW
        return F.struct(end.alias("end"), (so_far["total"] + end - F.greatest(so_far["end"], start)).alias("total"))

    return F.aggregate(starts, zero, add, lambda x: x["total"])


def _times_found(words: Column, found: Column) -> Column:
    """How often each of ``words`` is in the text ``found``, where each word stands between bars."""
    barred = lambda word: F.concat(F.lit("|"), word, F.lit("|"))
    left = lambda word: F.octet_length(F.replace(found, barred(word), F.lit("")))
    return F.transform(words, lambda word: (F.octet_length(found) - left(word)) / F.octet_length(barred(word)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang`` and what the rules need to know of each text: counts and the two histograms."""
    common = F.create_map(*(F.lit(x) for item in COMMON_WORDS.items() for x in item))[F.col("lang")]
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", text.alias("text"), words_of(text).alias("words"), F.coalesce(common, F.lit("")).alias("common"))
    any_common = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.replace("common", F.lit(" "), F.lit("|")), F.lit(r")(?![^\x20\x09-\x0D])"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id",
        "lang",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        lines.alias("lines"),
        F.when(F.col("common") != "", F.split("common", " ")).otherwise(F.array().cast("array<string>")).alias("common"),
        F.when(F.col("common") != "", F.regexp_extract_all(F.lower("text"), any_common, F.lit(0))).otherwise(F.array().cast("array<string>")).alias("hits"),
        *(F.length(F.regexp_replace("text", kind, "")).alias(f"without_{name}") for name, kind in CHARACTER_CLASSES.items()),
        F.length(F.regexp_replace("text", "[#*$%&|<>]+", "")).alias("without_symbols"),
        F.length("text").alias("n_chars"),
    )
    # Windows of five words from pairs of pairs and a last word.
    pairs = counted.withColumn("pairs", _pair_hashes(F.col("hashes"), F.col("hashes"), 1))
    fours = pairs.withColumn("fours", _pair_hashes(F.col("pairs"), F.col("pairs"), 2))
    windows = F.slice(_pair_hashes(F.col("fours"), F.col("hashes"), 4), F.lit(1), F.greatest(F.col("n_words") - _WINDOW + 1, F.lit(0)))
    windowed = fours.withColumn("windows", windows).drop("hashes", "pairs", "fours")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    found = F.concat(F.lit("|"), F.array_join("hits", "||"), F.lit("|"))
    compared = windowed.select("*", F.when(repeats, placed).alias("placed"), found.alias("found")).drop("windows")
    same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
    twice = F.filter("placed", lambda x, i: same(x, F.get("placed", i - 1)) | same(x, F.get("placed", i + 1)))
    classes = [F.col("n_chars") - F.col(f"without_{name}") for name in CHARACTER_CLASSES]
    known = sum(classes[1:], classes[0])
    return compared.select(
        "doc_id",
        "lang",
        F.col("n_words").cast("long"),
        F.col("word_chars").cast("long"),
        F.col("n_chars").cast("long"),
        (F.col("n_chars") - F.col("without_symbols")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("placed").isNotNull(), _covered(F.sort_array(F.transform(twice, lambda x: x["at"])))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.array(*classes, F.col("n_chars") - F.col("word_chars"), F.col("word_chars") - known).cast("array<double>").alias("characters"),
        F.concat(_times_found(F.col("common"), F.col("found")), F.array((F.col("n_words") - F.size("hits")).cast("double"))).alias("common_words"),
    )


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 for equal ones, 1 for ones without overlap."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return F.sqrt(F.greatest(F.aggregate(F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2), F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    judged_words: int = 80,
    max_character_distance: float = 0.25,
    usual_character_distance: float = 0.125,
    usual_word_distance: float = 0.29,
) -> DataFrame:
    """One row per document with its measures, its two distances from its language, and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words and texts of which more
    than ``max_repeat_percent`` percent of the words lie in repeated five-word windows.
    Other texts are kept unless their characters are farther from their language than
    ``max_character_distance``, or both histograms are farther than usual: word lists and
    tables have the right letters but few common words. Texts of fewer than
    ``judged_words`` words are too short for a histogram and pass.

    A null text has no words and fails. Each value of ``lang`` is a language of its own, and so is
    null. Null and languages without a list of common words are compared by characters alone. Repeated rows are judged alike. Further
    columns are ignored. An empty table gives an empty table.
    """
    measured = materialize(text_measures(docs), "text-measures")
    widths = {"characters": len(CHARACTER_CLASSES) + 2, "common_words": 1 + max(len(w.split()) for w in COMMON_WORDS.values())}
    totals = {"characters": F.col("n_chars"), "common_words": F.col("n_words")}
    sums = [F.sum(F.coalesce(F.get(name, F.lit(i)), F.lit(0.0))).alias(f"{name}_{i}") for name, n in widths.items() for i in range(n)]
    references = measured.groupBy(F.col("lang").alias("reference")).agg(*sums, *(F.sum(total).alias(f"{name}_total") for name, total in totals.items()))
    references = references.select("reference", *(_shares(F.array(*(f"{name}_{i}" for i in range(n))), F.col(f"{name}_total")).alias(f"usual_{name}") for name, n in widths.items()))
    references = materialize(references, "language-histograms")
    if references.count() <= _BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    judged = measured.join(references, F.col("lang").eqNullSafe(F.col("reference")), "left")
    distance = judged.select(
        "*",
        js_distance(_shares(F.col("characters"), totals["characters"]), F.col("usual_characters")).alias("character_distance"),
        F.when(F.size("common_words") > 1, js_distance(_shares(F.col("common_words"), totals["common_words"]), F.slice("usual_common_words", F.lit(1), F.size("common_words")))).otherwise(0.0).alias("word_distance"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    usual = (F.col("n_words") < judged_words) | (
        (F.col("character_distance") <= max_character_distance) & ((F.col("character_distance") <= usual_character_distance) | (F.col("word_distance") <= usual_word_distance))
    )
    return distance.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & usual).alias("kept"), "character_distance", "word_distance"
    )
