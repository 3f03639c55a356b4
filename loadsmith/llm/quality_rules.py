"""Quality rules: counts of words, symbols and repeats, and the divergence of a text from its language.

A text is compared with references of its language learned from the corpus:
how its characters spread over classes, and how often the language's most
common words occur.  Both are histograms; their Jensen-Shannon distance to the
reference shows texts made of symbols, capitals, lists or another language.
Everything is computed row by row with built-in functions; the only shuffle is
the mean of one small histogram per language.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import NOT_GAP, documents, stored, words_of

# Frequent function words of the supported languages.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "nicht", "ein"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "with", "be"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "una"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
}
ANY = ""  # stands for other languages and for none
LISTED = sorted({w for words in COMMON_WORDS.values() for w in words})
# Character classes beside white space; what is left over is lower-case and caseless letters.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "mark": r"[.,;:!?'\"()\-]", "symbol": r"[^\p{L}\p{N}\p{M}.,;:!?'\"()\-]"}
SYMBOLS = r"[#*$%&|<>]"


References = dict[str, tuple[list[float], list[float]]]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` reads it inside another function."""
    return F.get(F.transform(F.array(value), use), 0)


def count_of(text: Column, pattern: str) -> Column:
    """Number of characters of ``text`` that match a one-character pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, f"(?:{pattern})+", ""))


def repeated_words(words: Column) -> Column:
    """Number of words in 3-word windows that occur more than once in the text.

    Window hashes are sorted with their positions in the low bits, so equal
    windows become neighbours; the stretches that repeated windows cover are
    then added up.  A text of n words keeps about 64 - log2(n) bits of each hash.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column, bits: Column) -> Column:
        rest = lambda x: F.call_function("shiftrightunsigned", x, bits)
        low = lambda x: x - F.call_function("shiftleft", rest(x), bits)
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))))
        repeated = let(ordered, lambda o: F.filter(o, lambda x, i: F.coalesce(rest(x) == rest(F.get(o, i + 1)), F.lit(False))
                                                   | F.coalesce(rest(x) == rest(F.get(o, i - 1)), F.lit(False))))
        starts = F.sort_array(F.transform(repeated, low))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(3)), F.lit(3))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(let(F.length(F.bin(F.size(h))), lambda bits: covered(h, bits))))


def measure(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the counts and histograms of every text to ``docs``, in columns starting with ``_``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_GAP))
    # Most characters are lower-case letters and white space; the classes are counted in what is left without them.
    table = docs.withColumns({"_words": words_of(text), "_lines": lines,
                              "_rest": F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "")})
    table = table.withColumns({
        "_word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_found": F.filter("_words", lambda w: w.isin(LISTED)),
        **{f"_{name}": count_of(F.col("_rest"), pattern) for name, pattern in CLASSES.items()}})
    known = [F.col(f"_{name}") for name in CLASSES]
    share = lambda counts, total: let(F.greatest(total, F.lit(1)), lambda t: F.transform(F.array(*counts), lambda c: c / t))
    common = [F.size("_found") - F.size(F.array_remove("_found", w)) for w in LISTED]
    return table.withColumns({
        "_n_words": F.size("_words").cast("long"), "_n_symbols": count_of(F.col("_rest"), SYMBOLS).cast("long"),
        "_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_repeat_words": repeated_words(F.col("_words")),
        "_lang": F.when(F.col(lang_col).isin(sorted(COMMON_WORDS)), F.col(lang_col)).otherwise(F.lit(ANY)),
        "_chars": share([*known, F.col("_word_chars") - sum(known[1:], known[0])], F.col("_word_chars")),
        "_common": share([*common, F.size("_words") - F.size("_found")], F.size("_words")),
    }).drop("_words", "_lines", "_rest", "_found", *(f"_{name}" for name in CLASSES))


def learn_references(measured: DataFrame, min_words: int = 50) -> References:
    """Mean histograms per language over all measured texts of at least ``min_words`` words.

    One entry per supported language that occurs and one for all texts
    together, so the result is a few hundred numbers whatever the corpus size.
    """
    mean = lambda name, n: F.array(*[F.avg(F.col(name)[i]) for i in range(n)]).alias(name)
    sums = (measured.where(F.col("_n_words") >= min_words)
            .select("_chars", "_common", F.explode(F.array_distinct(F.array("_lang", F.lit(ANY)))).alias("_lang"))
            .groupBy("_lang").agg(mean("_chars", len(CLASSES) + 1), mean("_common", len(LISTED) + 1)))
    return {r["_lang"]: (r["_chars"], r["_common"]) for r in sums.collect()}


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms of equal length."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judge(measured: DataFrame, references: References, min_words: int = 50, max_repeated: float = 0.5,
          max_divergence: float = 0.22, max_foreign: float = 0.3) -> DataFrame:
    """Add ``_base_failed``, ``_divergence`` and ``_kept`` to measured texts.

    ``_base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated 3-word windows.  ``_divergence``: mean
    Jensen-Shannon distance of the two histograms from the language's
    reference; zero below ``min_words``, where a histogram says nothing.
    Without a supported language it is the distance from the nearest reference,
    and if the common words are further than ``max_foreign`` from every
    language's, the text is in another one and only its characters count.
    ``_kept``: base not failed and a divergence of at most ``max_divergence``.
    """
    def histogram(values: list[float]) -> Column:
        return F.array(*map(F.lit, values))

    def apart(lang: str) -> Column:
        chars, common = references[lang]
        return F.struct(js_distance(F.col("_chars"), histogram(chars)).alias("chars"),
                        js_distance(F.col("_common"), histogram(common)).alias("common"))

    def nearest(distances: Column) -> Column:
        fitting = F.filter(distances, lambda d: d.common <= max_foreign)
        return F.coalesce(F.array_min(F.transform(fitting, lambda d: (d.chars + d.common) / 2)),
                          F.array_min(F.transform(distances, lambda d: d.chars)))

    few = F.col("_n_words") < min_words
    known = sorted(set(references) - {ANY})
    divergence = let(F.array(*map(apart, known or references)), nearest) if references else F.lit(0.0)
    for lang in known:
        divergence = F.when(F.col("_lang") == lang, let(apart(lang), lambda d: (d.chars + d.common) / 2)).otherwise(divergence)
    return (measured.withColumns({"_base_failed": few | (F.col("_repeat_words") > max_repeated * F.col("_n_words")),
                                  "_divergence": F.when(few, 0.0).otherwise(divergence)})
            .withColumn("_kept", ~F.col("_base_failed") & (F.col("_divergence") <= max_divergence)))


def rate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and verdict of every document, one row per input row.

    NULL texts count as empty and fail; a text with a NULL or unknown language
    is compared with every language.  An empty table gives no rows.  The texts are read
    once: their counts are stored and serve both the references and the verdicts.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    measured = stored(measure(source).drop("text", "lang"), "text_measures")
    return judge(measured, learn_references(measured)).select(
        F.col("id").alias(id_col), F.col("_n_words").alias("n_words"), F.col("_word_chars").alias("word_chars"),
        F.col("_n_symbols").alias("n_symbols"), F.col("_dup_lines").alias("n_dup_lines"),
        F.col("_repeat_words").alias("n_repeat_words"), F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"), F.col("_divergence").alias("divergence"))


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that pass all rules, with all their columns.

    Reads the texts twice, for the references and for the verdicts, and moves none.
    """
    source = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    measured = measure(source)
    judged = judge(measured, learn_references(measured))
    # Filtering on a generated column keeps Spark from moving the condition, and with it all counts, into the scan.
    return judged.select("doc", F.explode(F.array("_kept")).alias("keep")).where("keep").select("doc.*")


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of a folder."""
    return rate(documents(spark, folder))
