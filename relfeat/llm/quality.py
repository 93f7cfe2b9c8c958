"""Quality rules: distribution divergence from language references.

A document's shares of character classes and of common words are compared, by
Jensen-Shannon distance, with references: for each known language, fixed
shares blended with the corpus's own average. Prose lies close to the reference
of its own language; tables of values, symbol noise and shouted text do not.
Everything is built from Spark's own functions, and each document is judged in
one pass over its text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relfeat.llm.columns import carried
from relfeat.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept")
# What is left over (small letters in most languages) is a class of its own.
CHARACTER_CLASSES = {"white": WHITE, "symbol": SYMBOLS, "upper": r"\p{Lu}", "digit": r"\p{N}",
                     "sentence": r"[.,;:!?'\"()\-]"}
# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "by", "it",
    "le", "la", "les", "des", "et", "un", "une", "dans", "pour", "est", "que", "du",
    "der", "die", "und", "den", "das", "ist", "nicht", "mit", "ein", "von", "zu", "auf",
    "el", "los", "las", "y", "del", "una", "por", "con", "no", "para", "en", "de",
)
# More runs than any text has words.
PLACES = 1 << 26
# Shares, in parts of 10,000, of the character classes among all characters and of the common words among all words.
# They are means over 3,243 clean documents (1,973 English, 488 French, 475 German and 307 Spanish).
KNOWN_PROSE = {
    "en": ((1663, 0, 144, 10, 244), {"the": 500, "of": 262, "and": 217, "to": 158, "in": 108, "is": 96, "that": 83, "for": 72,
                                     "with": 52, "was": 62, "by": 43, "it": 73, "en": 25}),
    "fr": ((1662, 0, 146, 19, 244), {"le": 199, "la": 269, "les": 123, "des": 117, "et": 149, "un": 86, "une": 64, "dans": 46,
                                     "pour": 57, "est": 57, "que": 59, "du": 75, "en": 99, "de": 501}),
    "de": ((1545, 0, 132, 8, 221), {"in": 156, "des": 57, "der": 494, "die": 259, "und": 207, "den": 135, "das": 86, "ist": 44,
                                    "nicht": 37, "mit": 74, "ein": 41, "von": 104, "zu": 90, "auf": 59, "en": 32}),
    "es": ((1616, 0, 143, 9, 237), {"la": 253, "un": 61, "que": 205, "el": 147, "los": 95, "las": 77, "y": 103, "del": 67,
                                    "una": 45, "por": 63, "con": 52, "no": 47, "para": 45, "en": 133, "de": 513}),
}
# What is known beforehand weighs as much as so many documents of the corpus.
KNOWN_WEIGHT = 20
# Largest distance of a long text, and what a text of n words may add to it, divided by the root of n:
# shares counted on few words scatter more.
CHARACTER_DISTANCE = (0.13, 0.8)
WORD_DISTANCE = (0.15, 1.2)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and pass it to ``use``, also where a lambda refers to it for each element."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three that the text has twice or more."""
    def covered(runs: Column) -> Column:
        # A run's place goes into the low bits of its hash, so that equal runs become neighbours by a plain sort.
        packed = F.sort_array(F.transform(runs, lambda h, i: h.bitwiseAND(F.lit(-PLACES)) + i))

        def equal(ordered: Column, x: Column, other: Column) -> Column:
            place = F.get(ordered, other).bitwiseAND(F.lit(PLACES - 1)).cast("int")
            return F.coalesce(F.get(runs, place) == F.get(runs, x.bitwiseAND(F.lit(PLACES - 1)).cast("int")), F.lit(False))

        twice = bind(packed, lambda ordered: F.filter(
            ordered, lambda x, k: equal(ordered, x, k - 1) | equal(ordered, x, k + 1)))
        first = F.transform(twice, lambda x: x.bitwiseAND(F.lit(PLACES - 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(first, lambda i: F.array(i, i + 1, i + 2)))))

    runs = F.transform(F.sequence(F.lit(2), F.size(words) - 1),
                       lambda i: F.xxhash64(words[i - 2], words[i - 1], words[i]))
    # Most texts repeat no run at all, which needs no sorting to find out.
    return F.when(F.size(words) < 3, 0).otherwise(bind(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))


def _features(text: Column) -> Column:
    """All counts of one text, as a struct."""
    def characters(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))

    def common(words: Column) -> Column:
        known = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(*COMMON_WORDS)), "  "), F.lit(" "))
        return bind(known, lambda k: F.array(*[
            (F.length(k) - F.length(F.replace(k, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) for w in COMMON_WORDS]))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return bind(F.regexp_extract_all(text, F.lit(WORD), 0), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(words).cast("bigint").alias("n_repeat_words"), F.length(text).alias("n_chars"),
        F.array(*[characters(c) for c in CHARACTER_CLASSES.values()]).alias("classes"),
        common(words).alias("common")))


def _shares(counts: str, total: str) -> Column:
    """Counts as shares of the total, with the remainder as the last share."""
    whole = F.greatest(F.col(total).cast("double"), F.lit(1.0))
    shares = F.transform(counts, lambda x: x / whole)
    rest = F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), lambda a, x: a + x))
    return F.concat(shares, F.array(rest))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equal length."""
    def half(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: (half(x, y) + half(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)))


def _language_means(measured: DataFrame, lang_col: str) -> DataFrame:
    """Number and mean shares of each language's acceptable documents: one short row for each language, null included."""
    def means(name: str, size: int) -> Column:
        return F.array(*[F.avg(F.col(name)[k]) for k in range(size)])

    return measured.where(~F.col("base_failed")).groupBy(F.col(lang_col).alias("_lang")).agg(
        F.count("*").alias("_n"), means("_class_shares", len(CHARACTER_CLASSES) + 1).alias("_class_means"),
        means("_word_shares", len(COMMON_WORDS) + 1).alias("_word_means"))


def _known_references(means: DataFrame) -> list[tuple[list[float], list[float]]]:
    """Shares of each known language, blended with the means of its documents in the corpus."""
    found = {row["_lang"]: row for row in means.where(F.col("_lang").isin(*KNOWN_PROSE)).collect()}

    def blended(parts: list[int], lang: str, name: str) -> list[float]:
        fixed = [x / 10_000 for x in [*parts, 10_000 - sum(parts)]]
        if lang not in found:
            return fixed
        n = found[lang]["_n"]
        return [(KNOWN_WEIGHT * x + n * y) / (KNOWN_WEIGHT + n) for x, y in zip(fixed, found[lang][name], strict=True)]

    return [(blended(list(classes), lang, "_class_means"), blended([words.get(w, 0) for w in COMMON_WORDS], lang, "_word_means"))
            for lang, (classes, words) in KNOWN_PROSE.items()]


def _nearest(shares: str, references: list[list[float]]) -> Column:
    return F.array_min(F.array(*[jensen_shannon(F.col(shares), F.array(*map(F.lit, r))) for r in references]))


def _from_own_language(shares: str, means: str) -> Column:
    """Distance from the language's mean, with the text's own shares in place of what is known beforehand."""
    blended = F.zip_with(shares, means, lambda x, y: (KNOWN_WEIGHT * x + F.col("_n") * y) / (KNOWN_WEIGHT + F.col("_n")))
    return F.when(F.col("_n").isNotNull(), bind(blended, lambda reference: jensen_shannon(F.col(shares), reference)))


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Measure every text and decide whether to keep it.

    Replaces the text, and columns of the same names, by ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short, or mostly
    repeated runs of words), ``class_distance``, ``word_distance`` and
    ``kept``. Distances are to the nearest reference of a known language,
    whatever the document's own ``lang`` says, so a wrong one does no harm.
    Documents without a ``lang`` may be of any language, so only their characters are compared, with these references alone.
    Documents of any other language may also lie close to their
    own language's mean. As nothing is known of it beforehand, the text itself
    stands in: the base rules alone decide in a rare language, and the mean
    gains weight with each document. Null and empty texts have no words and fail.
    """
    checkpoint_root(docs.sparkSession)
    own, back = carried(docs, (text_col, *RESULTS))
    featured = docs.select(*own, F.col(lang_col).alias("_language"), _features(F.coalesce(F.col(text_col), F.lit(""))).alias("_m"))
    measured = featured.select(
        *featured.columns[:-1], "_m.n_words", (F.col("_m.n_chars") - F.col("_m.classes")[0]).cast("bigint").alias("word_chars"),
        F.col("_m.classes")[1].cast("bigint").alias("n_symbols"), "_m.n_dup_lines", "_m.n_repeat_words",
        F.col("_m.n_chars").alias("_chars"), F.col("_m.classes").alias("_classes"), F.col("_m.common").alias("_common"))
    measured = measured.withColumns({
        "_class_shares": _shares("_classes", "_chars"), "_word_shares": _shares("_common", "n_words"),
        "base_failed": (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
    }).drop("_chars", "_classes", "_common").checkpoint()
    means = _language_means(measured, "_language").checkpoint()
    references = _known_references(means)
    distances = {"class_distance": _nearest("_class_shares", [r[0] for r in references]),
                 "word_distance": _nearest("_word_shares", [r[1] for r in references])}
    others = means.where(~F.col("_lang").isin(*KNOWN_PROSE)).checkpoint()
    if not others.isEmpty():
        # Null for known languages and for none, which least() passes over.
        measured = measured.join(others, F.col("_language") == F.col("_lang"), "left")
        distances = {"class_distance": F.least(distances["class_distance"], _from_own_language("_class_shares", "_class_means")),
                     "word_distance": F.least(distances["word_distance"], _from_own_language("_word_shares", "_word_means"))}
    judged = measured.withColumns(distances)

    def far(distance: str, most: tuple[float, float]) -> Column:
        return F.col(distance) > most[0] + most[1] / F.sqrt(F.greatest("n_words", F.lit(1)))

    strange = far("class_distance", CHARACTER_DISTANCE) | (F.col("_language").isNotNull() & far("word_distance", WORD_DISTANCE))
    return judged.withColumn("kept", ~F.col("base_failed") & ~strange).select(*back, *RESULTS)


def keep_sound(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Drop the documents that :func:`judge_quality` rejects, null and empty texts among them."""
    keyed = docs.select(F.md5(text_col).alias("_digest"), lang_col, text_col)
    rejected = judge_quality(keyed, text_col, lang_col).where("not kept").select(
        "_digest", F.col(lang_col).alias("_lang")).distinct().checkpoint()
    same = (F.md5(docs[text_col]) == rejected["_digest"]) & docs[lang_col].eqNullSafe(rejected["_lang"])
    return docs.where(F.col(text_col).isNotNull()).join(rejected, same, "left_anti")
