"""Quality rules for documents, in SQL functions, as a short-circuit cascade.

A rule rejects a text by a condition of its own.  Rules differ in cost and in how much they
reject; both are measured on a sample, and the rules are put in order of rejection per cost.
The cascade is one CASE expression, of which Spark evaluates no branch after the first that
holds, so most rejected texts meet cheap rules only.  The order changes the work and which
rule is named, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.staging import stage

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
LETTERS = r"\P{L}+"  # what is left out to keep letters
WRITTEN = r"[^\p{L}\p{M}]+"  # the same with combining marks, which write the vowels of many scripts
#: A text is too short below so many words, and repetitive above this percentage of words
#: that lie in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20


def words_of(text: Column) -> Column:
    """The words of a text, parted by ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, the value worked out once however often a lambda inside refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def without(text: Column, characters: str) -> Column:
    """Number of characters left when the given ones are deleted."""
    return F.char_length(F.translate(text, characters, "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda s: F.translate(s, BLANKS, "") != "")
    return F.when(F.instr(text, "\n") == 0, 0).otherwise(let(lines, lambda s: F.size(s) - F.size(F.array_distinct(s)))).cast("long")


def mostly_repeated_lines(text: Column, percent: int = 30) -> Column:
    """Whether lines that equal an earlier one hold over ``percent`` of the characters.

    Characters count, not lines, so a short line that comes twice weighs little.
    """
    characters = lambda lines: F.char_length(F.translate(F.array_join(lines, ""), BLANKS, "")).cast("long")
    repeated = let(F.split(text, "\n", -1), lambda s: 100 * characters(F.array_distinct(s)) < (100 - percent) * characters(s))
    return F.when(F.instr(text, "\n") == 0, False).otherwise(repeated)


def words_in_repeats(words: Column, size: int = 5) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the same text.

    Every window becomes its 64-bit hash and its place.  Sorted, equal windows stand side by
    side, so no pairs are compared.
    """

    def packed(w: Column) -> Column:
        window = lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size)))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.struct(window(i).alias("window"), i.alias("place"))))

    def covered(windows: Column) -> Column:
        other = lambda i: F.get(windows, i)["window"]
        twice = F.filter(windows, lambda x, i: (x["window"] == other(i - 1)) | (x["window"] == other(i + 1)))
        places = F.sort_array(F.transform(twice, lambda x: x["place"]))
        new = lambda p: F.transform(p, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - x, F.lit(size))))
        return F.aggregate(let(places, new), F.lit(0).cast("long"), lambda total, x: total + x)

    return F.when(F.size(words) <= size, F.lit(0).cast("long")).otherwise(let(words, lambda w: let(packed(w), covered)))


#: Shares of a text that clean prose keeps within; each rule is true where it rejects.
RULES: dict[str, Callable[[Column], Column]] = {
    "symbols": lambda t: 10 * (F.char_length(t) - without(t, SYMBOLS)) > without(t, BLANKS) / 5,
    "few_letters": lambda t: 10 * F.char_length(F.regexp_replace(t, WRITTEN, "")) < 6 * without(t, BLANKS),
    "capitals": lambda t: 2 * F.char_length(F.regexp_replace(t, r"\P{Lu}+", "")) > F.char_length(F.regexp_replace(t, LETTERS, "")),
    "repeated_lines": mostly_repeated_lines,
}


def ordered_rules(docs: DataFrame, rules: dict[str, Callable[[Column], Column]] = RULES, text_col: str = "text", sample: int = 2000) -> list[str]:
    """Rule names by rejected share per second, both measured on about ``sample`` rows."""
    n = docs.count()
    some = stage(docs.select(F.coalesce(text_col, F.lit("")).alias("text")).sample(min(1.0, sample / max(n, 1)), 7), "sample")

    def measured(condition: Column) -> tuple[float, int]:
        took = []
        for _ in range(2):
            began = time.perf_counter()
            hits = some.agg(F.count_if(condition)).first()[0]
            took.append(time.perf_counter() - began)
        return min(took), hits

    idle, _ = measured(F.octet_length("text") < 0)
    found = {name: measured(rule(F.col("text"))) for name, rule in rules.items()}
    worth = {name: hits / max(cost - idle, 1e-3) for name, (cost, hits) in found.items()}
    return sorted(rules, key=lambda name: (-worth[name], found[name][0], name))


def rejected_by(text: Column, order: list[str], rules: dict[str, Callable[[Column], Column]] = RULES) -> Column:
    """Name of the first rule in ``order`` that rejects the text, else null."""
    out = F
    for name in order:
        out = out.when(rules[name](text), F.lit(name))
    return out if order else F.lit(None).cast("string")


def quality_verdicts(docs: DataFrame, text_col: str = "text", order: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``rejected_by`` and ``kept``.

    Texts that are too short or repeat themselves fail at once; the others go through the
    cascade.  Null counts as an empty text, which fails.  Repeated rows, null ids and an empty
    table are returned as they are; an input column of the same name as a new one is replaced.
    """
    order = ordered_rules(docs, text_col=text_col) if order is None else order
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn("n_words", words_of(text))
    rows = rows.withColumns({
        "n_words": F.size("n_words").cast("long"),
        "word_chars": without(text, BLANKS),
        "n_symbols": F.char_length(text) - without(text, SYMBOLS),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": words_in_repeats(F.col("n_words")),
    })
    rows = rows.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    rows = rows.withColumn("rejected_by", F.when(F.col("base_failed"), "base").otherwise(rejected_by(text, order)))
    return rows.withColumn("kept", F.col("rejected_by").isNull())
