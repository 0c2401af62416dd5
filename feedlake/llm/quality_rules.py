"""Rule-based quality filter: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: the space and the controls 0x09-0x0D.
SPACE = "[ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"
#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was with as on be at by this are from or an have not you "
    "der die das und ist nicht zu den von mit sich des auf für im dem ein eine als auch es an "
    "le la les de des et un une est que qui dans en du pour pas au sur par avec ce "
    "el los las y que se del una por con para su al lo como más"
).split()


class Rule(NamedTuple):
    """A document fails when ``measure`` lies below ``least`` or above ``most``; None leaves that side open."""

    name: str
    measure: str
    least: float | None
    most: float | None


#: Ratios are per word, except lines (per line with a word).  Half a stop word is added to
#: every text, so that a short one may have none.
RULES = (
    Rule("too_few_words", "n_words", 10, None),
    Rule("repeated_words", "repeat_ratio", None, 0.2),
    Rule("mean_word_length", "mean_word_chars", 2, 15),
    Rule("symbols", "symbol_ratio", None, 0.3),
    Rule("few_stop_words", "stop_ratio", 0.02, None),
    Rule("repeated_lines", "dup_line_ratio", None, 0.5),
)
#: Columns that a verdict consists of.
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words", "repeat_ratio", "mean_word_chars",
    "symbol_ratio", "stop_ratio", "dup_line_ratio", "failed", "kept",
)
BASE_RULES = ("too_few_words", "repeated_words")


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol, line and repeat counts of ``text`` and their ratios; columns of those names are replaced.

    A null text counts as empty.  Counts are exact over the whole text, however long.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns({
        "_parts": F.split(whole, SPACE),
        "_lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike("[^ \\t-\\r]")),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
    })
    out = out.withColumns({
        "_words": F.array_remove("_parts", ""),
        "word_chars": (F.length(whole) - F.size("_parts") + 1).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_parts", "_lines")
    stop = ", ".join(f"'{w}', '{w.capitalize()}'" for w in dict.fromkeys(STOP_WORDS))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_stop_words": F.expr(f"size(filter(_words, x -> x IN ({stop})))").cast("long"),
        "_grams": F.expr(
            "slice(transform(_words, (x, i) -> xxhash64(x, get(_words, i + 1), get(_words, i + 2), get(_words, i + 3), "
            "get(_words, i + 4))), 1, greatest(size(_words) - 4, 0))"
        ),
    }).drop("_words")
    # Only texts in which some window occurs again need the sorted windows.
    out = out.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_grams)) = size(_grams), array(), "
        "sort_array(transform(_grams, (x, i) -> struct(x as gram, i as place))))"
    )).drop("_grams")
    out = out.withColumn("_places", F.expr(
        "sort_array(transform(filter(_sorted, (x, i) -> x.gram <=> get(_sorted, i - 1).gram or x.gram <=> get(_sorted, i + 1).gram),"
        " x -> x.place))"
    )).drop("_sorted")
    out = out.withColumn("n_repeat_words", F.expr(
        "aggregate(transform(_places, (x, i) -> least(5, coalesce(get(_places, i + 1) - x, 5))), 0L, (s, x) -> s + x)"
    )).drop("_places")
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return out.withColumns({
        "repeat_ratio": F.col("n_repeat_words") / words,
        "mean_word_chars": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "stop_ratio": (F.col("n_stop_words") + 0.5) / words,
        "dup_line_ratio": F.col("n_dup_lines") / lines,
    })


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a measured document fails, as an array."""
    tests = []
    for r in rules:
        bad = F.lit(False)
        if r.least is not None:
            bad = bad | (F.col(r.measure) < r.least)
        if r.most is not None:
            bad = bad | (F.col(r.measure) > r.most)
        tests.append(F.when(bad, F.lit(r.name)))
    return F.array_compact(F.array(*tests))


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``failed`` (names of failed rules) and ``kept`` (none failed) to each document.

    Every row gets a verdict of its own; a null or empty text fails for want
    of words.  One projection does all, without a shuffle or a user function.
    """
    measured = measure_text(docs, text).withColumn("failed", failed_rules(rules)).withColumn("kept", F.size("failed") == 0)
    # Spark copies measures into a filter to move it below them, and each copy holds copies of what it is made from.
    # It leaves the filter above a projection with a row number, so the verdict comes out of one.
    verdict = F.when(F.monotonically_increasing_id() >= 0, F.struct(*MEASURES)).alias("_verdict")
    others = [F.col(f"`{c}`") for c in measured.columns if c not in MEASURES]
    return measured.select(*others, verdict).select(*others, "_verdict.*")


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that fail no rule, with their own columns only."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    return judge_quality(docs.select(row, F.col(f"`{text}`").alias("_text")), "_text", rules).where("kept").select("_row.*")
