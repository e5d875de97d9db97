"""Quality rules whose limits follow the data.

Fixed rules drop texts that are too short or repeat themselves. The other
limits are not fixed: each pair of language and source has its own, taken from
quantile sketches of its documents. Sketches merge, so a group is summarized in
every task at once. The fewer documents a group has, the more its language counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Measures with a limit of their own per group, and the least distance between
#: the limit and the upper quartile, which keeps uniform groups from rejecting
#: ordinary variation.
MEASURES = {"symbol_share": 0.02, "dup_line_share": 0.35, "repeat_share": 0.3, "chars_per_word": 1.5}
FENCE = 3.0
#: Documents that a group's language counts as beside its own. Quartiles of few
#: documents are rough, but a limit lies several quartile distances away.
BORROWED = 5


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more.

    A window's hash and position share one number, so that sorting plain
    numbers brings equal windows together; the positions of those are sorted
    back and the union of the windows measured.
    """
    n = F.size(words).cast("long")
    room = (F.lit(1 << 62) / n).cast("long")
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.pmod(F.xxhash64(words[i], words[i + 1], words[i + 2]), room) * n + i,
    )

    def marked(s: Column) -> Column:
        # Equal windows differ by their positions alone, so by less than n.
        twice = F.filter(s, lambda x, k: (x - F.get(s, k - 1) < n) | (F.get(s, k + 1) - x < n))
        return F.sort_array(F.transform(twice, lambda x: x % n))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    counted = _let(_let(F.sort_array(windows), marked), covered)
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(counted)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts the rules use; a null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    return docs.select(
        "doc_id",
        "lang",
        "source",
        _let(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), measures).alias("w"),
        (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOL, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        _let(lines, lambda x: F.size(x).cast("long")).alias("n_lines"),
    ).select("doc_id", "lang", "source", "w.*", "n_symbols", "n_dup_lines", "n_lines")


def group_limits(measured: DataFrame, fence: float = FENCE, borrowed: float = BORROWED) -> DataFrame:
    """One row per language and source with the upper limit of every measure.

    A limit is the upper quartile plus ``fence`` times the distance between the
    quartiles. A group's quartiles are averaged with those of its language, which
    weigh as much as ``borrowed`` documents, and a language's with those of all.
    """
    by_group = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    by_lang = by_group.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = by_lang.agg(*merged)

    def quartile(m: str, q: float) -> Column:
        value = F.kll_sketch_get_quantile_double(f"o.{m}", F.lit(q))
        for level in ("l", "g"):
            own = F.kll_sketch_get_quantile_double(f"{level}.{m}", F.lit(q))
            value = own + (value - own) * borrowed / (F.col(f"{level}.n") + borrowed)
        return value

    g, l, o = by_group.alias("g"), by_lang.alias("l"), overall.alias("o")
    joined = g.join(l, F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(o))

    def limit(m: str, least: float) -> Column:
        high, low = quartile(m, 0.75), quartile(m, 0.25)
        return (high + F.greatest(fence * (high - low), F.lit(least))).alias(f"max_{m}")

    return joined.select("g.lang", "g.source", *[limit(m, least) for m, least in MEASURES.items()])


def apply_quality_rules(docs: DataFrame, fence: float = FENCE, borrowed: float = BORROWED) -> DataFrame:
    """The counts of every document and whether it stays.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; further
    columns are ignored. Null texts are empty and fail the word minimum. Null
    languages and sources form groups of their own. Repeated rows each get a
    result; an empty table gives an empty result.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = stored(
        text_measures(docs)
        .withColumn("symbol_share", F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)))
        .withColumn("dup_line_share", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)))
        .withColumn("repeat_share", F.col("n_repeat_words") / words)
        .withColumn("chars_per_word", F.col("word_chars") / words)
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        ),
        "quality-measures",
    )
    limits = group_limits(measured, fence, borrowed).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    within = reduce(lambda a, b: a & b, [F.col(m) <= F.col(f"max_{m}") for m in MEASURES])
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & within).alias("kept"),
        *MEASURES, *[f"max_{m}" for m in MEASURES],
    )
