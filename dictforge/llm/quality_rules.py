"""Quality rules whose thresholds keep the risk of rejecting good text in bounds.

Each rule compares a measure of a text with a cutoff. Cutoffs are tested on texts
labelled good: one is allowed in a stratum only if the exact binomial bound on its false
rejections holds there, corrected for the number of tests. The strictest allowed
cutoff is used; where the labels can't prove any, the rule rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.llm.storage import corpus_table, stored

WHITE_SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Measure of each rule: the higher, the worse.
RULES = {
    "marks": "n_marks / word_chars",
    "symbols": "n_symbols / word_chars",
    "repeated lines": "n_dup_lines / n_lines",
    "repeated words": "n_repeat_words / n_words",
}
QUANTILES = [0.5, 0.6, 0.7, 0.75, 0.8, 0.85, 0.9, 0.93, 0.96, 0.99]
MEASURES = ["word_chars", "n_symbols", "n_marks", "n_words", "n_lines", "n_dup_lines", "n_repeat_words"]
# False rejections are limited among short, middling and long texts alike.
STRATUM = "case when n_words < 100 then 0 when n_words < 500 then 1 else 2 end"


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _packed(docs: DataFrame, replaced: list[str]) -> DataFrame:
    """``text``, and all other columns in a struct, out of the way of new names."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *replaced)]
    return docs.select(F.struct(*others).alias("row"), "text")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, lines and repetitions of every whole text.

    Replaces ``text`` by n_words, word_chars (characters in words), n_symbols, n_marks
    (neither letter, digit, space nor common punctuation), n_lines (with a word),
    n_dup_lines (equal to an earlier one) and n_repeat_words (in runs of eight words
    found twice or more). All are 0 for a null text. Columns that already have one of these
    names are replaced; all others are kept.
    """
    docs = _packed(docs, MEASURES)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = docs.select(
        "row", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES)).alias("_words"),
        _length_without(text, SPACES).alias("word_chars"),
        _length_without(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        _length_without(text, r"[\p{L}\p{N}\s.,;:?'\"()-]+").alias("n_marks"),
        lines.alias("_lines"))
    # A window is known by the hash of its words; most texts repeat none.
    windows = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    hashed = counted.select(
        "row", "word_chars", "n_symbols", "n_marks", F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"))
    ordered = hashed.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda w, i: (w["h"] == F.get("_sorted", i - 1)["h"])
                     | F.coalesce(w["h"] == F.get("_sorted", i + 1)["h"], F.lit(False)))
    places = F.sort_array(F.transform(twice, lambda w: w["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda seen, i: F.struct((seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n"), i.alias("last")),
        lambda seen: seen["n"])
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).select("row.*", *MEASURES)


def at_most_chance(k: Column, n: Column, rate: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` trials of chance ``rate``. The
    terms are followed by their logarithm, as the first ones may be too small for a
    double."""
    import math

    none = n * math.log1p(-rate)
    odds = math.log(rate / (1 - rate))
    rest = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(none.alias("log"), F.exp(none).alias("sum")),
        lambda seen, i: F.struct(
            (seen["log"] + F.log((n - i + 1) / i) + odds).alias("log"),
            (seen["sum"] + F.exp(seen["log"] + F.log((n - i + 1) / i) + odds)).alias("sum")),
        lambda seen: seen["sum"])
    return F.when(k < rate * n, rest).otherwise(1.0)


def safe_cutoffs(measures: DataFrame, good: DataFrame, risk: float, doubt: float) -> DataFrame:
    """Per stratum, a map from rule to the strictest cutoff that is proven safe.

    ``measures`` has the measures of all texts, whose quantiles are the candidate
    cutoffs, and ``good`` those of labelled good texts. With probability
    ``1 - doubt``, all rules together reject at most ``risk`` of good text in every
    stratum.
    """
    values = {rule: F.expr(f"coalesce(try_divide({f.split(' / ')[0]}, {f.split(' / ')[1]}), 0.0)")
              for rule, f in RULES.items()}
    row = measures.agg(*[F.percentile_approx(v, QUANTILES, 1_000).alias(r) for r, v in values.items()]).first()
    candidates = [(rule, float(cutoff)) for rule in RULES for cutoff in sorted(set(row[rule] or []))]
    tests = max(1, 3 * len(candidates))
    rejected = good.withColumn("stratum", F.expr(STRATUM)).groupBy("stratum").agg(
        F.count("*").alias("n"),
        F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"),
                           F.count_if(values[rule] > cutoff).alias("k")) for rule, cutoff in candidates])
        .alias("tested")) if candidates else None
    if rejected is None:
        return measures.sparkSession.createDataFrame([], "stratum int, cutoffs map<string, double>")
    return rejected.select("stratum", "n", F.explode("tested").alias("t")) \
        .where(at_most_chance(F.col("t.k"), F.col("n"), risk / len(RULES)) <= doubt / tests) \
        .groupBy("stratum", "t.rule").agg(F.min("t.cutoff").alias("cutoff")) \
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def apply_quality_rules(docs: DataFrame, good: DataFrame, risk: float = 0.04, doubt: float = 0.05) -> DataFrame:
    """``docs`` with its measures for ``text``, and whether each document is kept.

    ``good`` lists the ``doc_id`` of documents labelled good. ``base_failed`` marks
    texts of under 20 words, or with over 30 % of their words in repeated runs;
    ``failed`` lists the rules that a text breaks; it is ``kept`` if neither holds. A
    null or empty text fails the base check. Without labels no rule rejects a text.
    Columns of ``docs`` named as one of the results are replaced; all others are kept.
    """
    measures = stored(text_measures(_packed(docs, [*MEASURES, "base_failed", "failed", "kept"])), "measures")
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    good = good.select(F.col("doc_id").alias("good_id")).distinct()
    labelled = measures.where(~base).join(good, F.col("row.doc_id") == F.col("good_id"), "left_semi")
    cutoffs = stored(safe_cutoffs(measures.where(~base), labelled, risk, doubt), "cutoffs")  # three rows
    failed = F.filter(F.array(*[F.when(F.expr(f"try_divide({f.split(' / ')[0]}, {f.split(' / ')[1]})")
                                       > F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule))
                                for rule, f in RULES.items()]), lambda rule: rule.isNotNull())
    return measures.withColumns({"stratum": F.expr(STRATUM), "base_failed": base}) \
        .join(F.broadcast(cutoffs), "stratum", "left").withColumn("failed", failed) \
        .select("row.*", *MEASURES, "base_failed", "failed",
                (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the measures behind it."""
    good = corpus_table(spark, sf_dir, "labels").where("quality = 1")
    return apply_quality_rules(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"), good).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed")
