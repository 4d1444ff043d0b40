"""Quality rules whose cutoffs limit the share of good documents rejected.

Text statistics are compared with cutoffs.  A labelled holdout sets them: an exact
binomial test must show, for each stratum, that all rules together reject no
more than the allowed share of good documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import SPACE, settle, text_or_empty

RULES = ("symbol_share", "capital_share", "repeated_line_share", "repeated_word_share")
GRID = 100          # cutoffs are hundredths
WINDOW = 5          # words in a repeated passage
SERIES_TERMS = 400  # summed terms of a binomial tail before the geometric bound takes over


def _window_hashes(words: Column) -> Column:
    """64-bit hashes of all windows of five words, in order; null for shorter texts."""
    return F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts per text: n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines, n_repeat_words.

    ``n_repeat_words`` counts the words that lie in a window of five words found
    twice or more in the text.  A null text counts as empty.  Lines without a word
    are no lines here.
    """
    content = text_or_empty(text)
    has_word = lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0
    split = docs.select(key, *keep, content.alias("_text"),
                        F.array_remove(F.split(content, f"{SPACE}+"), "").alias("_words"),
                        F.filter(F.split(content, "\n"), has_word).alias("_lines"))
    hashed = split.select(
        key, *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes(F.col("_words")).alias("_hashes"))
    # Few texts repeat a window.  Only they pay for sorting (hash, position), which puts repeats side by side.
    repeats = F.size("_hashes") > F.size(F.array_distinct("_hashes"))
    by_hash = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_pairs = hashed.withColumn("_pairs", F.when(repeats, by_hash)).drop("_hashes")
    pairs = F.col("_pairs")
    same = lambda x, j: F.coalesce(F.get(pairs, j)["h"] == x["h"], F.lit(False))
    positions = F.sort_array(F.transform(F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1)),
                                         lambda x: x["i"]))
    # Windows overlap: count from the end of the last one, or from this start if later.
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    union = F.aggregate(positions, start, lambda a, i: F.struct(
        (i + WINDOW).alias("end"), (a["words"] + i + WINDOW - F.greatest(i, a["end"])).alias("words")))
    return (sorted_pairs.withColumn("n_repeat_words", F.coalesce(union["words"], F.lit(0)).cast("long"))
            .drop("_pairs"))


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series shifted to n + 8 (error under 1e-11)."""
    x = n + F.lit(9.0)
    series = (x - 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    shift = F.lit(0.0)
    for k in range(1, 9):
        shift = shift + F.ln(n + F.lit(float(k)))
    return series - shift


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), never understated; 1 where k >= n * p.

    The largest term comes from log factorials.  The terms below it shrink by a
    growing factor each, so a geometric series bounds what is not summed.
    """
    n, k = n.cast("double"), k.cast("double")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    odds = (1 - p) / p
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    below = F.aggregate(F.sequence(F.lit(0), F.lit(SERIES_TERMS - 1)), zero, lambda a, i: F.struct(
        (a["term"] * F.greatest(k - i, F.lit(0.0)) / (n - k + i + 1) * odds).alias("term"),
        (a["sum"] + a["term"] * F.greatest(k - i, F.lit(0.0)) / (n - k + i + 1) * odds).alias("sum")))
    factor = F.greatest(k - SERIES_TERMS, F.lit(0.0)) / (n - k + SERIES_TERMS + 1) * odds
    rest = below["term"] * factor / (1 - factor)
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), top * (below["sum"] + rest)))


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _levels() -> list[Column]:
    """Each rule's statistic of a text, in whole hundredths, rounded up."""
    share = lambda part, whole: F.least(F.lit(GRID), F.coalesce(
        F.ceil(F.try_divide(GRID * F.col(part), F.col(whole))), F.lit(0))).cast("int")
    return [share("n_symbols", "word_chars"), share("n_capitals", "word_chars"),
            share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")]


def risk_controlled_cutoffs(texts: DataFrame, labelled: DataFrame, stratum: str, good: str, key: str,
                            max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per stratum: ``_stratum`` and an array of cutoffs, one per rule.

    ``texts`` holds all texts, ``labelled`` those with a label, once per label.  A
    rule rejects what lies above its cutoff; null stands for a rule without one.

    The cutoffs of all rules fall together along one path per stratum.  Its next
    step is always the cutoff that rejects most bad texts per text of the
    background, which are the texts without a label.  Good labels have no say in
    the path, so they can test it: what the rules reject jointly is held against
    the whole of ``max_false_rejection``, from the most lenient step down to the
    first failure, which needs no further correction.  The strata share ``error``
    (Bonferroni).  So, with probability 1 - ``error``, no stratum loses more than
    ``max_false_rejection`` of its good documents.  Among the steps that pass, the
    one wins that rejects most bad documents less good ones, in shares; a tie goes
    to the most lenient.  Too few labels: no step passes.

    Where under a quarter as many texts lack a label as have a good one, a fifth of
    the good labels, picked by key, joins the background and is not tested.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    is_good, spare = F.col(good), F.pmod(F.xxhash64(key), F.lit(5)) == 0
    levels = [F.col(stratum).alias("_stratum"), F.array(*_levels()).alias("_levels")]
    count = lambda condition: F.when(condition, one).otherwise(none)
    # Labelled texts are taken off the count of all; an outer join would gather the rows without a key.
    rows = (texts.select(*levels, none.alias("_good"), none.alias("_spare"), none.alias("_bad"), one.alias("_open"))
            .unionByName(labelled.select(*levels, count(is_good).alias("_good"), count(is_good & spare).alias("_spare"),
                                         count(~is_good).alias("_bad"), (-one).alias("_open"))))
    counts = ["_good", "_spare", "_bad", "_open"]
    kinds = settle(rows.groupBy("_stratum", "_levels").agg(*[F.sum(c).alias(c) for c in counts]))

    rule = Window.partitionBy("_stratum", "_rule")
    upwards = rule.orderBy("_level").rowsBetween(Window.unboundedPreceding, 0)
    reached = rule.orderBy(F.desc("_level")).rowsBetween(Window.unboundedPreceding, 0)
    few = 4 * F.sum("_open").over(rule) < F.sum("_good").over(rule)
    background = F.sum("_open").over(reached) + F.when(F.col("_few"), F.sum("_spare").over(reached)).otherwise(0)
    # A cutoff right below a level with bad texts is the most lenient one that rejects them.
    price = (F.greatest(background, F.lit(0)) + 1) / F.sum("_bad").over(reached)
    step = F.when((F.col("_bad") > 0) & (F.col("_level") > 0), F.struct(price.alias("price"), "_rule"))  # one rule at a time
    paths = (kinds.select("_stratum", *counts, F.posexplode("_levels").alias("_rule", "_level"))
             .groupBy("_stratum", "_rule", "_level").agg(*[F.sum(c).alias(c) for c in counts])
             .withColumn("_few", few).withColumn("_step", step)
             # The step of the path from which on a rule rejects this level.
             .withColumn("_step", F.min("_step").over(upwards))
             .groupBy("_stratum").agg(F.first("_few").alias("_few"), F.map_from_entries(F.collect_list(F.struct(
                 (F.col("_rule") * (GRID + 1) + F.col("_level")), F.col("_step")))).alias("_steps")))  # 101 per rule
    paths = settle(paths).withColumnRenamed("_stratum", "_of")
    same = F.col("_stratum").eqNullSafe(F.col("_of"))

    first = F.array_min(F.transform("_levels", lambda level, i: F.try_element_at("_steps", i * (GRID + 1) + level)))
    tested = F.col("_good") - F.when(F.col("_few"), F.col("_spare")).otherwise(0)
    stratum_rows = Window.partitionBy("_stratum")
    so_far = stratum_rows.orderBy(F.col("_step").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    tried = (kinds.join(paths, same).select("_stratum", first.alias("_step"), tested.alias("_tested"), "_bad")
             .groupBy("_stratum", "_step").agg(F.sum("_tested").alias("_tested"), F.sum("_bad").alias("_bad"))
             .select("_stratum", "_step", F.sum("_tested").over(stratum_rows).alias("_n_good"),
                     F.sum("_bad").over(stratum_rows).alias("_n_bad"), F.sum("_tested").over(so_far).alias("_good_lost"),
                     F.sum("_bad").over(so_far).alias("_bad_caught"))
             .filter("_step is not null"))
    tests = labelled.select(F.col(stratum).alias("_stratum")).distinct().agg(F.count("*").alias("_tests"))
    gain = (F.coalesce(F.try_divide("_bad_caught", "_n_bad"), F.lit(0.0))
            - F.coalesce(F.try_divide("_good_lost", "_n_good"), F.lit(0.0)))
    # The losses only grow along the path, so each step that passes has only passing ones before it.
    best = (tried.crossJoin(F.broadcast(tests))  # one row
            .filter(binomial_tail(F.col("_n_good"), F.col("_good_lost"), max_false_rejection) <= error / F.col("_tests"))
            .groupBy("_stratum").agg(F.min(F.struct((-gain).alias("loss"), "_step")).alias("_best"))
            .filter(F.col("_best")["loss"] < 0))
    rejected = lambda i: F.filter(F.map_keys("_steps"), lambda k: (F.floor(k / (GRID + 1)) == i) & (
        F.try_element_at("_steps", k) <= F.col("_best")["_step"]))
    return best.join(paths, same).select("_stratum", F.array(*[
        F.array_min(rejected(i)) - i * (GRID + 1) - 1 for i in range(len(RULES))]).alias("_cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  stratum: str = "lang", label: str = "quality", max_false_rejection: float = 0.02,
                  error: float = 0.05, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``key``, ``keep``, the text statistics, base_failed, failed_rules, kept.

    Fixed limits come first: under 10 words, or more than a fifth of the words in
    repeated passages.  The rest face the cutoffs learnt from ``labels`` (``key``
    and ``label``, 1 for good), all of which count.  Rows without a label or a
    key, and labels of no document, teach nothing; an empty label table leaves the
    fixed limits alone.  A null stratum is a stratum like any other.
    """
    stats = settle(text_statistics(docs.select(key, *keep, text, F.col(stratum).alias("_stratum")), key, text, (*keep, "_stratum"))
                   .withColumn("base_failed", base_failed()))
    marks = labels.filter(F.col(label).isNotNull()).select(key, (F.col(label) == 1).alias("_good"))
    passed = stats.filter(~F.col("base_failed"))
    cutoffs = risk_controlled_cutoffs(passed, passed.join(marks, key), "_stratum", "_good", key, max_false_rejection, error)
    judged = stats.join(cutoffs.withColumnRenamed("_stratum", "_of"), F.col("_stratum").eqNullSafe(F.col("_of")), "left")
    failed = F.array_compact(F.array(*[F.when(level > F.get("_cutoffs", F.lit(i)), F.lit(name))
                                       for i, (name, level) in enumerate(zip(RULES, _levels(), strict=True))]))
    return (judged.withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("_stratum", "_of", "_cutoffs"))
