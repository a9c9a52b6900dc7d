"""Quality rules with risk-controlled cutoffs.

Each rule measures one fault of a text as a share from 0 to 1 and rejects texts above its cutoff.
Cutoffs are chosen on labelled documents, per stratum (such as the language). An exact binomial
bound guarantees, at a stated confidence for all strata and rules together, that at most a stated
share of good documents is rejected. Everything is column expressions; no Python runs on the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinweave.llm.batches import load, stored

RULES = ("symbol_share", "duplicate_line_share", "repeated_word_share", "capital_share")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BINS = 1000  # cutoffs lie on this grid
BROADCAST_STRATA = 10_000
SPACE = r"[ \x09-\x0D]"


@dataclass(frozen=True)
class Risk:
    """At most ``false_rejections`` of the good documents of any stratum, at ``confidence``."""

    false_rejections: float = 0.02
    confidence: float = 0.95
    good_worth: float = 3.0  # a rejected good document weighs as much as so many rejected bad ones


def _repeated_words(words: Column, ordered: Column) -> Column:
    """Words inside the three-word windows whose hash has an equal neighbour in ``ordered``."""
    again = F.filter(ordered, lambda x, i: F.get(ordered, i - 1)["h"].eqNullSafe(x["h"]) | F.get(ordered, i + 1)["h"].eqNullSafe(x["h"]))
    starts = F.array_sort(F.transform(again, lambda x: x["i"]))
    none = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(starts, none, lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(3), at - s["last"])).alias("n")),
                       lambda s: s["n"])


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and the share of each rule.

    Words are runs of anything but ASCII white space. A null text has no words. Columns of the
    results' names are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *RULES]
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in made and c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Each step names what the next uses more than once, so that it is computed once.
    split = docs.select(*kept, text.alias("_text"), F.array_remove(F.split(text, f"{SPACE}+"), "").alias("_words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]")).alias("_lines"))
    w, n = F.col("_words"), F.size("_words")
    grams = F.when(n >= 3, F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    lengths = split.select(
        *kept, n.cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"\p{Lu}+", ""))).cast("long").alias("_capitals"),
        F.size("_lines").alias("_n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        w.alias("_words"), grams.alias("_grams"))
    repeats = F.size(F.array_distinct("_grams")) < F.size("_grams")
    ordered = lengths.withColumn("_ordered", F.when(repeats, F.array_sort(F.transform("_grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    counted = ordered.withColumn("n_repeat_words", F.coalesce(_repeated_words(w, F.col("_ordered")), F.lit(0)).cast("long"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).alias(dict(zip(
            ("n_symbols", "n_dup_lines", "n_repeat_words", "_capitals"), RULES))[part])

    return counted.select(*kept, *made[:5], share("n_symbols", "word_chars"), share("n_dup_lines", "_n_lines"),
                          share("n_repeat_words", "n_words"), share("_capitals", "word_chars"))


def base_failed() -> Column:
    """Texts too short or too repetitive to judge further."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _bin(rule: str) -> Column:
    return F.least(F.ceil(F.col(rule) * BINS), F.lit(BINS)).cast("int")


def allowed_rejections(n: Column, rate: float, error: Column) -> Column:
    """The most rejections among ``n`` good documents that still prove, by the exact binomial tail,
    a false rejection rate of at most ``rate`` with error probability ``error``; -1 if none do."""
    start = F.struct((n * F.log1p(F.lit(-rate))).alias("log_p"), F.lit(0.0).alias("tail"), F.lit(-1).cast("long").alias("most"))

    def step(s: Column, k: Column) -> Column:
        tail = s["tail"] + F.exp(s["log_p"])
        return F.struct((s["log_p"] + F.log(F.greatest(n - k, F.lit(1e-300)) / (k + 1)) + F.log(F.lit(rate / (1 - rate)))).alias("log_p"),
                        tail.alias("tail"), F.when(tail <= error, k).otherwise(s["most"]).alias("most"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * rate).cast("long")), start, step, lambda s: s["most"])


def choose_cutoffs(labelled: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """(stratum, rule, cutoff): texts whose share lies above ``cutoff``/1000 are rejected.

    ``labelled`` has ``stratum``, ``good`` (boolean) and the rules' shares. Counts per grid value are
    summed before they are shuffled, so a stratum with most of the rows costs no more than another.
    A stratum with too few good documents to prove the bound gets no cutoff. Among the cutoffs that
    keep the bound, the one that rejects most bad documents for the good ones it costs is chosen,
    and of equals the mildest.
    """
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _bin(r).alias("bin")) for r in RULES])).alias("r")
    counts = (labelled.where(F.col("good").isNotNull()).select("stratum", "good", rules).groupBy("stratum", "r.rule", "r.bin")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    above = Window.partitionBy("stratum", "rule").orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tests = counts.select("stratum", "rule").distinct().agg(F.count(F.lit(1)).alias("tests"))
    # Bonferroni: the error is shared among all tests, the false rejections among the rules.
    totals = (counts.groupBy("stratum", "rule").agg(F.sum("good").alias("n")).join(F.broadcast(tests))
              .withColumn("most", allowed_rejections(F.col("n"), risk.false_rejections / len(RULES), F.lit(1 - risk.confidence) / F.col("tests"))))
    gain = F.col("bad_above") - risk.good_worth * F.col("good_above")
    return (counts.withColumn("good_above", F.sum("good").over(above)).withColumn("bad_above", F.sum("bad").over(above))
            .join(totals.select(F.col("stratum").alias("_s"), F.col("rule").alias("_r"), "most"),
                  F.col("stratum").eqNullSafe(F.col("_s")) & (F.col("rule") == F.col("_r")))
            .where((F.col("good_above") <= F.col("most")) & (gain > 0) & (F.col("bin") > 0))
            .groupBy("stratum", "rule").agg(F.max_by(F.col("bin") - 1, F.struct(gain, "bin")).alias("cutoff")))


def _cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, id_col: str, label_col: str, risk: Risk) -> DataFrame:
    """One row per stratum with the cutoff of each rule, sent to all tasks if there are few strata."""
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg((F.min(label_col) > 0).alias("good"))
    labelled = (measured.where(~base_failed()).select(F.col(id_col).alias("_id"), F.col(stratum).cast("string").alias("stratum"), *RULES)
                .join(known, "_id"))
    wide = stored(choose_cutoffs(labelled, risk).groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))
                  .select(F.col("stratum").alias("_stratum"), *[F.col(r).alias(f"_{r}") for r in RULES]), "cutoffs")
    return F.broadcast(wide) if wide.count() <= BROADCAST_STRATA else wide


def _verdicts(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    rejected = F.lit(False)
    for r in RULES:
        rejected = rejected | F.coalesce(_bin(r) > F.col(f"_{r}"), F.lit(False))
    joined = measured.join(cutoffs, F.col(stratum).cast("string").eqNullSafe(F.col("_stratum")), "left")
    return (joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("_stratum", *[f"_{r}" for r in RULES]))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", text_col: str = "text", id_col: str = "doc_id",
          label_col: str = "quality", risk: Risk = Risk()) -> DataFrame:
    """``docs`` without the text, with its measures, ``base_failed`` and ``kept``.

    Texts are measured once; the narrow measures are written to the shared folder, joined with the
    labels to choose cutoffs, and then judged. A document with several labels is good only if all
    are 1; null labels are ignored. Without labels only the base rules reject. Rows with a null id
    or stratum are judged too (a null stratum is one of its own); repeated rows are judged alike.
    """
    measured = stored(text_measures(docs, text_col), "text-measures")
    return _verdicts(measured, _cutoffs(measured, labels, stratum, id_col, label_col, risk), stratum)


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", text_col: str = "text", id_col: str = "doc_id",
              label_col: str = "quality", risk: Risk = Risk()) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, whole and in the same columns.

    Measuring costs more than writing a text, so texts are measured once and written beside their
    measures; the verdicts then only filter what was written.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(id_col).alias("_doc"),
                        F.col(stratum).alias("_group"), F.col(text_col).alias("_measured"))
    measured = stored(text_measures(whole, "_measured"), "measured-texts")
    cutoffs = _cutoffs(measured, labels.select(F.col(id_col).alias("_doc"), label_col), "_group", "_doc", label_col, risk)
    return _verdicts(measured, cutoffs, "_group").where("kept").select("_row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures and the verdict for every document, with cutoffs per language."""
    docs = load(spark, root, "documents", "doc_id", "text", "lang")
    return judge(docs, load(spark, root, "labels", "doc_id", "quality")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *RULES)
