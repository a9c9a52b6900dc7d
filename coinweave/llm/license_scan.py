"""Finds licence texts and notices by the Dice coefficient over word bigrams.

Each line of a document, the document as a whole and every passage inside it are compared with the
templates. Two texts with a and b distinct bigrams can reach a coefficient t only if they share
b*t/(2-t) of them, so a document with none of a template's b - b*t/(2-t) + 1 longest bigrams cannot
hold it; most documents are dropped by that. Shared bigrams are found by an equality join. A passage
is where they lie densely enough. Everything is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.llm.batches import load, stored
from coinweave.llm.license_templates import all_templates

THRESHOLD = 0.8
WHOLE = -1


def _normal(text: Column) -> Column:
    """Lower case, with one space for whatever is neither letter, digit nor line end."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _starts(words: Column) -> Column:
    """Where the bigrams of a text of two words or more begin."""
    return F.sequence(F.lit(0), F.size(words) - 2)


def _bigram(words: Column, i: Column) -> Column:
    return F.xxhash64(F.get(words, i), F.get(words, i + 1))


def _bigrams(words: Column) -> Column:
    """Hashes of the distinct word bigrams of a text of two words or more."""
    return F.array_distinct(F.transform(_starts(words), lambda i: _bigram(words, i)))


def template_bigrams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """(template, license, size, bigram, chars) of the given (license, text) pairs."""
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(key).alias("license"), F.lit(text).alias("text"))
                     for i, (key, text) in enumerate(templates)])
    words = F.array_remove(F.split(_normal(F.col("t.text")), r"[ \n]+"), "")
    split = spark.range(1).select(F.explode(rows).alias("t")).select("t.template", "t.license", words.alias("words"))
    pair = lambda i: F.struct(_bigram(F.col("words"), i).alias("bigram"), (F.length(F.get("words", i)) + F.length(F.get("words", i + 1))).alias("chars"))
    found = split.select("template", "license", F.when(F.size("words") >= 2, F.array_distinct(F.transform(_starts(F.col("words")), pair))).alias("bigrams"))
    # A template of one word keeps one row without a bigram, which joins nothing.
    return found.select("template", "license", F.size("bigrams").alias("size"), F.inline_outer("bigrams"))


def _needed(known: DataFrame, threshold: float) -> list[int]:
    """Bigrams of which every text that matches a template has at least one."""
    by_template: dict[int, list[tuple[int, int]]] = {}
    for r in known.where("bigram IS NOT NULL").select("template", "chars", "bigram").collect():
        by_template.setdefault(r.template, []).append((-r.chars, r.bigram))
    # The longest are the rarest in other texts.
    return sorted({x for pairs in by_template.values()
                   for _, x in sorted(pairs)[: len(pairs) - math.ceil(len(pairs) * threshold / (2 - threshold) - 1e-9) + 1]})


def _dense(hits: Column, size: Column, threshold: float) -> Column:
    """Stretches (start, end) of ``hits``, in order of ``at``, that may hold a match of ``size`` bigrams.

    A shared bigram adds 2 - threshold and any other takes threshold. A stretch ends when the sum falls
    below 0, or by more than the bigrams that a match can have beside the template's.
    """
    begin = F.struct(F.lit(0).alias("start"), F.lit(0).alias("last"), F.lit(-1.0).alias("sum"), F.lit(0.0).alias("top"), F.lit(0).alias("end"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def closed(s: Column) -> Column:
        return F.when(s["top"] >= threshold * size - 1e-9, F.concat(s["found"], F.array(F.struct(s["start"], s["end"])))).otherwise(s["found"])

    def step(s: Column, hit: Column) -> Column:
        left = s["sum"] - threshold * (hit["at"] - s["last"] - 1)
        fresh = (left < 0) | (left < s["top"] - 2 * (1 - threshold) * size - 1e-9)
        total = F.when(fresh, 0.0).otherwise(left) + 2 - threshold
        higher = fresh | (total > s["top"])
        return F.struct(F.when(fresh, hit["at"]).otherwise(s["start"]).alias("start"), hit["at"].alias("last"), total.alias("sum"),
                        F.when(higher, total).otherwise(s["top"]).alias("top"), F.when(higher, hit["at"]).otherwise(s["end"]).alias("end"),
                        F.when(fresh, closed(s)).otherwise(s["found"]).alias("found"))

    return F.aggregate(hits, begin, step, closed)


def _best_edge(hits: Column, size: Column) -> Column:
    """(score, at): how far from the first of ``hits`` a passage has to reach for the greatest coefficient.

    A passage counts as at least as long as the template, so the common start of a notice is no match.
    """
    begin = F.struct(F.array().cast("array<bigint>").alias("seen"), F.lit(0).alias("n"), F.lit(0).alias("first"), F.lit(0.0).alias("score"), F.lit(0).alias("at"))

    def step(s: Column, hit: Column) -> Column:
        seen = F.when(F.array_contains(s["seen"], hit["bigram"]), s["seen"]).otherwise(F.concat(s["seen"], F.array(hit["bigram"])))
        return F.struct(seen.alias("seen"), (s["n"] + 1).alias("n"), F.when(s["n"] == 0, hit["at"]).otherwise(s["first"]).alias("first"), s["score"].alias("score"), s["at"].alias("at"), hit["at"].alias("now"))

    def judged(s: Column) -> Column:
        others = F.abs(s["now"] - s["first"]) + 1 - s["n"]
        score = 2.0 * F.size(s["seen"]) / (F.greatest(F.size(s["seen"]) + others, size) + size)
        better = score > s["score"]
        return F.struct(s["seen"].alias("seen"), s["n"].alias("n"), s["first"].alias("first"), F.when(better, score).otherwise(s["score"]).alias("score"),
                        F.when(better, s["now"]).otherwise(s["at"]).alias("at"))

    # The inner list of one element names the step's result, which would otherwise be computed for each use.
    return F.aggregate(hits, begin, lambda s, hit: F.get(F.transform(F.array(step(s, hit)), judged), F.lit(0)),
                       lambda s: F.struct(s["score"].alias("score"), s["at"].alias("at")))


def _passages(lines: DataFrame, known: DataFrame, id_col: str, threshold: float) -> DataFrame:
    """(id, line, last_line, license, score) of the passages that match a template.

    Of passages that overlap, the one that shares most bigrams with its template stays. Copies of one
    template less than half its length apart are one passage.
    """
    placed = F.flatten(F.transform("_lines", lambda text, i: F.transform(F.array_remove(F.split(text, " +"), ""),
                                                                         lambda w: F.struct(w.alias("word"), i.alias("line")))))
    words = lines.select(id_col, F.xxhash64("_lines").alias("_text"), placed.alias("_words"))
    pair = lambda i: F.struct(F.xxhash64(F.get("_words", i)["word"], F.get("_words", i + 1)["word"]).alias("bigram"),
                              F.get("_words", i)["line"].alias("line"), F.get("_words", i + 1)["line"].alias("last_line"))
    pairs = words.select(id_col, "_text", F.posexplode(F.when(F.size("_words") >= 2, F.transform(_starts(F.col("_words")), pair))).alias("at", "_pair"))
    hits = (pairs.select(id_col, "_text", "at", "_pair.*").join(F.broadcast(known), "bigram")
            .groupBy(id_col, "_text", "template", "license", "size")
            .agg(F.array_sort(F.collect_set(F.struct("at", "line", "last_line", "bigram"))).alias("hits"))
            .where(F.size(F.array_distinct("hits.bigram")) >= F.col("size") * threshold - 1e-9))
    dense = hits.withColumn("p", F.explode(_dense(F.col("hits"), F.col("size"), threshold)))
    inside = dense.withColumn("hits", F.filter("hits", lambda h: h["at"].between(F.col("p.start"), F.col("p.end"))))
    # What comes before a match can be dense too, so both ends are set by the coefficient. Each is made by
    # explode, as the optimizer would otherwise move it into the filter and compute it for every element.
    begun = inside.withColumn("from", F.explode(F.array(_best_edge(F.reverse("hits"), F.col("size")))))
    rest = begun.withColumn("hits", F.filter("hits", lambda h: h["at"] >= F.col("from.at")))
    ended = rest.withColumn("edge", F.explode(F.array(_best_edge(F.col("hits"), F.col("size")))))
    whole = ended.where(F.col("edge.score") >= threshold).withColumn("hits", F.filter("hits", lambda h: h["at"] <= F.col("edge.at")))
    scored = whole.select("*", F.size(F.array_distinct("hits.bigram")).alias("n"), F.col("edge.score").alias("score"))
    found = F.struct((-F.col("n")).alias("rank"), (-F.col("score")).alias("loss"), "template", F.col("from.at").alias("start"), F.col("edge.at").alias("end"),
                     F.get("hits.line", F.lit(0)).alias("line"), F.element_at("hits.last_line", -1).alias("last_line"), "license", "score")
    ranked = scored.groupBy(id_col, "_text").agg(F.array_sort(F.collect_list(found)).alias("found"))
    apart = lambda kept, x: ~F.exists(kept, lambda k: (k["start"] <= x["end"]) & (x["start"] <= k["end"]))
    kept = F.aggregate("found", F.slice("found", 1, 0), lambda kept, x: F.when(apart(kept, x), F.concat(kept, F.array(x))).otherwise(kept))
    return ranked.select(id_col, F.explode(kept).alias("p")).select(id_col, "p.line", "p.last_line", "p.license", "p.score")


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]], id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """(id, line, license, score): where a licence text or notice reaches ``threshold``.

    ``line`` counts from 0; -1 is the document as a whole, reported only if it has several lines. Each
    line as a whole is reported with its best licence; ties go to the first template. A passage inside
    a line or across lines is reported at its first line, unless one of its lines or the whole document
    already is for the same licence. Null and empty texts, and texts of fewer than two words, match
    nothing. Repeated rows are reported once, null ids like others; other columns are ignored. The
    templates are a fixed list in the code, hence small enough to send to every task.
    """
    known = stored(template_bigrams(docs.sparkSession, templates), "licence-templates")
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    least, most = known.agg(F.coalesce(F.min(F.when(F.col("size") > 0, F.col("size"))), F.lit(1)) * low, F.coalesce(F.max("size"), F.lit(0)) * high).first()
    needed = F.lit(_needed(known, threshold)).cast("array<bigint>")
    known = known.drop("chars")
    text = docs.select(F.col(id_col), _normal(F.col(text_col)).alias("_text"))
    words = text.select(id_col, "_text", F.array_remove(F.split("_text", r"[ \n]+"), "").alias("_words"))
    held = F.when(F.size("_words") >= 2, F.arrays_overlap(F.transform(_starts(F.col("_words")), lambda i: _bigram(F.col("_words"), i)), needed))
    # Not a filter, for it would split the text anew for every bigram.
    lines = stored(words.select(id_col, F.explode(F.when(held, F.array(F.split("_text", "\n")))).alias("_lines")), "licence-candidates")
    whole = F.when(F.size("_lines") > 1, F.array_join("_lines", " ")).otherwise("")
    units = lines.select(id_col, F.posexplode_outer(F.concat(F.array(whole), "_lines")).alias("_place", "_text"))
    words = units.select(id_col, (F.col("_place") - 1).alias("line"), F.array_remove(F.split("_text", " +"), "").alias("_words"))
    # Sizes are tested inside expressions, not by filters: a filter would be moved below the steps
    # above and compute them anew for every bigram. A size that is never null needs no null filter.
    bigrams = words.select(id_col, "line", F.when(F.size("_words") > F.greatest(F.lit(1.0), F.lit(least)), _bigrams(F.col("_words"))).alias("_bigrams"))
    fitting = bigrams.select(id_col, "line", F.coalesce(F.size("_bigrams"), F.lit(0)).alias("_size"),
                             F.explode_outer(F.when(F.size("_bigrams").between(least, most), F.col("_bigrams"))).alias("bigram"))
    shared = (fitting.join(F.broadcast(known), "bigram")
              .where(F.col("_size").between(F.col("size") * low, F.col("size") * high))
              .groupBy(id_col, "line", "_size", "template", "license", "size").agg(F.countDistinct("bigram").alias("n")))
    score = 2 * F.col("n") / (F.col("_size") + F.col("size"))
    units = stored(shared.withColumn("score", score).where(F.col("score") >= threshold)
                   .groupBy(id_col, "line").agg(F.max_by(F.struct("license", "score"), F.struct("score", -F.col("template"))).alias("best"))
                   .select(id_col, "line", "best.license", "best.score"), "licence-lines")
    passages, seen = _passages(lines, known, id_col, threshold).alias("p"), units.alias("u")
    same = (F.col(f"p.{id_col}").eqNullSafe(F.col(f"u.{id_col}")) & (F.col("p.license") == F.col("u.license"))
            & ((F.col("u.line") == WHOLE) | F.col("u.line").between(F.col("p.line"), F.col("p.last_line"))))
    more = passages.join(seen, same, "left_anti").groupBy(id_col, "line", "license").agg(F.max("score").alias("score"))
    return units.unionByName(more)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence text and notice in ``documents``."""
    return scan_licenses(load(spark, root, "documents", "doc_id", "text"), all_templates())
