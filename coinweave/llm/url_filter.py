"""Filters URLs by a rule list and, where it is silent, by gradient-boosted trees.

A rule is a host suffix and a path prefix; the longest that fits decides. The trees see lexical
features of the URL alone and are trained on the URLs that the rules decide.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.llm.batches import load, stored

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
LEXICAL = ("url_length", "host_length", "path_length", "host_labels", "path_depth", "digit_ratio", "hyphens", "entropy", "n_params",
           "query_length", "suffix_length", "domain_blocked", "subdomain_blocked")
# Host endings whose share of blocked labelled URLs is a feature: by feature, the number of labels.
ENDINGS = {"domain_blocked": 2, "subdomain_blocked": 3}
SAMPLE = 20_000  # most distinct labelled URLs that the trees are trained on
BLOCK_FROM = 0.8  # a page blocked wrongly is lost, one allowed wrongly can still be judged by its text
PRIOR_WEIGHT = 20


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does."""
    fits = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        suffix, slash, rest = rule.partition("/")
        match = ((host == suffix) | host.endswith(f".{suffix}")) & path.startswith(slash + rest)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fits = F.when(match, value) if fits is None else fits.when(match, value)
    return fits


def _entropy(text: Column) -> Column:
    """Bits a character of the characters of ``text``."""
    n = F.length(text)
    parts = F.transform(F.array_distinct(F.split(text, "")), lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n)
    return F.when(n > 0, F.aggregate(parts, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0))).otherwise(0.0)


def _lexical(df: DataFrame) -> DataFrame:
    """Adds the features that need nothing but the URL, all of them numbers."""
    url, host, path = F.coalesce(F.col("_url"), F.lit("")), F.col("_host"), F.col("_path")
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return df.withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path), "host_labels": count(host, r"\."),
        "path_depth": count(path, "/"), "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)), "hyphens": count(host, "-"),
        "entropy": _entropy(host), "n_params": F.when(query == "", 0).otherwise(count(query, "&") + 1), "query_length": F.length(query),
        "_suffix": F.substring_index(host, ".", -1)}).withColumn("suffix_length", F.length("_suffix"))


def _ending(labels: int) -> Column:
    return F.substring_index("_host", ".", -labels)


def ending_counts(labelled: DataFrame, labels: int) -> DataFrame:
    """(ending, blocked, n) of every ending among the labelled URLs, however rare."""
    return labelled.groupBy(_ending(labels).alias("ending")).agg(F.sum((F.col("_verdict") == "block").cast("long")).alias("blocked"), F.count(F.lit(1)).alias("n"))


def with_ending_shares(df: DataFrame, counts: dict[str, DataFrame], prior: float, own: Column | None = None) -> DataFrame:
    """Adds the smoothed share of blocked URLs of each ending, without the label ``own`` (1 for block) of the row itself.

    There may be as many endings as hosts, so Spark broadcasts them only if they are few.
    """
    for name, table in counts.items():
        blocked, n = F.coalesce("blocked", F.lit(0)), F.coalesce("n", F.lit(0))
        if own is not None:
            blocked, n = F.greatest(blocked - own, F.lit(0)), F.greatest(n - 1, F.lit(0))
        df = (df.withColumn("ending", _ending(ENDINGS[name])).join(table, "ending", "left")
              .withColumn(name, (blocked + PRIOR_WEIGHT * prior) / (n + PRIOR_WEIGHT)).drop("ending", "blocked", "n"))
    return df


def judge_urls(pages: DataFrame, url_col: str = "url", rules=RULES, sample: int = SAMPLE, block_from: float = BLOCK_FROM) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    Trained on at most about ``sample`` distinct URLs that a rule decides, picked by their hash.
    Top-level domains whose labelled URLs all have one verdict are left out, as they would teach nothing
    but the domain. Shares of blocked URLs by host ending are counted over all decided URLs and all
    endings. Without both verdicts among the rest, undecided URLs are allowed with a null score, as is every
    URL that is null or has no ``://``. Columns of the results' names are replaced.
    """
    made = ["host", "path", "rule", "verdict", "block_score"]
    kept = [c for c in pages.columns if c.lower() not in made]
    url = F.col(url_col)
    parsed = pages.select(*[F.col(f"`{c}`") for c in kept], url.alias("_url"), url_host(url).alias("_host"), url_path(url).alias("_path"))
    ruled = parsed.withColumn("_rule", longest_rule(F.col("_host"), F.col("_path"), rules))

    labelled = stored(ruled.where(F.col("_rule").isNotNull()).select("_url", "_host", "_path", F.col("_rule.verdict").alias("_verdict")).distinct(), "decided-urls")
    total = labelled.count()
    part = F.pmod(F.xxhash64("_url"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample / max(total, 1)))
    train = stored(_lexical(labelled.where(part)).withColumn("label", (F.col("_verdict") == "block").cast("double")), "labelled-urls")
    # At most as many suffixes as sampled URLs.
    stats = train.groupBy("_suffix").agg(F.avg("label").alias("share"), F.count(F.lit(1)).alias("n")).where("share > 0 AND share < 1")
    prior = stats.agg(F.sum(F.col("share") * F.col("n")) / F.sum("n")).first()[0]
    scored = ruled.withColumn("block_score", F.lit(None).cast("double"))
    if prior is not None:
        counts = {name: stored(ending_counts(labelled, labels), "host-endings") for name, labels in ENDINGS.items()}
        trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=1,
                              predictionCol="_prediction").setRawPredictionCol("_raw").setProbabilityCol("_probability")
        model = Pipeline(stages=[VectorAssembler(inputCols=list(LEXICAL), outputCol="_features"), trees]).fit(
            with_ending_shares(train.join(F.broadcast(stats.select("_suffix")), "_suffix", "left_semi"), counts, prior, F.col("label")))
        features = _lexical(with_ending_shares(ruled, counts, prior))
        scored = model.transform(features).withColumn("block_score", F.when(F.col("_host") != "", vector_to_array("_probability")[1]))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("block_score") >= block_from, "block").otherwise("allow"))
    return scored.select(*[F.col(f"`{c}`") for c in kept], F.col("_host").alias("host"), F.col("_path").alias("path"),
                         F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of each row of ``pages`` is allowed or blocked."""
    return judge_urls(load(spark, root, "pages", "page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "block_score")
