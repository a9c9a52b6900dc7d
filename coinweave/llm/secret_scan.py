"""Finds credentials in texts and tells live-looking ones from widely copied examples.

Patterns propose candidates. The hash of each candidate's value is then counted over the whole corpus
by distinct repositories and owners: a value that many owners hold is a documentation example or test
fixture, one that stays with its owner looks live. Everything is column expressions; values leave the
text only as hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinweave.llm.batches import load, stored

MAX_OWNERS = 2  # values with more owners are copied examples
SALTS = 32  # parts into which the holders of one value are split when they are joined with its counts
LONGEST_KEY = 512  # longer unbroken runs are data, such as encoded images


@dataclass(frozen=True)
class Kind:
    """One kind of candidate. ``value`` is the group of the pattern that holds the secret itself.

    Matches of a ``certain`` kind are always reported, others only if the value looks live.
    """

    name: str
    pattern: str
    certain: bool
    value: int = 0


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2),
    Kind("access", r"AKIA[A-Z0-9]{16,}", True),
    Kind("hex", r"[0-9a-f]{24,}", True),
    # Prefixes that issuers give their tokens, signed web tokens, and private key blocks.
    Kind("issued", r"gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}"
                   r"|(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"
                   r"|-----BEGIN (?:[A-Z]{1,20} ){0,3}PRIVATE KEY-----[^-]{40,}", False),
    Kind("opaque", r"[A-Za-z0-9]{20,}", False),
)
OPAQUE = len(KINDS) - 1
SHORTEST_VALUE = 6
MIXED = r"(?:[0-9]+[A-Za-z]+){3}"  # digits and letters take turns, as in random keys but not in names


def _matches(text: Column, number: int) -> Column:
    """Matches of one kind in order, each with the length of the text since the one before.

    The pieces between matches give the positions, because the functions for matches return none.
    """
    kind = KINDS[number]
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value))

    def match(parts: Column, i: Column) -> Column:
        gap, whole, value = parts["0"], parts["1"], parts["2"]
        valid = F.length(value) >= SHORTEST_VALUE
        if number == OPAQUE:
            valid = F.when(F.length(value) <= LONGEST_KEY, value.rlike(MIXED)).otherwise(False)
        return F.struct(F.lit(number).alias("kind"), i.alias("i"), F.length(gap).alias("gap"), F.length(whole).alias("length"),
                        F.when(valid, F.unhex(F.sha2(value, 256))).alias("value"))

    # The last piece has no match after it.
    pieces = F.filter(F.arrays_zip(F.split(text, kind.pattern, -1), found, values), lambda parts: parts["1"].isNotNull())
    return F.when(text.rlike(kind.pattern), F.transform(pieces, match))


def find_secrets(docs: DataFrame, repository: str, owner: str, text_col: str = "text", max_owners: int = MAX_OWNERS) -> DataFrame:
    """``docs`` without the text, with ``secrets``: an array of (start, kind, end, repositories, owners, live).

    ``start`` and ``end`` count characters, the end is exclusive. ``repositories`` and ``owners`` say how
    many distinct ones hold the same value anywhere in ``docs``; ``live`` is true up to ``max_owners``
    owners. Candidates of an uncertain kind are reported only when live; opaque ones also give way to any
    other span that they overlap. Null and empty texts have no secrets. Repeated rows are documents of
    their own, and null repositories or owners count as one. A column ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [c for c in docs.columns if c != text_col and c.lower() != "secrets"]
    scanned = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept], F.lit(None).cast("int").alias("_")).alias("doc"),
        F.col(f"`{repository}`").alias("repository"), F.col(f"`{owner}`").alias("owner"), F.monotonically_increasing_id().alias("row"),
        F.flatten(F.array_compact(F.array(*[_matches(text, n) for n in range(len(KINDS))]))).alias("matches")), "secret-candidates")

    each = scanned.select("row", "repository", "owner", F.explode("matches").alias("m")).select("row", "repository", "owner", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    placed = (each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
              .where("value IS NOT NULL").select("row", "kind", "value", (F.col("end") - F.col("length")).alias("start"), "end"))

    holders = each.where("value IS NOT NULL").select("value", "owner", "repository").distinct()
    counts = (holders.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("value").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners")))
    salted = counts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    known = placed.withColumn("salt", F.pmod(F.hash("row"), F.lit(SALTS))).join(salted, ["value", "salt"]).withColumn("live", F.col("owners") <= max_owners)

    certain = F.col("kind").isin([n for n, k in enumerate(KINDS) if k.certain])
    reported = known.where(certain | F.col("live"))
    firm = F.col("kind") != OPAQUE
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    free = (F.coalesce(F.max(F.when(firm, F.col("end"))).over(before) <= F.col("start"), F.lit(True))
            & F.coalesce(F.min(F.when(firm, F.col("start"))).over(after) >= F.col("end"), F.lit(True)))
    spans = (reported.withColumn("free", free).where(firm | F.col("free")).groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "repositories", "owners", "live"))).alias("secrets")))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    named = F.transform("secrets", lambda s: s.withField("kind", F.get(names, s["kind"])))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,repositories:bigint,owners:bigint,live:boolean>>")
    return (scanned.select("row", "doc").join(spans, "row", "left")
            .select(*[F.col(f"doc.`{c}`") for c in kept], F.coalesce(named, none).alias("secrets")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Spans of credentials in every document, with counts and a digest of the certain ones.

    ``documents`` names no repositories, so each document counts as one and its source as the owner.
    """
    found = find_secrets(load(spark, root, "documents", "doc_id", "text", "source"), "doc_id", "source")
    certain = [k.name for k in KINDS if k.certain]

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[number(kind) for kind in certain],
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(certain))), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
