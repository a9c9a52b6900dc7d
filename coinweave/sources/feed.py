"""The raw block feed: one fetched block per row, its JSON text in ``body``.

JSON is parsed with a declared schema (never inferred). Amounts are read as wide decimals from
either JSON numbers or decimal strings and rounded half-even to 8 places later, at unfolding.
A line is valid when it parses as one JSON object holding every required field; invalid lines
are quarantined with a reason and the first missing field, never ingested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinweave.functions.exprs import RAW_MONEY

S, L_, I_, D_, B_ = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCRIPT = _struct(("asm", S), ("desc", S), ("hex", S), ("address", S), ("type", S))
VIN = _struct(("coinbase", S), ("txid", S), ("vout", L_), ("scriptSig", _struct(("asm", S), ("hex", S))),
              ("txinwitness", T.ArrayType(S)),
              ("prevout", _struct(("generated", B_), ("height", L_), ("value", RAW_MONEY), ("scriptPubKey", SCRIPT))),
              ("sequence", L_))
VOUT = _struct(("value", RAW_MONEY), ("n", L_), ("scriptPubKey", SCRIPT))
TX = _struct(("txid", S), ("hash", S), ("version", I_), ("size", L_), ("vsize", L_), ("weight", L_),
             ("locktime", L_), ("vin", T.ArrayType(VIN)), ("vout", T.ArrayType(VOUT)), ("fee", RAW_MONEY), ("hex", S))
HEADER_FIELDS = [("hash", S), ("confirmations", L_), ("height", L_), ("version", I_), ("versionHex", S),
                 ("merkleroot", S), ("time", L_), ("mediantime", L_), ("nonce", L_), ("bits", S), ("target", S),
                 ("difficulty", D_), ("chainwork", S), ("nTx", L_), ("previousblockhash", S),
                 ("nextblockhash", S), ("strippedsize", L_), ("size", L_), ("weight", L_)]
CORRUPT = "_corrupt_record"
BLOCK = _struct(*HEADER_FIELDS, ("tx", T.ArrayType(TX)), (CORRUPT, S))

# Required fields of a block, a transaction and an output, in the order they are checked.
REQUIRED_BLOCK = ["hash", "height", "time", "mediantime", "confirmations", "version", "versionHex",
                  "merkleroot", "nonce", "bits", "difficulty", "chainwork", "nTx", "strippedsize", "size",
                  "weight", "tx"]
REQUIRED_TX = ["txid", "hash", "version", "size", "vsize", "weight", "locktime", "vin", "vout", "hex"]
REQUIRED_VOUT = ["value", "n"]

FEED_SCHEMA = T.StructType([T.StructField("fetch_id", L_), T.StructField("fetched_at", T.TimestampType()),
                            T.StructField("body", S)])


def _missing_field_sql() -> str:
    """SQL text naming the first absent (or JSON null) required field of parsed block ``b``;
    ``coalesce`` stops at the first hit, so later checks are not evaluated."""
    cases = [f"CASE WHEN b.`{f}` IS NULL THEN '{f}' END" for f in REQUIRED_BLOCK]
    cases += [f"CASE WHEN exists(b.tx, x -> x IS NULL OR x.`{f}` IS NULL) THEN 'tx.{f}' END" for f in REQUIRED_TX]
    cases += [f"CASE WHEN exists(b.tx, x -> exists(x.vout, o -> o IS NULL OR o.`{f}` IS NULL)) THEN 'vout.{f}' END"
              for f in REQUIRED_VOUT]
    return "coalesce(" + ", ".join(cases) + ")"


MISSING_FIELD_SQL = _missing_field_sql()


def parse_feed(feed: DataFrame) -> DataFrame:
    """fetch_id, fetched_at, ``b`` (the parsed block), ``reason`` and ``missing_field``.

    reason is null for a valid line, 'unparsable' when the body is not one complete JSON
    object, else 'missing_field' naming the first absent (or JSON null) required field.
    """
    # The parser stops at the end of the first value. Wrapped like this, a body with anything after its
    # object breaks the outer object or hides its end. Further members that the outer object would absorb
    # make the body more than one element of an array.
    whole = T.StructType([T.StructField("block", BLOCK), T.StructField("end", T.IntegerType()), T.StructField(CORRUPT, S)])
    b = F.from_json(F.concat(F.lit('{"block":'), "body", F.lit(',"end":1}')), whole,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    # The one-element generator keeps the parsed block an attribute: filters on the validity
    # columns derived from it are then not rewritten into repeated JSON parses of the body.
    single = F.coalesce(F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1, F.lit(False))
    p = (feed.select("fetch_id", "fetched_at", single.alias("_single"), F.explode(F.array(b)).alias("w"))
         .selectExpr("fetch_id", "fetched_at", "w.block AS b", f"w.end IS NULL OR w.{CORRUPT} IS NOT NULL OR NOT _single AS _broken"))
    # The first missing field comes out of a generator as well, so it is evaluated once per
    # line and filters on validity stay small tests over attributes.
    m = p.selectExpr("fetch_id", "fetched_at", f"inline(array(struct(b AS b, _broken AS _broken, {MISSING_FIELD_SQL} AS _missing)))")
    unparsable = "(b IS NULL OR _broken)"
    return m.selectExpr(
        "fetch_id", "fetched_at", "b",
        f"CASE WHEN {unparsable} THEN 'unparsable' WHEN _missing IS NOT NULL THEN 'missing_field' END AS reason",
        f"CASE WHEN {unparsable} THEN CAST(NULL AS STRING) ELSE _missing END AS missing_field")


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("fetch_id", "fetched_at", "reason", "missing_field")


def feed_blocks(parsed: DataFrame) -> DataFrame:
    """Valid lines, one per block hash: the latest fetched_at, then the highest fetch_id.

    Returns the parsed block's fields as top-level columns plus fetch_id and fetched_at.
    """
    ok = parsed.where(F.col("reason").isNull())
    # Pick the winning fetch per hash on the narrow key columns, then keep those fetches: the
    # large parsed blocks are never sorted or shuffled for the choice (the winner list is one
    # row per block; adaptive execution broadcasts it when its measured size is small).
    winners = (ok.select(F.col("b.hash").alias("_h"), "fetched_at", "fetch_id")
                 .groupBy("_h").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_w"))
                 .select(F.col("_w.fetch_id").alias("fetch_id")))
    one = ok.join(winners, "fetch_id", "left_semi")
    return one.select("fetch_id", "fetched_at", *[F.col(f"b.{n}").alias(n) for n, _ in HEADER_FIELDS], F.col("b.tx").alias("tx"))
