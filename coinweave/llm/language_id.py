"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram is bound from its letters: the vectors are
rotated by their position and multiplied. A text is the bundle (sum) of its trigrams, a language the
bundle of its texts, and a text gets the language with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from coinweave.llm.batches import append_columns, load

DIMENSIONS = 1024
LETTERS = 64
UNDETERMINED = "und"


@cache
def _letter_codes() -> np.ndarray:
    """Code of each character: 0 for what is no letter, 1-26 for a-z, up to 63 for other letters."""
    codes = np.zeros(0x110000, dtype=np.uint8)
    for c in range(0x80, 0x110000):
        if chr(c).isalpha():
            codes[c] = 27 + c % 37
    for c in range(26):
        codes[ord("a") + c] = codes[ord("A") + c] = c + 1
    return codes


@cache
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), size=(LETTERS, DIMENSIONS))


def _vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bound vectors of trigram codes."""
    a = _letter_vectors()
    return a[trigrams >> 12] * np.roll(a, 1, axis=1)[(trigrams >> 6) & 63] * np.roll(a, 2, axis=1)[trigrams & 63]


def trigrams_of(text: str | None) -> np.ndarray:
    """Codes of the letter trigrams of a text, word borders included; empty if it has no letter."""
    if not text:
        return np.zeros(0, dtype=np.int32)
    codes = _letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")].astype(np.int32)
    codes = codes[(codes[1:] | codes[:-1]).nonzero()[0]] if len(codes) > 1 else codes
    codes = np.append(codes, 0)
    if not codes.any():
        return np.zeros(0, dtype=np.int32)
    found = (codes[:-2] << 12) | (codes[1:-1] << 6) | codes[2:]
    return found if len(found) else codes[:0]


def bundle(trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the trigrams' vectors, in parts of bounded memory."""
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for i in range(0, len(trigrams), 4096):
        total += counts[i : i + 4096].astype(np.float32) @ _vectors(trigrams[i : i + 4096]).astype(np.float32)
    return total


def language_profiles(labelled: DataFrame, text_col: str, lang_col: str) -> dict[str, np.ndarray]:
    """One unit vector per language, bundled from all whole texts with a language.

    Each task sums its own texts; what is shuffled and returned is one row per language and task,
    then one per language.
    """
    source = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in parts:
            for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if lang not in counts:
                    counts[lang] = np.zeros(LETTERS**3, dtype=np.int64)
                found, n = np.unique(trigrams_of(text), return_counts=True)
                counts[lang][found] += n
        for lang, n in counts.items():
            used = n.nonzero()[0]
            yield pa.RecordBatch.from_pydict({"lang": [lang], "profile": [bundle(used, n[used]).astype(float).tolist()]})

    sums = source.mapInArrow(run, "lang string, profile array<double>")
    at = F.posexplode("profile").alias("i", "x")
    rows = (sums.select("lang", at).groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("profile")).collect())
    found = {r["lang"]: np.array([p["x"] for p in r["profile"]]) for r in rows}
    return {lang: x / n for lang, x in sorted(found.items()) if (n := np.linalg.norm(x)) > 0}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language (0 at least).

    A text that is null or has no letter gets ``und`` and 0, as does every text if there are no
    profiles. Ties go to the language first in order. Columns of the results' names are replaced.
    """
    names = list(profiles)
    matrix = np.array(list(profiles.values()), dtype=np.float32).reshape(len(names), DIMENSIONS)

    def compute():
        def one(text: str | None) -> tuple[str, float]:
            found = trigrams_of(text)
            if not len(found) or not names:
                return UNDETERMINED, 0.0
            vector = bundle(*np.unique(found, return_counts=True))
            cosines = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
            best = int(cosines.argmax())
            return names[best], min(1.0, max(0.0, float(cosines[best])))

        return lambda texts: [list(x) for x in zip(*map(one, texts))] if texts else [[], []]

    new = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return append_columns(docs, [text_col], new, compute)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    The quarter with crc32(doc_id) mod 4 = 2 is held out, so that accuracy can be measured on it.
    """
    docs = load(spark, root, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = language_profiles(docs.where(~held_out), "text", "lang")
    return identify_language(docs.select("doc_id", "text"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
