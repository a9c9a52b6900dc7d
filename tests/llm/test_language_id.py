"""Profiles recognise held-out texts; texts without letters stay undetermined."""

import random

import numpy as np

from coinweave.llm.language_id import identify_language, language_profiles, trigrams_of

# Made-up languages: syllables that the texts below are drawn from.
SYLLABLES = {"aa": ["tion", "the", "ing", "er"], "bb": ["eau", "que", "ère", "oi"], "cc": ["schl", "ung", "über", "ich"]}


def text_in(lang, rng, words=12):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(1)
    train = [(text_in(lang, rng), lang) for lang in SYLLABLES for _ in range(40)] + [(None, "aa"), ("123", "dd"), ("x", None), ("", "bb")]
    profiles = language_profiles(spark.createDataFrame(train, "text string, lang string"), "text", "lang")
    assert list(profiles) == list(SYLLABLES)
    test = [(text_in(lang, rng).upper() + " 12,", lang, 1.0) for lang in SYLLABLES for _ in range(30)]
    odd = [(None, None, 0.0), ("", None, 0.0), ("42 %%% \n", None, 0.0), ("a", None, 0.0), ("é" * 300_000, None, 0.0), ("\U0001f600", None, 0.0)]
    got = identify_language(spark.createDataFrame(test + odd, "text string, lang string, score double"), profiles).collect()
    assert len(got) == len(test) + len(odd)
    assert np.mean([r.lang_pred == r.lang for r in got if r.lang]) > 0.98
    assert all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred == "und" for r in got if not r.lang] == [True, True, True, False, False, True]


def test_without_profiles_or_rows(spark):
    df = spark.createDataFrame([("some text",)], "text string")
    assert language_profiles(df.selectExpr("text", "cast(null as string) lang"), "text", "lang") == {}
    assert identify_language(df, {}).first().lang_pred == "und"
    assert identify_language(df.limit(0), {}).count() == 0


def test_trigrams_ignore_case_and_marks():
    assert trigrams_of("Ab, c!!").tolist() == trigrams_of("ab c").tolist()
    assert len(trigrams_of("ab c")) == 4
