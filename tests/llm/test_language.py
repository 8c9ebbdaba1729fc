import random

import numpy as np

from fretekit.llm.language import drop_rejected, identify, predict, subwords, train

# syllables of three languages made up for the test
SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "enk", "ig", "oss"], "cc": ["çé", "eau", "ñi", "lo"]}


def made_up_texts(rng, n):
    rows = []
    for k in range(n):
        lang = rng.choice(sorted(SOUNDS))
        words = ["".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(15, 60))]
        rows.append((k, " ".join(words).capitalize() + ".", lang))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    rows = made_up_texts(rng, 700)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs.where("doc_id < 500"))
    assert model.languages == ["aa", "bb", "cc"]
    found = {r.doc_id: r for r in identify(docs.where("doc_id >= 500"), model).collect()}
    assert np.mean([found[k].lang_pred == lang for k, _, lang in rows[500:]]) > 0.97
    assert np.mean([found[k].rejected for k in found]) < 0.05 and all(0 <= r.score <= 1 for r in found.values())

    odd = spark.createDataFrame([(1, None, "x", 1.0), (2, "", "x", 1.0), (3, "12 -- 4!", "x", 1.0), (None, rows[0][1], "x", 1.0),
                                 (5, rows[1][1] * 3000, None, 1.0), (5, rows[1][1] * 3000, None, 1.0)],
                                "doc_id long, text string, lang_pred string, score double")
    got = identify(odd, model).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in got[:3]] == [("und", 0.0, True)] * 3
    assert got[3].lang_pred == rows[0][2] and got[4] == got[5] and got[4].lang_pred == rows[1][2]
    kept = drop_rejected(odd, model)
    assert kept.columns == odd.columns and [r.doc_id for r in kept.collect()] == [None, 5, 5]
    assert identify(odd.limit(0), model).count() == 0


def test_without_labels_every_text_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify(docs, train(docs)).first().lang_pred == "und"


def test_subwords_do_not_depend_on_neighbouring_texts():
    texts = ["Été abc", None, "", "x1y", "ab\ncd"]
    found, starts = subwords(texts)
    for k, text in enumerate(texts):
        alone, ends = subwords([text])
        assert (found[starts[k]:starts[k + 1]] == alone).all() and len(alone) == ends[1]


def test_languages_left_out_of_training_and_noise_are_rejected(spark):
    rng = random.Random(5)
    rows = made_up_texts(rng, 900)
    for left_out in sorted(SOUNDS):
        known = [r for r in rows if r[2] != left_out]
        model = train(spark.createDataFrame(known[:400], "doc_id long, text string, lang string"))
        assert model.least_score > 0
        noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)) for _ in range(100)]  # made up for the test
        assert np.mean(predict(model, [t for _, t, lang in rows if lang == left_out])[2]) > 0.95
        assert np.mean(predict(model, noise)[2]) > 0.95
        assert np.mean(predict(model, [t for _, t, _ in known[400:]])[2]) < 0.05
