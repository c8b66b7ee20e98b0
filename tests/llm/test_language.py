import random

import pandas as pd

from daybatch.llm import language
from tests.llm.support import documents

#: Made-up syllables of two invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["schön", "grz", "pft", "ück", "wro"]}


def text(rnd, lang, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randrange(1, 4))) for _ in range(words))


def corpus(spark):
    rnd = random.Random(7)
    langs = [rnd.choice(["aa", "bb"]) for _ in range(300)]
    texts = [text(rnd, lang, rnd.randrange(3, 200)) for lang in langs]
    odd = [None, "", " 123 !?", "카카", "qx " * 400]
    return documents(spark, texts + odd, langs + [None, "aa", None, None, None]), langs


def test_held_out_documents_are_recognised(spark):
    table, langs = corpus(spark)
    marked = language.held_out(table)
    model = language.fit(marked.filter("not held_out"))
    found = language.identify(marked, model)
    assert found.columns == [*marked.columns, "lang_pred", "score", "rejected"]
    rows = {r.doc_id: r for r in found.collect()}
    held = [i for i in range(300) if rows[i].held_out]
    assert 60 < len(held) < 140
    assert sum(rows[i].lang_pred == langs[i] for i in held) >= 0.98 * len(held)
    assert not any(rows[i].rejected for i in range(300))
    assert all(0 <= r.score <= 1 for r in rows.values())
    for i in (300, 301, 302):
        assert (rows[i].lang_pred, rows[i].score, rows[i].rejected) == ("und", 0.0, True)
    assert rows[303].lang_pred in ("aa", "bb")
    assert rows[304].lang_pred in ("aa", "bb") and rows[304].rejected


def test_only_recognised_documents_stay(spark):
    table, _ = corpus(spark)
    kept = language.in_known_languages(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(300), 303]


def test_without_labels_everything_is_unknown(spark):
    table = documents(spark, ["some words", None], [None, None])
    rows = language.identify(table, language.fit(table)).collect()
    assert [(r.lang_pred, r.rejected) for r in rows] == [("und", True)] * 2
    assert language.in_known_languages(documents(spark, [])).count() == 0


def test_predictions_do_not_depend_on_the_batch():
    rnd = random.Random(1)
    counts = [language.ngrams(text(rnd, lang, 50)) for lang in ("aa", "bb")]
    centroids = language._unit(pd.DataFrame(counts).to_numpy().astype(float))
    model = language.LanguageModel(language.np.ones(language.PLACES), ["aa", "bb"], centroids, language.np.zeros(16))
    texts = pd.Series([text(rnd, "bb" if i % 2 else "aa", 20) for i in range(600)])
    found = model.classify(texts)
    assert found.lang_pred.tolist() == ["bb" if i % 2 else "aa" for i in range(600)]
    assert found.score.round(6).tolist() == [round(model.classify(texts.iloc[[i]]).score[0], 6) for i in range(600)]
