import random

import corpus_pipeline
from tests.llm.support import documents


def test_a_repeated_passage_of_over_fifty_words_goes(spark):
    rnd = random.Random(12)

    def text(words):  # made-up words of five letters
        return " ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(words))

    passage, own, clean = text(55), [text(80) for _ in range(4)], text(200)
    assert len(passage) < 400
    table = documents(spark, [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}\n{own[3]}", clean])
    rows = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, table, "").collect()}
    assert rows == {0: own[0] + own[1], 1: own[2] + own[3], 2: clean}
