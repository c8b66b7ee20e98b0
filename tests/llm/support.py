"""Small tables for the tests of the text operators."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, bits string, _key string"


def documents(spark, texts, langs=None, sources=None, ids=None):
    """A documents table; its last two columns have names that the operators use inside."""
    rows = [
        (
            i if ids is None else ids[i],
            t,
            langs[i] if langs else "en",
            sources[i] if sources else "a",
            None if t is None else len(t),
            "x",
            "y",
        )
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)
