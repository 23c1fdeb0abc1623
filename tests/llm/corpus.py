"""Made-up corpora with odd rows."""

from orderscope.llm.storage import stored

LONG = "word " * 60_000
#: NULL, empty and blank texts, NULL and repeated ids, whole rows twice, a very long text.
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank"),
    (2, "The quick  brown fox jumps over the lazy dog near the river bank"),
    (2, "The quick  brown fox jumps over the lazy dog near the river bank"),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (6, LONG),
    (7, "Ünï©ödé <|endoftext|> 日本語 🙂\n\n  two  spaces ▁"),
    (7, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
]
ODD_COLUMNS = "doc_id long, text string, file string, row long, kept string, label string, fingerprint string"


def odd_docs(spark, texts=TEXTS):
    """Documents in files, with columns whose names the operators use themselves."""
    rows = [(doc_id, text, "f", 0, None, "x", "y") for doc_id, text in texts]
    return stored(spark.createDataFrame(rows, ODD_COLUMNS).repartition(3), "odd-docs")
