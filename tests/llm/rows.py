"""Documents that several tests share. All texts are made up."""

SENTENCE = "the quick brown fox jumps over the lazy dog near the old stone bridge every single morning"
ODD_TEXTS = [None, "", "   ", "\n\n", "a", "Ünïcode ß ﬁ 日本 👍", "x" * 5000, "word " * 4000,
             "tab\there  two\r\nlines", SENTENCE, SENTENCE]


def documents(spark, texts, **extra):
    """Rows with ids from 0 and, by keyword, further columns of one value each."""
    rows = [(i, text, *extra.values()) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(
        f", {name} string" for name in extra))
