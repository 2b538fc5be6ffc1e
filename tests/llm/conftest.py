import pytest

#: Invented texts: ordinary, copied, reworded, odd and empty ones.
SENTENCE = "the quick brown fox jumps over the lazy dog while seven tired owls watch from an old oak tree"
TEXTS = {
    0: SENTENCE, 1: SENTENCE, 2: SENTENCE + " tonight", 3: "Völlig anderer Text über Bäume, Äpfel und Straßen im Süden.",
    4: None, 5: "", 6: " \n\t ", 7: "one two", 8: "ONE\ttwo", 9: "?!", 10: "na " * 400, 11: "x" * 5000,
    12: "\n".join(["same line here"] * 4), 13: "début " + SENTENCE + " fin\r\nend",
}


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, ties, a repeated row and a column of another's name."""
    rows = [(i, text, "en" if i != 3 else "de", None if i == 7 else "s", 1) for i, text in TEXTS.items()]
    rows += [rows[2], (None, SENTENCE, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
