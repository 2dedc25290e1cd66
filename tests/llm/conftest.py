import pytest

# Texts that tend to break text code: nothing at all, only separators, one word, other scripts, odd line ends, very long.
ODD_TEXTS = [
    None, "", "   ", "\n\n", "one", "One one ONE one", "a b c d e", "é ß 漢字 漢字 😀", "x y\u0085z\tq\r\nq", "." * 300,
    "word " * 40_000, "z" * 100_000, "same line\nsame line\n\nsame line \nend", "İstanbul K ſ \x00 nul",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each given twice, with a null id and columns whose names the operators use themselves."""
    rows = [(i, t, "en", 1.0, "x") for i, t in enumerate(ODD_TEXTS)] * 2 + [(None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, content string")
