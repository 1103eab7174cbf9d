"""Small tables with odd rows, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, spans int"


def prose(seed, words):
    """Made-up words in a fixed random order."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeilnorst") for _ in range(draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    """A table of documents from (doc_id, text) pairs, with columns that clash with inner names."""

    def build(pairs):
        rows = [
            (key, text, "en", f"src{n % 7}", None if text is None else len(text), "own", n)
            for n, (key, text) in enumerate(pairs)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long and repeated texts, with a tie and a repeated row."""
    long = prose(1, 30_000)
    same = prose(2, 80)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, long), (5, same), (6, same), (6, same), (None, same),
        (7, "a b c d e f g h i j " * 9), (8, "Zażółć gęślą jaźń 中文 😀 it's  fine\n\nyes"),
    ]
