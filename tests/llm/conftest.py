import random

import pytest

#: Texts made up for the tests: copies, near copies, repeated lines, white space of all kinds and no words at all.
ODD_TEXTS = [None, "", " \t\n", "a", "Zwei Wörter", "a\vb\fc\rd", "▁ sign\n\n\ntail ", "😀 " * 40, "x" * 5000, "same line here\n" * 9]


def made_up_texts(seed: int = 5, n: int = 60) -> list[str | None]:
    draw = random.Random(seed)
    words = ["the", "of", "The", "and,", "über", "tion", "été", "in.", "was", "on"]
    base = [" ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(draw.randrange(5, 120))) for _ in range(n // 3)]
    texts = list(base)
    for text in base:
        part = text.split(" ")
        part[draw.randrange(len(part))] = "changed"
        texts.append(" ".join(part))
        texts.append(text if draw.random() < 0.3 else "\n".join([text, draw.choice(base), "one end\ntwo end\nthree end"]))
    return texts + ODD_TEXTS


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with clashing extra columns; ids run from 0."""
    rows = [(i, x, i, True, "extra") for i, x in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, kept boolean, id string")


@pytest.fixture(scope="session")
def awkward(spark):
    """Repeated rows, a repeated id with another text, and rows without an id."""
    rows = [(1, "a b c d e f g " * 9), (1, "a b c d e f g " * 9), (1, "other words"), (None, "a b c d e f g " * 9), (None, None), (-5, "")]
    return spark.createDataFrame(rows, "doc_id long, text string")
