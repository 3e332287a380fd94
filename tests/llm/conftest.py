"""Small documents, made up for the tests, with the odd cases that every operator must take."""

import random

import pytest


@pytest.fixture(scope="session")
def rows():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["ba", "ko", "ré", "Ti", "nu", "so"]) for _ in range(draw.randint(1, 3)))
    text = lambda n: " ".join(word() + ("\n" if draw.random() < 0.1 else "") for _ in range(n))
    shared, base = text(30), text(120)
    texts = [None, "", " \n\t ", "one", "two words", base, base, base.replace(" ", "  ", 1), base + " more"]
    texts += [text(40) + " " + shared + " " + text(40) for _ in range(6)] + [shared + " " + shared]
    texts += ["ab ab ab ab " * 40, text(6000), "x" * 50_000, "a b c\na b c\n\na b c\nd e f\na b c\na b c\na b c"]
    return [(10 * i, t, f"s{i % 2}") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Three partitions, and columns whose names the operators use themselves."""
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    return table.selectExpr("*", "'kept' as _lines", "1 as n_lines_removed", "2 as toxicity")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
