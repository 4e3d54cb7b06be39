"""Small documents that the tests build, odd ones among them."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text): all texts are made up for the tests."""
    rng = random.Random(3)
    words = ["the", "Of", "river", "stone", "é", "naïve", "42", "blue-green", "x", "wind", "THE", "Zoë",
             "again", "morning", "</s>", "<|endoftext|>", "don't", "..."]
    passage = " ".join(rng.choice(words) for _ in range(60))
    license_line = "This text may be copied freely. "
    texts = []
    for i in range(60):
        body = " ".join(rng.choice(words) for _ in range(rng.randint(1, 120)))
        if i % 5 == 0:
            body = body[:rng.randint(0, len(body))] + passage + body[-30:]
        if i % 4 == 0:
            body += "\n  " + (license_line.upper() if i % 8 else license_line) + "\t\n\n" + body[:40]
        texts.append(body)
    texts += [texts[5], texts[5], texts[7] + "!", "ab" * 400, None, "", " \n\t ", "² 42 \U0001f600", "a",
              " ".join(rng.choice(words) for _ in range(30_000)), "\n" * 50, "!?;", "no\x00nul   line\x85"]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
