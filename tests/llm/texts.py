"""Small texts for the tests, all made up: copies, near copies, odd signs, credentials and personal data that belong to nobody."""

from __future__ import annotations

import random

PARTS = ["a", "be", "the", "Ä", "日", "\U0001F600", " ", "  ", "\n", "\t", "\x1c", "1", "42", ".", ",", "-", "+", "@", ":", "=", "'s", "(", ")",
         "password=", "token: ", "AKIA", "ABCDEFGHIJKLMNOP", "deadbeef" * 3, "x@y.example", "10.0.0.7", "256.1.1.1",
         "4111 1111 1111 1111", "+1 (555) 010-9999", "<|endoftext|>"]


def odd_texts(n: int = 300, seed: int = 4) -> list[str | None]:
    rng = random.Random(seed)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 40))) for _ in range(n)]
    words = " ".join(rng.choice(["red", "green", "blue", "one", "two", "six", "sky"]) + str(rng.randint(0, 99)) for _ in range(400))
    near = [words.replace(" ", "  ", k) + f" end{k}" * k for k in range(12)]
    return [*made, *made[:20], *near, words, words.upper(), None, None, "", "", " \n ", "x" * 49, "x" * 50, "x" * 50, "ab" * 9000, "1" * 9000]


def table(spark, texts: list[str | None]):
    """Rows with ids out of order, a null source, and columns that share names with the operators' own."""
    rows = [(i * 7 % len(texts) if len(texts) % 7 else i, t, None if i % 5 == 0 else f"s{i % 3}", i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, kept string")
