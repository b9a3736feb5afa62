"""Invented documents for the text operators: copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"


def documents(seed: int = 1, size: int = 60) -> list[tuple[int, str | None]]:
    """(doc_id, text): random prose with exact and near copies, shared passages, and empty, blank and null texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)] + ["Été", "naïve", "don't", "x-1", "日本"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(40) for _ in range(3)]
    lines = ["\n".join(prose(8) for _ in range(12)) for _ in range(2)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", "A" * 3000, "\u0000 nul and ퟿ edge"]
    while len(texts) < size:
        kind = rng.random()
        text = prose(rng.randint(5, 120))
        if kind < 0.2:
            text = next(t for t in rng.sample(texts, len(texts)) if t)
        elif kind < 0.4:
            text = f"{text} {rng.choice(passages)} {prose(9)}"
        elif kind < 0.55:
            text = f"{text}\n{rng.choice(lines)}\n{prose(6)}"
        elif kind < 0.7:
            old = next(t for t in rng.sample(texts, len(texts)) if t and len(t) > 20).split(" ")
            old[len(old) // 2] = "CHANGED"
            text = " ".join(old)
        texts.append(text)
    ids = rng.sample(range(10 * size), size)
    return list(zip(ids, texts))


def table(spark, rows):
    """A documents table with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 0.5, "k") for i, t in rows], SCHEMA)


def results(df) -> dict:
    """doc_id -> the row's other columns as a dict; ids must be unique."""
    found = {r["doc_id"]: r.asDict() for r in df.collect()}
    return found
