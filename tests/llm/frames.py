"""Small made-up documents, odd ones included, that the operators are compared with brute force on."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rnd: random.Random, n: int, words: int = 400) -> list[str]:
    return [f"w{int(rnd.random() ** 2 * words)}" for _ in range(n)]


def documents(spark, count: int = 60, seed: int = 1):
    """Prose with copies, near copies, shared passages, white space of all kinds, empty, null and long texts."""
    rnd = random.Random(seed)
    passage = prose(rnd, 45)
    texts: list[str | None] = [None, "", " \n\t ", "one", "É x y z", "word " * 70, " ".join(prose(rnd, 30_000))]
    for _ in range(count):
        words = prose(rnd, rnd.randint(5, 120))
        kind = rnd.randrange(5)
        if kind == 0:
            words[rnd.randrange(len(words)):0] = passage[rnd.randrange(15):]
        if kind == 1 and texts[-1]:
            words = texts[-1].split()
            words[rnd.randrange(len(words))] = "changed"
        texts.append(rnd.choice([" ", "  ", "\n"]).join(words) if kind != 2 else texts[rnd.randrange(len(texts))])
    rows = [(3 * i + 1, t, rnd.choice(["en", "de", None]), rnd.choice(["a", "b", None]), None if t is None else len(t)) for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    # A column that clashes with names the operators use themselves.
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS content", "'y' AS size", "'z' AS fingerprint").repartition(5)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
