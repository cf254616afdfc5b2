"""Small invented texts with the odd cases every operation must handle."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, kept string, copied string, removed string, size string, hash string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "to", "mi", "re", "su", "lo", "na", "vé", "ch", "in"]
    out = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(w + (".\n" if i % 12 == 11 else " ") for i, w in enumerate(out))


def documents(spark, extra=()):
    """Null and empty texts, copies, near copies, a shared passage, a very long text, a null id, and columns whose names the operations use themselves."""
    passage = prose(99, 60)
    texts = {
        1: prose(1, 300),
        2: prose(1, 300),
        3: prose(1, 300).replace("ka", "KA").replace(" to ", " ta ", 2),
        4: prose(4, 80) + passage + prose(5, 80),
        5: prose(6, 70) + passage + prose(7, 90),
        6: None,
        7: "",
        8: " \n\t ",
        9: "one two",
        10: "one two",
        11: "a" * 3000,
        12: prose(12, 20_000),
        13: "🙂é " * 150,
        None: prose(20, 100),
    } | dict(extra)
    rows = [(i, t, None if i == 9 else f"s{(i or 0) % 3}", None, "x", "x", "x", "x", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA), {i: t or "" for i, t in texts.items()}


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
