"""Small invented documents for the tests, with the odd cases every operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, id long, part int, found string"
_PARTS = "th er on an re ti es ou ha ble sh ing".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(_PARTS) for _ in range(rng.randint(1, 4))) for _ in range(n))


def texts() -> list[str | None]:
    """Null, empty, blank and very short texts; copies, near copies and shared lines; one very long text."""
    rng = random.Random(11)
    lines = [sentence(rng, 9) for _ in range(8)]
    base = sentence(rng, 60).split()
    near = []
    for k in range(12):
        words = list(base)
        for _ in range(k // 2):
            words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    out = [None, "", " \n\t\n", "a", "One two", "one TWO", "x" * 3000, "a b " * 400, "é ß\u2009ñ 中文 🙂 " * 9, "####\n$$", *near, near[0], near[0]]
    for _ in range(14):
        own = [sentence(rng, rng.randint(1, 12)) for _ in range(5)]
        at = rng.randrange(5)
        out.append("\n".join(own[:at] + lines[rng.randrange(3) :][:4] + own[at:] + [""]))
    out.append("\n".join(sentence(rng, 12) for _ in range(900)))
    return out


def documents(spark, rows: list[str | None] | None = None):
    """The texts as a table with ids from 0, nulls in every other column and clashing names."""
    rows = texts() if rows is None else rows
    data = [(k, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"s{k % 2}", None, "h", -1, 3, None) for k, t in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def fold(text: str) -> str:
    """A-Z in lower case, nothing else."""
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
