import random
import re

from rows import documents, fold, sentence, texts

from pulsegrid.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(rows, items):
    windows = {}
    for name, text in items:
        words = WORD.findall(fold(text or ""))
        for k in range(max(1, len(words) - 12)) if words else ():
            windows.setdefault(tuple(words[k : k + 13]), set()).add(name or "")
    out = {}
    for k, text in enumerate(rows):
        words, hit, names = WORD.findall(fold(text or "")), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    names |= found
        out[k] = (len(words), len(hit), sorted(names))
    return out


def test_hits_equal_those_of_every_window(spark, monkeypatch):
    rng = random.Random(5)
    items = [(f"i{k}", sentence(rng, 13 + k)) for k in range(8)] + [("short", "Odd, little item"), ("dots", "..."), ("null", None), (None, sentence(rng, 20))]
    items += [("i3", items[0][1]), ("same", "a b " * 10)]
    rows = texts()
    for k, (_, text) in enumerate(items):
        words = (text or "").split()
        rows.append(sentence(rng, 30) + " " + " ".join(words[k % 3 :][:15]).upper() + ", " + sentence(rng, 5))
    bench = spark.createDataFrame(items, "item_id string, text string")
    expected = brute(rows, items)
    assert sum(hit > 0 for _, hit, _ in expected.values()) > 8
    for part_chars in (decontaminate.PART_CHARS, 300):  # in one part, and in several
        monkeypatch.setattr(decontaminate, "PART_CHARS", part_chars)
        found = decontaminate.contamination(documents(spark, rows), bench).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id string, text string")
    assert {r.n_hit for r in decontaminate.contamination(documents(spark), bench).collect()} == {0}
    assert decontaminate.contamination(documents(spark, []), bench).count() == 0
