import random
import re
from collections import Counter, defaultdict

from rows import documents, texts

from pulsegrid.llm import line_frequency


def measures(text):
    words, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    many = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if many[run] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_measures_equal_a_plain_count(spark):
    rows = [*texts(), "a b c\na b c\n a b c\n\n\n", "x\r\nx\r\n"]
    found = {r.doc_id: r for r in line_frequency.judge_quality(documents(spark, rows)).collect()}
    for k, text in enumerate(rows):
        expected = measures(text)
        assert tuple(found[k][m] for m in line_frequency.MEASURES) == expected
        assert found[k].base_failed == (expected[0] < 50 or expected[4] * 100 > expected[0] * 50)


def test_documents_made_of_common_lines_go(spark):
    notice = " ".join(f"notice{k}" for k in range(40))
    own = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    rows = [(k, "a", f"{notice}\n{own(k, 20 if k < 5 else 60)}") for k in range(40)]
    rows += [(k, "b", f"{notice.upper()}\n{own(k, 20)}") for k in range(40, 50)] + [(None, None, None)]
    found = line_frequency.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {0, 1, 2, 3, 4, None}
    assert {r.n_removed for r in found if r.doc_id is not None} == {0, 40}


def test_line_limit_does_not_grow_with_the_host_and_copies_count_once(spark):
    own = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    notice, copied = own("notice", 40), f"{own('first', 40)}\n{own('second', 40)}"
    rows = [(k, "a", f"{notice}\n{own(k, 20)}" if k < 21 else own(k, 60)) for k in range(600)]
    rows += [(k, "a", copied) for k in range(600, 640)]
    found = line_frequency.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found if r.n_removed} == dict.fromkeys(range(21), 40)
    assert {r.doc_id for r in found if not r.kept} == set(range(21))


def test_verdict_equals_a_plain_count_of_lines(spark):
    rng = random.Random(8)
    common = [" ".join(f"Common{k}x{j}" for j in range(rng.randint(4, 30))) for k in range(12)]
    rows = []
    for k in range(400):
        own = [" ".join(f"own{k}x{j}x{n}" for j in range(rng.randint(1, 25))) for n in range(rng.randint(1, 5))]
        lines = own + [line.upper() if rng.random() < 0.2 else line for line in rng.sample(common, rng.randint(0, 4))]
        rng.shuffle(lines)
        rows += [(len(rows) + n, rng.choice(["a", "a", "b", None]), "\n".join(lines)) for n in range(rng.choice([1, 1, 1, 5]))]
    holders = defaultdict(set)
    read = lambda text: {tuple(line.lower().split()): 0 for line in text.split("\n")}
    for _, host, text in rows:
        for line in read(text):
            holders[host, line].add(text)
    expected = {}
    for k, host, text in rows:
        n = len(text.split())
        gone = sum(len(line) for line in read(text) if len(holders[host, line]) > line_frequency.MOST_DOCUMENTS)
        expected[k] = (gone, n >= 50 and 2 * gone <= n and n - gone >= 50)
    found = line_frequency.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.kept) for r in found} == expected
    assert any(r.n_removed and r.kept for r in found) and any(not r.kept and not r.base_failed for r in found)


def test_empty_table(spark):
    assert line_frequency.judge_quality(documents(spark, [])).count() == 0
