from rows import documents, texts

from pulsegrid.llm.line_windows import drop_repeated_windows


def brute(rows):
    seen, out = {}, {}
    for k, text in enumerate(rows):
        if text is None:
            out[k] = None
            continue
        lines = text.split("\n")
        filled = [(i, x.strip()) for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for j in range(max(len(filled) - 2, min(len(filled), 1))):
            window = tuple(x for _, x in filled[j : j + 3])
            if seen.setdefault(window, (k, j)) != (k, j):
                gone |= set(range(filled[j][0], filled[j : j + 3][-1][0] + 1))
        out[k] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_later_windows_go_and_other_columns_stay(spark):
    rows = [*texts(), "A\nB\nC\nA\nB\nC\nD", "B\n\nC\n A \nnew"]
    docs = documents(spark, rows)
    left = drop_repeated_windows(docs)
    assert left.columns == docs.columns
    found = {r.doc_id: r.text for r in left.collect()}
    assert found == brute(rows)
    assert found != dict(enumerate(rows))


def test_empty_table(spark):
    assert drop_repeated_windows(documents(spark, [])).count() == 0


def test_copies_of_one_or_two_lines_go(spark):
    rows = ["one line", "one\ntwo", " one line\n", "one\n\n two \n", "two\none", "one", "one line\none\ntwo", "\n \n"]
    left = {r.doc_id: r.text for r in drop_repeated_windows(documents(spark, rows)).collect()}
    assert left == dict(enumerate(rows)) | {2: "", 3: ""}
