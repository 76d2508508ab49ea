import random
import re
from collections import Counter

from pulsegrid.llm.quotes import thread_starts, unquote

# Made up for the test: a short exchange of mails.
MAILS = [
    ("c", 0, "Shall we meet on Monday?\nI bring the tea.", "ann"),
    ("c", 1, "> Shall we  meet on monday?\nYes.", "bo"),
    ("c", 2, "> I bring the tea.\nNo milk for me.", "cy"),
    ("c", 3, "> > I bring the tea.\n> No milk for me.\n\nNor for me.", "ann"),
    ("c", 4, "Something else > that.", "bo"),
    ("d", 1, "> Yes.\nA quote of nothing here.", None),
    ("d", 2, None, "cy"),
    (None, 1, "> Yes.\nLost.", "cy"),
]


def test_quotes_link_replies_and_go(spark):
    found = {(r.conv_id, r.turn): r for r in unquote(spark.createDataFrame(MAILS, "conv_id string, turn int, text string, lines string")).collect()}
    assert {k: (r.thread, r.reply_to, r.quote_levels, r.text) for k, r in found.items()} == {
        ("c", 0): (0, None, 0, MAILS[0][2]), ("c", 1): (0, 0, 1, "Yes."), ("c", 2): (0, 0, 1, "No milk for me."), ("c", 3): (0, 2, 2, "\nNor for me."),
        ("c", 4): (4, None, 0, "Something else > that."), ("d", 1): (1, None, 1, "A quote of nothing here."), ("d", 2): (2, None, 0, None), (None, 1): (1, None, 1, "Lost."),
    }
    assert found["c", 3].lines == "ann"


def test_empty_table(spark):
    assert unquote(spark.createDataFrame([], "conv_id string, turn int, text string")).count() == 0


def linked(messages):
    """Reply and thread of each (group, order), message by message."""
    own, quoted, replies = {}, {}, {}
    for g, o, text in messages:
        for line in (text or "").split("\n"):
            marks = re.match(r"(?:[ \t]*>)+ ?|", line).group()
            words = " ".join(line[len(marks) :].lower().split())
            if words:
                (quoted.setdefault((g, o), []).append((marks.count(">"), words)) if ">" in marks else own.setdefault((g, words), set()).add(o))
    for (g, o), lines in quoted.items():
        votes = Counter()
        for level, words in lines:
            earlier = [k for k in own.get((g, words), ()) if k < o]
            if earlier:
                votes[-level, max(earlier)] += 1
        if votes:
            replies[g, o] = max((level, n, source) for (level, source), n in votes.items())[2]
    threads = {}
    for g, o in sorted({(g, o) for g, o, _ in messages}):
        threads[g, o] = threads[g, replies[g, o]] if (g, o) in replies else o
    return {key: (replies.get(key), thread) for key, thread in threads.items()}


def test_threads_equal_a_plain_search_also_without_the_direct_parent(spark):
    # Made up for the test: replies that quote up to three levels, some to messages that are lost.
    rng = random.Random(4)
    messages = []
    for g in range(12):
        texts = {}
        for o in range(14):
            above = texts[rng.randrange(o)] if o and rng.random() < 0.8 else []
            own = [f"Line  {rng.randrange(60)} of it" for _ in range(rng.randint(1, 3))] + ["long " * 20_000] * (g == o == 5)
            texts[o] = [(level + 1, line) for level, line in above if level < 3] + [(0, line) for line in own]
            if rng.random() < 0.75:
                messages += [(g, o, "\n".join("> " * level + line for level, line in texts[o]))] * rng.choice([1, 1, 1, 2])
    found = unquote(spark.createDataFrame(messages, "conv_id int, turn int, text string")).collect()
    assert len(found) == len(messages)
    assert {(r.conv_id, r.turn): (r.reply_to, r.thread) for r in found} == linked(messages)


def test_deeper_quotes_find_the_thread_of_a_lost_parent(spark):
    # Made up for the test: the mail between these two is missing.
    mails = [(1, 0, "Who has the key?"), (1, 2, "> > Who has the key?\n> Ask Ann.\nShe is away."), (1, 3, "> She is away.\nThen we wait.")]
    found = unquote(spark.createDataFrame(mails, "conv_id int, turn int, text string")).collect()
    assert {r.turn: (r.reply_to, r.thread, r.text) for r in found} == {0: (None, 0, "Who has the key?"), 2: (0, 0, "She is away."), 3: (2, 0, "Then we wait.")}


def test_long_thread_leads_back_to_its_start(spark):
    replies = [("c", k, k - 1) for k in range(1, 150)] + [("d", 5, 2), ("d", 7, 2)]
    found = thread_starts(spark.createDataFrame(replies, "g string, o int, reply_to int")).collect()
    assert {tuple(r) for r in found} == {("c", k, 0) for k in range(150)} | {("d", k, 2) for k in (2, 5, 7)}
    assert len(found) == 153
