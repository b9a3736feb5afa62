"""Repeated multi-line passages go, everything else stays."""

from __future__ import annotations

import random

from procura.llm.line_dedup import remove_repeated_lines
from tests.llm.texts import SCHEMA, results, table


def prose(rng, lines):
    return ["".join(rng.choices("abcdefg ", k=rng.randint(20, 60))) for _ in range(lines)]


def test_shifted_passages_go_and_first_copies_stay(spark):
    rng = random.Random(2)
    passage = prose(rng, 40)
    rows = [(i, "\n".join([*prose(rng, i % 7), *(passage if i % 3 == 0 else []), *prose(rng, 5)])) for i in range(1, 40)]
    docs = table(spark, rows)
    found = results(remove_repeated_lines(docs))
    assert remove_repeated_lines(docs).columns == [*docs.columns, "n_lines", "n_removed"]
    for doc_id, text in rows:
        lines, left = text.split("\n"), found[doc_id]["text"].split("\n")
        assert found[doc_id]["n_lines"] == len(lines) and found[doc_id]["lang"] == "en"
        if doc_id % 3 or doc_id == 3:
            assert found[doc_id]["text"] == text and found[doc_id]["n_removed"] == 0
        else:
            own = [x for x in lines if x not in passage]
            assert [x for x in left if x not in passage] == own  # only the passage is touched
            assert found[doc_id]["n_removed"] > 20 and len(left) == len(lines) - found[doc_id]["n_removed"]


def test_short_passages_go_completely(spark):
    rng = random.Random(3)
    passages = [prose(rng, n) for n in (2, 3, 4, 5, 6)]
    rows = [(i, [*prose(rng, 1 + i % 4)], passages[i % 5], prose(rng, 1 + i % 3)) for i in range(60)]
    found = results(remove_repeated_lines(table(spark, [(i, "\n".join(a + b + c)) for i, a, b, c in rows])))
    for i, before, passage, after in rows:
        kept = passage if i < 5 else []
        assert found[i]["text"].split("\n") == [*before, *kept, *after]
        assert found[i]["n_removed"] == len(passage) - len(kept)


def test_overlapping_copies_and_single_lines_stay(spark):
    rows = [(1, "a\na\na"), (2, "b\nc\nb\nc\nd"), (3, "c\nx\nb"), (4, "e\ne\ne\ne")]
    found = results(remove_repeated_lines(table(spark, rows)))
    assert [found[i]["text"] for i in (1, 2, 3, 4)] == ["a\na\na", "b\nc\nd", "c\nx\nb", "e\ne"]


def test_blank_lines_and_braces_are_no_passage(spark):
    spaced = ["One text.\n\n\nIts end.", "Another one.\n\n\nAnd its end."]
    code = ["if (a) {\n  for (b) {\n    c();\n  }\n}", "while (d) {\n  if (e) {\n    f();\n  }\n}"]
    shared = ["first\nx = 1\n}\n\ny = 2", "second\nx = 1\n}\n\ny = 2"]
    found = results(remove_repeated_lines(table(spark, enumerate([*spaced, *code, *shared]))))
    assert [found[i]["text"] for i in range(5)] == [*spaced, *code, shared[0]]
    assert found[5]["text"] == "second"


def test_same_lines_left_as_by_comparing_every_pair(spark):
    rng = random.Random(8)
    lines = ["alpha", "beta", "gamma 1", "}", "", "  )", "été", "delta", "x"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 9)))) for i in rng.sample(range(900), 120)]
    first, kept = {}, {}
    for i, text in sorted(rows):
        own, gone = text.split("\n"), set()
        for n, pair in enumerate(zip(own, own[1:])):
            if any(c.isalnum() for c in "".join(pair)):
                doc, place = first.setdefault(pair, (i, n))
                if doc != i or n > place + 1:
                    gone |= {n, n + 1}
        kept[i] = "\n".join(x for n, x in enumerate(own) if n not in gone)
    found = results(remove_repeated_lines(table(spark, rows)))
    assert {i: r["text"] for i, r in found.items()} == kept


def test_odd_rows(spark):
    rows = [(1, "a\nb"), (2, "a\nb"), (3, None), (4, ""), (5, "one line"), (6, "one line"), (7, "\n\n\n\n"), (8, "a\nb\n")]
    found = results(remove_repeated_lines(table(spark, rows)))
    assert [found[i]["text"] for i in (1, 2, 3, 4, 5, 6)] == ["a\nb", "", None, "", "one line", "one line"]
    assert found[3]["n_lines"] == 0 and found[2]["n_removed"] == 2
    copies = table(spark, [(None, "x\ny"), (9, "x\ny"), (9, "x\ny")])
    assert sorted(str(r["text"]) for r in remove_repeated_lines(copies).collect()) == ["", "x\ny", "x\ny"]
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
