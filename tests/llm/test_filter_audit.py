"""The audit of filter orders against applying every order to the documents one by one."""

import itertools
import random
import re

from railtally.llm import filter_audit

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
           "shapley"]


def fails(rows):
    """For each row the letters of the filters that it fails."""
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    found = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earliest = first.get(text)
        found.append({letter for letter, failed in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text),
            earliest is not None and (i is None or i > earliest))) if failed})
    return found


def audit(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[n] == 1} for n in (0, 1))
    failed, result = fails(rows), []
    for part in {lang or "" for _, _, lang in rows}:
        inside = [(i, f) for (i, _, lang), f in zip(rows, failed) if (lang or "") == part]
        share, lines = dict.fromkeys("ABCDE", 0), []
        for order in itertools.permutations("ABCDE"):
            left = inside
            for step, letter in enumerate(order, 1):
                out = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                share[letter] += len(out)
                lines.append([part, "".join(order), step, len(left), len(out),
                              sum(letter in f for _, f in inside) - len(out), sum(f == {letter} for _, f in inside),
                              sum(i in good for i in out), sum(i in toxic for i in out), letter])
        result += [(*line[:-1], share[line[-1]]) for line in lines]
    return sorted(result)


def test_every_order(spark):
    rng = random.Random(8)

    def text():
        words = ["".join(rng.choices("abcdefgh", k=rng.choice((2, 9)))) for _ in range(rng.choice((150, 220, 300)))]
        words = words[:40] * 6 if rng.random() < 0.3 else words
        return " ".join(words).upper() if rng.random() < 0.2 else rng.choice(("\n", " ", "\v\t")).join(words) + rng.choice(("", "", " #"))
    rows = [(i, text(), rng.choice(("de", "en", None))) for i in range(120)]
    rows += [(i, rows[i % 4][1], "de") for i in range(120, 180)]  # a text that many documents share
    rows += [(200, "", "fr"), (201, None, "fr"), (3, rows[3][1], "en"), (3, rows[3][1], "en"), (None, rows[5][1], "de"),
             (None, "only without identifier", "de"), (None, "only without identifier", "de"),
             (202, "  ü" * 500_000, "fr")]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1, None))) for i in range(0, 180, 2)] + [(2, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, lang string, mask int, part string")
    counts = filter_audit.failure_counts(docs.repartition(4), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"))
    found = filter_audit.audit_orders(counts)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == audit(rows, labels)


def test_long_texts_are_split_between_words(monkeypatch):
    data = b"one two  two\nthree " * 9 + b"end"
    expected = (len(data.split()), len(set(data.split())))
    for piece in range(1, 30):
        monkeypatch.setattr(filter_audit, "_PIECE", piece)
        assert filter_audit._word_counts(data) == expected


def test_no_documents(spark):
    counts = filter_audit.failure_counts(spark.createDataFrame([], "doc_id long, text string, lang string"),
                                         spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit_orders(counts).count() == 0
