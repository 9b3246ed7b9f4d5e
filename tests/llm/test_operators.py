"""Document operators against plain-Python versions on small made-up texts with odd rows."""

import collections
import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from railtally.llm import (components, exact_dedup, line_cleaning, line_dedup, mixing, ngram_join, packing,
                           passage_dedup, pii, quality_model, token_counts, tokens)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block long, size string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdeioutrsn", k=rng.randint(1, 9))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage = sentence(rng, 60)
    rows = ["\n".join(sentence(rng, rng.randint(3, 30)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    base = sentence(rng, 120)
    for i in range(20):  # near copies of one text, each with other words replaced
        words = base.split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "x%d" % rng.randrange(99)
        rows.append(" ".join(words))
    rows += [sentence(rng, 20) + "\n" + passage + "\n" + sentence(rng, 20) for _ in range(20)]
    rows += ["", " \n\t", "one two", "Two one", "one  two", None, None, "é" * 70, "Straße İstanbul ΣΑΣ ét x",
             "<|endoftext|>!! don't 12,5 …!!", sentence(rng, 6000), rows[0], rows[0] + " ", "a b c d e f " * 40]
    return [*enumerate(rows), (3, rows[3]), (None, "no identifier here at all, just a text."), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{(i or 0) % 3}" if i != 7 else None, None, 1, "x", "y")
                                  for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def rows_of(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_exact_duplicates(docs, nothing, texts):
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups["".join(WORD.findall(t or ""))].append((-len(t or ""), i is None, i))
    expected = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        expected += [(m[2], members[0][2], len(members), n == 0, hashlib.sha256(text.encode()).hexdigest())
                     for n, m in enumerate(members)]
    assert rows(exact_dedup.exact_duplicates(docs)) == sorted(expected, key=repr)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_similar_groups(docs, nothing, texts):
    def shingles(text):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return frozenset([tuple(words)] if 0 < len(words) < 5 else zip(*(words[i:] for i in range(5))))
    sets = [(i, shingles(t)) for i, t in texts if i is not None]
    root = {i: i for i, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if a < b and 100 * len(x & y) >= 75 * len(x | y) > 0 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = ngram_join.similar_groups(docs).where("doc_id IS NOT NULL")
    assert rows(found) == sorted(((i, len(s), root[i]) for i, s in sets), key=repr)
    assert ngram_join.distinct_documents(nothing).count() == 0


def test_other_text_under_a_removed_identifier_stays(spark):
    text, other = (sentence(random.Random(seed), 60) for seed in (7, 8))
    docs = spark.createDataFrame([(1, text), (2, text + " End."), (2, other)], "doc_id long, text string")
    assert rows(ngram_join.distinct_documents(docs)) == sorted([(1, text), (2, other)], key=repr)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 5, 8, 13, 40, 300):
        for _ in range(60):
            whole = np.unique(rng.integers(1, 2**62, size).astype(np.uint64))
            other = np.unique(np.concatenate([whole[:size - size // 8], whole[:0] if size < 8 else
                                              rng.integers(1, 2**62, size // 8).astype(np.uint64)]))
            if ngram_join.similar(whole, other):
                keys, owners, _ = ngram_join.signatures(np.concatenate([whole, other]), np.array([len(whole), len(other)]))
                assert set(keys[owners == 0].tolist()) & set(keys[owners == 1].tolist())


def test_similar_sets_share_a_rare_key():
    rng = np.random.default_rng(3)
    found = 0
    for _ in range(3000):
        whole = rng.permutation(2 * (size := int(rng.integers(1, 120)))).astype(np.uint64)
        a, b = whole[:size], whole[int(rng.integers(0, size // 6 + 1)):][:int(size * rng.uniform(0.7, 1.4)) + 1]
        if ngram_join.similar(a, b):
            found += 1
            left, right = (dict(zip(*(x.tolist() for x in ngram_join.rare_keys(np.sort(s))))) for s in (a, b))
            rest = max(min(left[key], right[key]) for key in set(left) & set(right))
            assert 7 * rest >= 3 * (len(a) + len(b))
    assert found > 500


def test_variants_of_one_text(spark):
    """Many versions of one text, more or less rewritten, and others that only quote most of it."""
    rng = random.Random(11)
    base = sentence(rng, 80).split()
    rows = []
    for i in range(150):
        words = base[:rng.choice((80, 80, 60))]
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = "x%d" % rng.randrange(10**6)
        rows.append((i, " ".join(words + ([] if i % 3 else sentence(rng, 14).split()))))
    sets = [frozenset(zip(*(t.lower().split()[i:] for i in range(5)))) for _, t in rows]
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert 10 < len(set(root)) < 140
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = ngram_join.similar_groups(docs)
    assert rows_of(found, "doc_id", "component_id") == list(enumerate(root))


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    root = {n: n for link in links for n in link}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {k: low if v == high else v for k, v in root.items()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert rows(components.components(spark.createDataFrame(links, "a long, b long"))) == sorted(
        ((n, root[n]) for n in linked), key=repr)


def test_repeated_passages(docs, nothing, texts):
    places = {}
    for i, t in texts:
        data = (t or "").encode()
        for k in range(len(data) - 49):
            key, doc = data[k:k + 50], float("inf") if i is None else i
            places[key] = min(places.get(key, doc), doc)
    expected = []
    for i, t in texts:
        data, doc = (t or "").encode(), float("inf") if i is None else i
        gone = set()
        for k in range(len(data) - 49):
            if places[data[k:k + 50]] < doc:
                gone.update(range(k, k + 50))
        expected.append((i, len(data), bytes(c for k, c in enumerate(data) if k not in gone)))
    found = passage_dedup.drop_repeated_passages(docs).select("doc_id", "n_bytes", "kept")
    assert sorted(((i, n, bytes(k)) for i, n, k in found.collect()), key=repr) == sorted(expected, key=repr)
    assert passage_dedup.drop_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("modulus", passage_dedup.DIFFERENCE_COVERS)
def test_difference_covers(modulus):
    cover = passage_dedup.DIFFERENCE_COVERS[modulus]
    assert {(a - b) % modulus for a in cover for b in cover} == set(range(modulus))


def test_packing(docs, nothing, texts):
    tokenizer = Tokenizer.from_file(tokens.default_vocabulary())
    expected = []
    for i, t in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(i, k // 512, k, len(ids[k:k + 512]), zlib.crc32(ids[k:k + 512].tobytes()))
                     for k in range(0, len(ids), 512)]
    packed = packing.pack(packing.token_pieces(docs, 512), 512, rows_per_task=30)
    found = rows(packed)
    assert [r[:5] for r in found] == sorted(expected, key=repr)
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r[5]].append((r[6], r[3]))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    assert len(sequences) <= sum(r[3] for r in found) / 512 * 1.1 + 1
    assert packing.pack_documents(nothing).count() == 0


def test_bin_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        bins = packing.best_fit_decreasing(lengths, 100)[0].max() + 1
        assert -(-lengths.sum() // 100) <= packing.bin_lower_bound(lengths, 100) <= bins
    assert packing.bin_lower_bound(np.array([51] * 7), 100) == 7


def test_personal_data():
    text = ("write to a.b+c@mail.example.com or 10.0.0.256, 10.0.0.25 and +1 (017) 555-7713; "
            "card 4111 1111 1111 1111 not 4111 1111 1111 1112 @x.y a@b")  # made up for the test
    found = [(pii.KINDS[k], text[a:b]) for a, k, b in pii.well_formed(text)]
    assert found == [("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.25"), ("phone", "+1 (017) 555-7713"),
                     ("card", "4111 1111 1111 1111")]
    assert pii.well_formed("4111 1111 1111 1111") == [(0, 2, 19)]  # a well-known test number


def test_secrets_are_learnt(spark, nothing):
    rng = random.Random(4)
    made_up = [f"see section {i} of it. token = \"{rng.getrandbits(160):040x}\" and page 12345678 ends" for i in range(60)]
    docs = spark.createDataFrame([*enumerate(made_up), (99, None)], "doc_id long, text string")
    found = {r.doc_id: [t for t in r.spans if t.kind == "secret"] for r in pii.private_spans(docs).collect()}
    assert found[99] == [] and all(len(found[i]) == 1 for i in range(60))
    assert pii.private_spans(nothing).count() == 0


def test_quality_model_on_held_out_labels(spark, data_root, nothing):
    tables = [spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels")]
    judged = quality_model.judged_documents(tables[0]).join(tables[1], "doc_id")
    count = {(r.good, r.kept): r["count"] for r in judged.selectExpr("quality = 1 AND toxic = 0 AS good", "kept")
             .groupBy("good", "kept").count().collect()}
    assert count[True, True] >= 0.97 * (count[True, True] + count.get((True, False), 0))
    assert count[False, False] >= 0.75 * (count[False, False] + count.get((False, True), 0))
    assert quality_model.usable_documents(nothing).count() == 0


def test_toxic_documents_go_in_every_language(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = "pmod(xxhash64(doc_id, 1), 3) = 0"
    judged = quality_model.judged_documents(docs, labels=labels.where(f"NOT {held_out}"))
    kept = {(r.lang, r.toxic): (r.kept, r.n) for r in judged.join(labels.where(held_out).where("quality = 1"), "doc_id")
            .join(docs.select("doc_id", "lang"), "doc_id").groupBy("lang", "toxic")
            .agg(F.count_if("kept").alias("kept"), F.count("*").alias("n")).collect()}
    assert len(kept) == 8
    assert all(k <= 0.1 * n for (_, toxic), (k, n) in kept.items() if toxic), kept
    clean = [x for (_, toxic), x in kept.items() if not toxic]
    assert sum(k for k, _ in clean) >= 0.97 * sum(n for _, n in clean), kept


def test_line_cleaning(docs, nothing, texts):
    expected = []
    for i, t in texts:
        words = WORD.findall(t or "")
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        seen = collections.defaultdict(list)
        for k in range(len(words) - 4):
            seen[tuple(words[k:k + 5])].append(k)
        repeated = {k + j for places in seen.values() if len(places) > 1 for k in places for j in range(5)}
        expected.append((i, len(words), sum(map(len, words)), sum(map((t or "").count, "#*$%&|<>")),
                         len(lines) - len(set(lines)), len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words)))
    found = line_cleaning.line_metrics(docs)
    assert rows(found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             "base_failed")) == sorted(expected, key=repr)
    assert line_cleaning.line_metrics(nothing).count() == 0


def test_long_texts_give_the_same_in_pieces(spark, texts):
    rng = random.Random(8)
    vocabulary = ["the", "train", "Späti", "😀", "runs.", "\t", "x" * 500, "| a | b | c |", "read more", "$$$"]
    made_up = ["\n" * 70000 + "end.\n", "word " * 30000, "y" * 200000 + "\n\n", "LOUD NOISE ALL DAY\n" * 9000, "a😀" * 90000]
    for breaks in (0.0001, 0.1, 0.5):
        made_up.append("".join(rng.choice(vocabulary) + ("\n" if rng.random() < breaks else " ") for _ in range(9000)))
    docs = spark.createDataFrame([*texts, *enumerate(made_up), (None, made_up[-1])], "doc_id long, text string")
    whole, pieces = (rows(line_cleaning.line_metrics(docs, long_text=size).select("row.doc_id", "*").drop("row"))
                     for size in (1 << 30, 0))
    assert len(whole) == len(pieces) == docs.count()
    assert all(a == b for a, b in zip(whole, pieces))


def test_failing_lines_go(spark):
    good = "This is a plain sentence with enough words in it to stay."
    other = "Another one follows here, and nothing about it is wrong either."
    text = f"{good}\nHome | News | Sport | Contact\nAll rights reserved by someone or other.\nA LOUD LINE OF SHOUTING.\n{other}"
    row = line_cleaning.line_metrics(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.clean_text == f"{good}\n{other}" and row.kept


def test_phrases_inside_running_text_stay(spark):
    text = ("The catalog includes maps.\nRumours spread more slowly here.\nVisitors who come by train can log in at the "
            "desk near the gate, where the staff will hand them a map and a key for the lockers.")
    docs = spark.createDataFrame([(1, text + "\nPlease log in to read on.")], "doc_id long, text string")
    row = line_cleaning.line_metrics(docs).first()
    assert row.clean_text == text and row.kept


@pytest.mark.parametrize("line", [
    "هل تعرف أين تقع المكتبة الجديدة في المدينة؟", "האם אתה יודע איפה נמצאת הספרייה החדשה בעיר?",
    "क्या आप जानते हैं कि नया पुस्तकालय शहर में है।", "새 도서관이 도시의 어디에 있는지 알고 있습니까?"])
def test_scripts_without_capitals_stay(spark, line):
    text = f"{line}\n{line[::-1].strip('؟?।')}."
    row = line_cleaning.line_metrics(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.clean_text == text and row.kept


def test_repeated_lines(spark, nothing):
    line = "one two three four five six seven eight nine\n"
    docs = spark.createDataFrame([(2, "Start.\n" + line + "end"), (1, line.upper() + line), (3, None), (None, line)],
                                 "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed, [tuple(s) for s in r.removed])
             for r in line_dedup.drop_repeated_units(docs).collect()}
    assert found == {1: (line.upper(), 1, [(45, 90)]), 2: ("Start.\nend", 1, [(7, 52)]), 3: (None, 0, []),
                     None: (line, 0, [])}
    assert line_dedup.drop_repeated_units(nothing).count() == 0


def test_repeated_short_lines(spark):
    verse = "Over the hill\n\nand down\n"
    docs = spark.createDataFrame([(1, "One.\n" + verse), (2, "Two.\n" + verse), (3, "and  DOWN")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_units(docs).collect()}
    assert found == {1: ("One.\n" + verse, 0), 2: ("Two.\n\n", 2), 3: ("", 1)}


def test_repeated_sentences_equal_plain_python(spark, docs, texts):
    """Runs of repeated sentences, found one document after the other."""
    rng = random.Random(6)
    pool = [sentence(rng, rng.randint(1, 15)) for _ in range(60)]
    rows = [(i, "".join(rng.choice(pool) + rng.choice((" ", "\n", "\n\n", "")) for _ in range(rng.randint(0, 12))))
            for i in range(80)]
    rows += [(80, "e.g. this: 3.5 is no end. " * 40), (81, "x" * 9_000_000 + ". " + pool[0] + " " + pool[1])]
    seen, expected = set(), {}
    for i, text in rows:
        units = [m for m in re.finditer(r".*?(?:[.!?](?=\s|$)\s*|\n\s*|$)", text, re.S) if m[0].strip()]
        runs, end = [], None
        for m in units:
            key = " ".join(m[0].lower().split())
            if key in seen:
                if end != m.start():
                    runs.append([])
                runs[-1].append(m)
                end = m.end()
            seen.add(key)
        expected[i] = [m.span() for run in runs if sum(len(m[0].split()) for m in run) >= 20 for m in run]
    assert sum(map(bool, expected.values())) > 20
    found = line_dedup.drop_repeated_units(spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
                                           unit=line_dedup.SENTENCE, min_words=20).collect()
    assert {r.doc_id: [tuple(s) for s in r.removed] for r in found} == expected
    for row in found:
        text = dict(rows)[row.doc_id]
        for start, end in reversed(expected[row.doc_id]):
            text = text[:start] + text[end:]
        assert row.text == text


@pytest.mark.parametrize("weights", [{"a": 50, "b": 30, "c": 19, "d": 0.1},
                                     {"big": 0.9} | {f"s{i}": 0.1 / 19 for i in range(19)}])
def test_schedule_stays_within_one_block(weights):
    total, length = sum(weights.values()), 5000
    slots = mixing.schedule(weights, {s: int(length * w / total) + 2 for s, w in weights.items()})
    done = dict.fromkeys(weights, 0)
    for at, (source, block, slot) in enumerate(itertools.islice(slots, length)):
        assert slot == at and block == done[source]
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * w / total) < 1 + 1e-9 for s, w in weights.items())


def test_schedule_goes_on_when_a_source_runs_out():
    slots = list(mixing.schedule({"a": 3, "b": 1}, {"a": 2, "b": 50}))
    assert len(slots) == 52 and len({slot for *_, slot in slots}) == 52
    assert all(4 * block <= slot < 4 * block + 4 for source, block, slot in slots if source == "b")


def test_mix_keeps_every_document(docs, nothing, texts):
    mixed = mixing.mixed_documents(docs, {"s0": 3, "s1": 1})
    assert mixed.columns == docs.columns and rows(mixed) == rows(docs)
    assert mixing.mixed_documents(nothing).count() == 0


def test_mix_takes_any_number_of_sources(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'some text' AS text", "concat('site', id % 1500) AS source")
    mixed = mixing.mix(docs, columns=["doc_id"]).select("row.doc_id", "source", "slot").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(3000))
    assert len({(r.source, r.slot) for r in mixed}) == len({r.slot for r in mixed}) == 1500


def test_token_totals_follow_changes(spark, tmp_path):
    totals = token_counts.TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long, deleted boolean"

    def commit(batch, *changes):
        totals.commit(batch, spark.createDataFrame(changes, schema))

    commit(1, (1, "a", "en", "v1", 10, False), (2, "a", None, "v1", 5, None), (None, "a", "en", "v1", 1, False))
    commit(2, (1, "b", "en", "v1", 12, False), (2, "a", None, "v1", None, True), (9, "a", "en", "v1", 0, True))
    commit(2, (1, "b", "en", "v1", 12, False), (2, "a", None, "v1", None, True))
    commit(3, (1, "b", "en", "v2", 20, False))
    assert rows(totals.totals()) == [("a", "en", "v1", 1, 1), ("b", "en", "v1", 1, 12), ("b", "en", "v2", 1, 20)]
