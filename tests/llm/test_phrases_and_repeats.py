"""Spelling variants, collocations and repeated passages against plain Python, and the whole pipeline. All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linewise.llm import collocations as CO
from linewise.llm import repeats, spelling
from linewise.llm.chat import format_conversations
from linewise.llm.notices import find_notices
from linewise.llm.pii import find_personal_data

RNG = random.Random(11)
ODD = [None, "", " \t\n", "!!!", "é", "a " * 3000, "x\0 x x\0"]


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    shorter = {a[:i] + a[i + 1 :] for i in range(len(a))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and b in shorter


@pytest.mark.parametrize("longest", [spelling.LONGEST, 7])
def test_spelling_groups_match_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(spelling, "LONGEST", longest)  # seven: most words take the way of very long ones
    words = {"".join(RNG.choices("abü", k=RNG.randint(4, 9))): RNG.choice([5, 5, 9, 30, 200, 1000]) for _ in range(250)}
    words |= {"a" * n: 5**k for k, n in enumerate(range(60, 64), 1)} | {"x" * 5000: 5, "x" * 4999: 50}
    rows = [(w, n, "z") for w, n in words.items()] + [(None, 7, "z")]
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_groups(spark.createDataFrame(rows, "word string, n long, other string")).collect()}
    words = {w: n for w, n in words.items() if len(w) >= 6}
    links = {w: [o for o in words if abs(len(w) - len(o)) < 2 and near(w, o)] for w in words}
    best = {w: min(o, key=lambda v: (-words[v], v)) for w, o in links.items() if o}
    forms = {w: o for w, o in best.items() if words[o] >= 5 * words[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    assert got == {w: (forms.get(w), root(w), n, len(links[w]), words.get(forms.get(w))) for w, n in words.items()}


def test_spelling_groups_of_nothing(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0


def test_collocations_match_brute_force(spark):
    vocabulary = ["Ab", "b", "cé", "d", "e", "f", "g\0"]
    texts = ["".join(w + RNG.choice([" ", " ", " ", "\t ", ". ", "\n"]) for w in RNG.choices(vocabulary, k=60)) for _ in range(40)]
    texts += ["only together here"] * 12 + ODD
    rows = [(t, RNG.choice(["en", "de", None, "und"]), 1) for t in texts]
    counts, total = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    want = []
    for lang, phrases in counts.items():
        often = {p: n for p, n in phrases.items() if len(p) > 1 and n >= 5}
        kept = []
        for p, a in often.items():
            if any(len(q) > len(p) and n >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, n in often.items()):
                continue
            score, k = min((1000 * a * total[lang] // (phrases[p[:k]] * phrases[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p), phrases[p[:k]], phrases[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept, key=lambda r: (*r[:2], r[2].encode()))[:25], 1):
            want.append((lang, rank, phrase, -a, left, right, total[lang], -score))
    docs = spark.createDataFrame(rows, "text string, lang string, n long")
    assert sorted(map(tuple, CO.collocations(docs, support=5, top=25).collect())) == sorted(want)
    assert CO.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("slot", [repeats.SLOT, 3000])
def test_repeats_match_brute_force(spark, monkeypatch, slot):
    monkeypatch.setattr(repeats, "SLOT", slot)
    monkeypatch.setattr(repeats, "BUCKET", slot)
    prose = lambda n: RNG.choices(["".join(RNG.choices("abcDE", k=3)) for _ in range(60)], k=n)
    shared = [prose(n) for n in (7, 8, 9, 40)]
    texts = [" ".join([*prose(20), *RNG.choice(shared), *prose(15)]) for _ in range(60)]
    texts += [" ".join(["a"] * n) for n in (7, 8, 30)] + texts[:4] + ODD
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, texts[1], "x")]
    split = [(i, re.findall("[^ \t-\r]+", t or "")) for i, t, _ in rows]
    starts = Counter(tuple(w[i : i + 8]) for _, w in split for i in range(len(w) - 7))
    want = []
    for i, words in split:
        gone = {k for at in range(len(words) - 7) if starts[tuple(words[at : at + 8])] > 1 for k in range(at, at + 8)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = [tuple(r) for r in repeats.remove_repeats(docs, window=8).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(got, key=order) == sorted(want, key=order)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_passage_opening_one_text_and_inside_another(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLOT", 10)
    rows, want = [], {}
    for i in range(5):
        passage = f"a{i} a{i} a{i} " + " ".join(f"w{i}-{k}" for k in range(32))
        rows += [(i, passage), (i + 10, f"x a{i} {passage} y")]
        want |= {i: (35, 35, ""), i + 10: (38, 35, f"x a{i} y")}
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == want


def test_similar_notices_get_their_own_label(spark):
    notices = {
        "Licensed under CC BY-SA 4.0": {"cc-by-sa"},
        "Licensed under CC BY-NC 4.0": {"cc-by-nc"},
        "Licensed under the Apache License, Version 1.1": set(),
        "Licenced under the Apache License, Version 2.0": {"apache-2.0"},
        "licensed under the GNU Affero General Public License": {"gnu-agpl"},
    }
    found = find_notices(spark.createDataFrame([(t,) for t in notices], "text string")).collect()
    assert {r.text: {n.label for n in r.found.notices} for r in found} == notices


def test_layouts_may_have_other_fields(spark):
    # Invented chat turns.
    said = '"messages": [{"role": "user", "content": "hi"}]'
    records = [f"{{{said}}}", f'{{"id": 7, {said}, "source": {{"url": "x"}}}}', f'{{{said}, "prompt": null}}', '{"id": 3}']
    rows = format_conversations(spark.createDataFrame([(r,) for r in records], "record string")).collect()
    assert rows[0].formatted and {r.formatted for r in rows[:3]} == {rows[0].formatted}
    assert rows[3].formatted is None


def test_many_contacts_in_one_text(spark):
    # Invented addresses and numbers.
    text = " ".join(f"person{k}@example.org, +1 555 010 {k % 10000:04d};" for k in range(10_000))
    row = find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    ends = [(s.start, s.end) for s in row.spans]
    assert len(row.checked) == 20_000
    assert all(end <= start for (_, end), (start, _) in zip(ends, ends[1:]))


def test_pipeline_keeps_the_callers_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clashing = ["score", "quality", "found", "hit", "spans", "checked", "key", "shingles"]
    docs = docs.withColumns({name: F.lit(name) for name in clashing})
    for name, stage in corpus_pipeline.STAGES:
        columns, n_before = docs.columns, docs.count()
        docs = stage(spark, docs, folder).cache()
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= n_before
            assert docs.where("score != 'score' OR spans != 'spans' OR quality != 'quality'").isEmpty()
    assert docs.where("length > 0").count() > 0
