"""The corpus operators on small tables, against plain Python. All texts are made up."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from linewise.llm import chat, near_copies, pii
from linewise.llm.decontaminate import find_items, remove_items
from linewise.llm.katz import score_texts, train
from linewise.llm.near_copies import similarity_classes
from linewise.llm.nearest import nearest_neighbours
from linewise.llm.notices import find_notices
from linewise.llm.packing import pack
from linewise.llm.quality import learn_rules, score_quality
from linewise.llm.toxicity import learn_lexicon, score_toxicity
from linewise.llm.words import shingle_set, split_words

RNG = random.Random(3)
VOCABULARY = ["".join(RNG.choices("abcdefgh", k=4)) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


def documents(spark, texts):
    """Documents with an extra column named like one of the operators' own."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")


ODD = [None, "", " \n", "!!!", "é", "one", "a " * 50_000]


@pytest.mark.parametrize("bucket, whole", [(near_copies.BUCKET, near_copies.WHOLE), (6, 1), (6, 8)])
def test_similarity_classes_match_brute_force(spark, monkeypatch, bucket, whole):
    monkeypatch.setattr(near_copies, "BUCKET", bucket)  # six: the groups below are large buckets
    monkeypatch.setattr(near_copies, "WHOLE", whole)
    monkeypatch.setattr(near_copies, "TILE", bucket)
    texts = [prose(80) for _ in range(30)]
    group = prose(150).split()
    texts += [" ".join([*group[:-1], word]) for word in VOCABULARY[:20]]
    for text in texts[:10]:
        words = text.split()
        for changed in (1, 2, 5):
            texts.append(" ".join([*words[:-changed], *VOCABULARY[:changed]]))
    line = prose(8)
    texts += [f"{line} {prose(7)}" for _ in range(40)]  # short texts that share a line
    texts += texts[:5] + ODD
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := split_words(t)) else set() for t in texts]
    got = {r.doc_id: r for r in similarity_classes(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(sets):
        similar = {frozenset(s) for s in sets if own and len(s & own) / len(s | own) >= 0.8} - {frozenset(own)}
        assert got[i].n_links == len(similar)
        for j, other in enumerate(sets):
            if own and len(own & other) / len(own | other) >= 0.8:
                assert got[i].class_id == got[j].class_id
    assert similarity_classes(documents(spark, texts).limit(0)).count() == 0


def test_similar_texts_with_unlike_sketches_are_linked(spark):
    rng, pairs = random.Random(5), []
    while len(pairs) < 3:
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(37)]
        texts = " ".join(words[:34]), " ".join(words[:31] + words[34:])  # share 27 of 33 shingles
        signs = [np.frombuffer(near_copies.sketch(shingle_set(t)), "<u4") for t in texts]
        if (signs[0] == signs[1]).mean() < 0.57:
            pairs.append(texts)
    rows = similarity_classes(documents(spark, [t for pair in pairs for t in pair])).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in rows) == [(i, i - i % 2, 1) for i in range(6)]


def test_marked_words_match_brute_force(spark):
    items = [prose(25), prose(12), prose(3), VOCABULARY[0], None, ""]
    texts = [prose(30) + " " + items[0][20:90] + " " + prose(5), items[2], prose(40), *ODD]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = [(str(k), w[i : i + 10]) for k, t in enumerate(items) if (w := split_words(t)) for i in range(max(1, len(w) - 9))]
    for row in find_items(documents(spark, texts).drop("found"), bench).collect():
        words, hit, names = split_words(row.text), set(), set()
        for name, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    names.add(name)
        assert (row.found.n_words, sum(e - s for s, e in row.found.spans), row.found["items"]) == (len(words), len(hit), sorted(names))
    kept = {r.doc_id: r.text for r in remove_items(documents(spark, [texts[0], items[0], "clean"]), bench).collect()}
    assert 1 not in kept and kept[2] == "clean" and items[0][25:85] not in kept[0]


def test_passages_are_cut_at_their_place_after_words_in_capitals(spark):
    item = prose(12)
    bench = spark.createDataFrame([("a", item)], "item_id string, text string")
    before, after = "A B. I SAW é X: " + prose(20) + " ", " " + prose(20) + " I"
    texts = [before + item + after, before + item.upper() + after]
    assert [r.text for r in remove_items(documents(spark, texts), bench).collect()] == [before + after] * 2


def test_packed_pieces_give_back_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [prose(700), "it's <|endoftext|> 12²", *ODD]
    rows = pack(documents(spark, texts), path, length=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        assert [s for s, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(size for _, size in pieces) == n
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for before, after in zip(places, places[1:]):
        assert after[1] == (before[1] + before[2] if after[0] == before[0] else 0)


def test_classifiers_learn_and_take_any_text(spark):
    rows = [(prose(60), 1, 0) for _ in range(80)] + [("*** ".join(prose(60).split()), 0, 0) for _ in range(40)]
    rows += [(prose(30) + " grumbol " + prose(20), 1, 1) for _ in range(40)]
    labelled = spark.createDataFrame(rows, "text string, quality int, toxic int")
    good, rude = prose(50), prose(20) + " grumbol " + prose(30)
    docs = documents(spark, [good, "*** ".join(good.split()), rude, *ODD])
    quality = [r.score for r in score_quality(docs, learn_rules(labelled)).orderBy("doc_id").collect()]
    toxic = [r.score for r in score_toxicity(docs, learn_lexicon(labelled)).orderBy("doc_id").collect()]
    assert quality[0] > 0.5 > quality[1] and toxic[2] > 0.5 > toxic[0]
    assert all(0 <= s <= 1 for s in quality + toxic)
    assert learn_rules(labelled.limit(0)).rules == ()
    assert score_toxicity(docs, learn_lexicon(labelled.limit(0))).count() == len(ODD) + 3


def test_notices_exact_and_changed(spark):
    texts = ["x CC BY cc-by all rights reserved.", "Licensd under the Apache Licence, Version 2.0", *ODD]
    found = [r.found for r in find_notices(documents(spark, texts).drop("found")).orderBy("doc_id").collect()]
    assert found[0].places == [1, 3, 5] and found[0].phrases == ["cc-by", "reserved"]
    assert [n.label for n in found[1].notices] == ["apache-2.0"] and 0 < found[1].score < 1
    assert all(f.score == 0 for f in found[2:])


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (0, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table.where("vec_id % 20 = 0"), table).collect()
    found = 0
    for query in range(0, 600, 20):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distances[query] = np.inf
        found += len({r.vec_id for r in got if r.query_id == query} & set(np.argsort(distances)[:10].tolist()))
    assert found >= 0.9 * 300 and {r.query_id for r in got} == set(range(0, 600, 20))


def test_neighbours_are_found_in_regions_of_any_density(spark):
    rng = np.random.default_rng(2)
    spread = np.repeat([0.001, 0.1, 1.0, 5.0], [400, 100, 100, 100])
    vectors = rng.standard_normal((700, 16)) * spread[:, None] + np.repeat(rng.standard_normal((4, 16)) * 50, [400, 100, 100, 100], 0)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table.where("vec_id % 10 = 0"), table).collect()
    found = dict.fromkeys(spread.tolist(), 0)
    for query in range(0, 700, 10):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distances[query] = np.inf
        own = [r.vec_id for r in got if r.query_id == query]
        assert len(own) == 10
        found[float(spread[query])] += len(set(own) & set(np.argsort(distances)[:10].tolist()))
    assert found[0.001] >= 0.9 * 400 and all(found[s] >= 0.9 * 100 for s in (0.1, 1.0, 5.0))


def test_pair_probabilities_sum_to_one(spark):
    texts = ["a b a c", "a b b", "c a b", "d"]
    model = train(documents(spark, texts))
    continued = [f"a {word}" for word in ["a", "b", "c", "d", "unseen"]] + ["a"]
    before = score_texts(documents(spark, ["a", *continued]), model).orderBy("doc_id").collect()
    assert all(r.score < 0 for r in before) and before[5].n_known == 2
    odd = score_texts(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(np.isfinite(r.score) for r in odd)
    frequent, counts, single, backoff, pairs, scores = model.arrays()
    for history in range(len(frequent)):
        own = pairs // len(frequent) == history
        seen = pairs[own] % len(frequent)
        rest = 10 ** backoff[history] * (1 - (10 ** single[seen]).sum())
        assert (10 ** scores[own]).sum() + rest == pytest.approx(1)


@pytest.mark.parametrize("texts", [["a b a"] * 7, ["a b a c"] * 3, []])
def test_token_probabilities_sum_to_one(spark, texts):
    """Also where every token is too frequent to be discounted."""
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = train(docs)
    assert sum(10**r.single for r in model.tokens.collect()) + model.unknown == pytest.approx(1)


def test_rare_pairs_count_in_a_large_corpus(spark):
    texts = ["a b a c", "a b b", "c a b", "d", "d a c c b"]
    docs = documents(spark, [*texts, "d b unseen a", *ODD])
    scores = []
    for share in (1e-6, 0.2):  # with the second, most tokens and pairs are rare
        rows = score_texts(docs, train(documents(spark, texts), share)).orderBy("doc_id").collect()
        scores.append([x for r in rows for x in (r.n_known, r.base_score, r.score)])
    assert scores[0] == pytest.approx(scores[1])


def test_personal_data_in_known_and_other_notations(spark):
    text = "mail a.b@c.example.org or +1 (555) 123-4567, from 10.0.0.1 token = \"0f3a9c0f3a9c0f3a9c0f3a9c0f3a9c0f3a9c0f3a\" in 2024"
    found = pii.find_personal_data(documents(spark, [text, *ODD])).orderBy("doc_id").collect()
    assert [s.kind for s in found[0].checked] == ["email", "phone", "ip"]
    assert [s.kind for s in found[0].spans] == ["email", "phone", "ip", "secret"]
    assert not any(r.spans for r in found[1:])
    words = [(set(pii.trained_model().best(w)), spans) for w, spans in pii.examples(200, seed=5)]
    assert sum(len(a & b) for a, b in words) >= 0.95 * sum(len(b) for _, b in words)


def test_personal_data_in_long_lists_and_after_plain_words():
    # The numbers are made up for the test.
    text = "call (555) 123-4567 " * 400
    found = pii.model_spans(text, pii.trained_model(), [])
    assert found == [(at + 5, at + 19, "phone") for at in range(0, len(text), 20)]
    text = "12 May, her ssn: 123-45-6789 " + "x" * 500 + " 7"
    words = [[text[s:e] for s, e in near] for near in pii.passages(text)]
    assert words == [["12", "May,", "her", "ssn:"], ["May,", "her", "ssn:", "123-45-6789", "x" * 500, "7"]]


@pytest.mark.parametrize("text", ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<", "<\\\\|", ""])
def test_control_strings_in_texts_come_back(text):
    turns = [("user", text), ("odd\nrole <|", text), ("assistant", text)]
    formatted, learned = chat.written(turns)
    assert list(chat.read(formatted)) == turns
    assert [chat.unescaped(formatted[s:e]) for s, e in learned] == [text]


def test_layouts_are_recognised(spark):
    records = [
        {"instruction": "a", "input": "b", "output": "c"}, {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "c"}]},
        {"prompt": "a", "completion": "c"}, {"strange": 1},
    ]
    rows = spark.createDataFrame([(json.dumps(r),) for r in records] + [(None,)], "record string")
    turns = [None if r.formatted is None else list(chat.read(r.formatted)) for r in chat.format_conversations(rows).collect()]
    assert turns == [[("user", "a\n\nb"), ("assistant", "c")], [("user", "a"), ("assistant", "c")], [("user", "a"), ("assistant", "c")], None, None]
