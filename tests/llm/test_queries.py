"""Whole corpus queries on small tables, against plain Python. All texts and personal data are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from linewise.llm import queries
from linewise.llm.katz import DISCOUNTED, discounts

RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("abcdé", k=3)) for _ in range(60)]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOUND = [
    "ann.b@mail.example.org", "@x.y a@b", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
    "+44 (20) 7946-0958", "+1 2 3", "+49 30 4111111111111111", "x@y.z,w@v.u",
]
NOTICES = ["CC BY", "cc-by", "cc\nby 4.0", "GNU General Public License", "All rights. Reserved", "general public"]
ODD = [None, "", " \n", "!!!", "é", "a\x00 a", "one " * 30_000]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, the documents' texts by id and the benchmark's items."""
    prose = lambda n: " ".join(RNG.choices(VOCABULARY, weights=range(1, 61), k=n))
    items = [(f"q{k}", prose(n)) for k, n in enumerate((25, 12, 10, 3, 1))] + [("none", None), ("marks", "?!"), ("q9", "Zz yy xx ww")]
    texts = [prose(RNG.randint(1, 80)) for _ in range(60)]
    for k in range(40):
        extra = RNG.choice([*FOUND, *NOTICES, " ".join(items[RNG.randint(0, 2)][1].split()[: RNG.randint(8, 25)]), "zz YY, xx-ww"])
        texts.append(f"{prose(RNG.randint(0, 9))} {extra} {RNG.choice([*FOUND, prose(5)])}")
    texts += texts[:5] + ODD
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = [(k, t, "en", "s", "clash") for k, t in enumerate(texts)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, found string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(enumerate(texts)), items


def test_benchmark_hits(spark, corpus):
    folder, texts, items = corpus
    windows = {}
    for name, text in items:
        words = WORD.findall(lower(text))
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(name)
    sizes = {len(w) for w in windows}
    rows = queries.benchmark_hits(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        words, hit, names = WORD.findall(lower(texts[r.doc_id])), set(), set()
        for i in range(len(words)):
            for size in sizes:
                found = windows.get(tuple(words[i : i + size])) if i + size <= len(words) else None
                if found:
                    hit.update(range(i, i + size))
                    names |= found
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), len(hit), len(names), sha(",".join(sorted(names))))


def test_licence_phrases(spark, corpus):
    folder, texts, _ = corpus
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    rows = queries.licence_notices(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = WORD.findall(lower(texts[r.doc_id]))
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_patterns(spark, corpus):
    folder, texts, _ = corpus
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and passes_luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    rows = queries.personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, valid)) in enumerate(kinds.items())
            for m in re.finditer(pattern, texts[r.doc_id] or "")
            if valid(m[0])
        ]
        named = [s for *_, s in sorted(spans)]
        assert r.base_sha256 == sha(",".join(named))
        assert [r[f"n_{k}"] for k in kinds] == [sum(s.startswith(f"{k}:") for s in named) for k in kinds]
        assert set(named) <= set(r.spans.split(","))


def test_text_probabilities(spark, corpus):
    folder, texts, _ = corpus
    end = None  # closes every text and stands before its first word
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), end] for k, t in texts.items()}
    held_out = {k for k in texts if zlib.crc32(str(k).encode()) % 5 == 1}
    single, pairs = Counter(), Counter()
    for k in texts.keys() - held_out:
        single.update(tokens[k])
        pairs.update(zip([end, *tokens[k]], tokens[k]))
    total = sum(single.values())

    def discounted(counts: Counter) -> dict:
        factors = discounts(Counter(counts.values()))
        return {key: n * (factors[n] if n <= DISCOUNTED else 1) for key, n in counts.items()}

    own, own_pairs = discounted(single), discounted(pairs)
    unseen = 1 - sum(own.values()) / total
    share = {t: n / total for t, n in own.items()}
    seen, covered = Counter(), Counter()
    for (before, token), n in own_pairs.items():
        seen[before] += n
        covered[before] += share[token]

    def probability(before, token) -> float:
        events = max(single[before], seen[before] + 0.5)
        if (before, token) in own_pairs:
            return own_pairs[before, token] / events
        backoff = (1 - seen[before] / events) / max(1 - covered[before], unseen) if before in single else 1
        return backoff * share.get(token, unseen)

    rows = queries.text_probabilities(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(math.log10((single[t] + 0.5) / (total + 0.5 * (len(single) + 1))) for t in words)
        score = sum(math.log10(probability(b, t)) for b, t in zip([end, *words], words))
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held_out, len(words), total)
        assert r.n_known == sum(t in single for t in words)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(score, rel=1e-6)
