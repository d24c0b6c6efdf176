"""Phrase mining, licence notices and lexical search against brute force, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from paddock.llm import lexical_search, license_notices, phrase_mining


def lowered(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words, so that phrases repeat, and odd rows."""
    rng = random.Random(3)
    words = ["new", "York", "city", "of", "the", "été", "x1", "a\x00b", "LONG" * 20, "(end)"]
    texts = [" ".join(rng.choices(words, weights=range(10, 0, -1), k=rng.randint(1, 90))) for _ in range(120)]
    texts = [t.replace(" of ", rng.choice([" of ", ". of ", "\tof\n", " of, "])) for t in texts]
    data = [(i, t, [None, "und", "en", "fr\n"][i % 4]) for i, t in enumerate(texts)]
    return [*data, (200, None, "en"), (201, "", "en"), (202, " ,.;", None), (203, texts[0], "de"), (203, texts[0], "de"), (None, texts[1], "en"),
            (204, "new york " * 3000, "en"), (205, "y" * 3000 + " \U0001F600 End", "en")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).checkpoint()


def expected_phrases(rows, least: int, top: int) -> list[tuple]:
    found, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * count[p[i:i + k]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("ranks", [1 << 16, 5])
def test_phrases_match_all_counts(docs, rows, ranks):
    found = phrase_mining.collocations(docs, least=8, top=25, ranks=ranks).collect()
    expected = expected_phrases(rows, 8, 25)
    assert expected and sorted(map(tuple, found)) == expected


def test_full_and_thin_tiles_are_counted_alike():
    rng = np.random.default_rng(1)
    left, right = (np.concatenate([rng.integers(0, 300, 70_000), rng.integers(0, 60_000, 500)]) for _ in range(2))
    pairs = Counter(zip(left.tolist(), right.tolist(), strict=True))
    assert {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, phrase_mining.tile_counts(left, right)), strict=True)} == pairs


def test_no_phrases_in_an_empty_table(docs):
    assert phrase_mining.collocations(docs.limit(0)).isEmpty()


def license_row(doc_id, text) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    places = [(i, label) for p, label in license_notices.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    base, more, best = {label for _, label in places}, set(), 0.0
    for start in range(0, len(words), license_notices.BLOCK // 2):
        block = set(words[start:start + license_notices.BLOCK])
        for label, notice in license_notices.NOTICES:
            notice = set(notice.split())
            if 100 * len(notice & block) >= license_notices.CONTAINED * len(notice):
                more.add(label)
                best = max(best, len(notice & block) / len(notice))
    ends = (min(places)[0], max(places)[0]) if places else (None, None)
    return doc_id, len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(base | more)), 1.0 if places else best


def test_notices_match_every_block(spark, docs, rows):
    rng = random.Random(5)
    texts = ["Cc-BY cc by the APACHE  License; mit license", "gnu general public licenses", "CC\nBY\U0001F600", "mit licenseé"]
    for _, notice in license_notices.NOTICES:
        words = notice.split()
        for gone in range(3):
            kept = [w for w in words if w not in rng.sample(words, gone)]
            texts.append("word " * rng.randint(0, 200) + ", ".join(rng.sample(kept, len(kept))).upper() + " end" * rng.randint(0, 70))
    data = [(i % 7 or None, t) for i, t in enumerate(texts)] + [(r[0], r[1]) for r in rows]
    found = license_notices.document_notices(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(license_row(*r)) for r in data)


def test_notices_are_told_apart(spark):
    data = [(i, notice) for i, (_, notice) in enumerate(license_notices.NOTICES)]
    for row in license_notices.document_notices(spark.createDataFrame(data, "doc_id long, text string")).collect():
        label = license_notices.NOTICES[row["doc_id"]][0]
        assert set(row["labels"].split(",")) - {"cc-by"} == {label} - {"cc-by"}


def expected_ranking(rows, items, top: int) -> list[tuple]:
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
    docs = [(r[0], Counter(terms(r[1]))) for r in rows if terms(r[1])]
    n, every = len(docs), sum(sum(c.values()) for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    out = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in wanted}
        scores = []
        for doc_id, c in docs:
            m = 50 + (50 * sum(c.values()) * n) // every
            scores.append((-sum(weight[t] * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m)) for t in wanted if c[t]), doc_id is None, doc_id or 0))
        out += [(item, i + 1, None if no_id else doc_id, -s) for i, (s, no_id, doc_id) in enumerate(sorted(x for x in scores if x[0])[:top])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("postings", [1 << 20, 40])
def test_ranking_matches_all_scores(spark, docs, rows, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "POSTINGS_AT_ONCE", postings)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 1 << 20 if postings > 40 else 30)
    items = [(1, "York city"), (2, "X1 end end"), (3, None), (4, "unknown words"), (5, "the"), (5, "LONG new"), (6, ""), (7, "été \U0001F600")]
    found = lexical_search.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), top=9).collect()
    assert sorted(map(tuple, found), key=repr) == expected_ranking(rows, items, 9)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "york")], "item_id long, text string")
    assert lexical_search.ranked_documents(docs.limit(0), items).isEmpty()
    assert lexical_search.ranked_documents(docs, items.limit(0)).isEmpty()
