"""The training-data operators against brute force, round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import (
    language_id,
    language_model,
    mixing,
    near_duplicates,
    nearest_vectors,
    packing,
    personal_data,
    quality_ranking,
    quality_rules,
    repeated_passages,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score double"


def sentence(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    """``n`` words of the invented language that uses these letters."""
    known = random.Random(letters)
    words = ["".join(known.choices(letters, k=known.randint(2, 6))) for _ in range(150)]
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: two invented languages, copies, near copies, and odd rows."""
    rng = random.Random(4)
    texts = [(i, sentence(rng, rng.randint(20, 120), "abcdefgh" if i % 2 else "stuvwxyz"), "ab" if i % 2 else "st", f"s{i % 3}", 0.5) for i in range(60)]
    words = texts[1][1].split()
    near = " ".join([*words[:-1], "changed"])
    texts += [(100, texts[1][1], "ab", "s0", None), (101, near.upper(), "ab", None, None), (102, texts[2][1] + " " + texts[4][1], "st", "s1", None)]
    texts += [(103, None, None, None, None), (104, "", "ab", "s1", 1.0), (105, "...", None, "s2", None), (None, "no id here", None, "s2", None)]
    texts += [(106, "tab\tline\n\nline\n" * 40, "ab", "s0", None), (106, "tab\tline\n\nline\n" * 40, "ab", "s0", None), (107, "ab " * 20_000, "ab", "s2", None)]
    return texts


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def lowered(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_id(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = []
    for _, text, *_ in rows:
        w = lowered(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i, s in enumerate(sets):
        for j in range(i):
            both = len(s & sets[j])
            if both and 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                label = [label[j] if x == label[i] else x for x in label]
    ids = [r[0] for r in rows]
    smallest = [min((ids[j] for j in range(len(rows)) if label[j] == label[i] and ids[j] is not None), default=None) for i in range(len(rows))]
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert by_id((r.doc_id, r.n_shingles, r.component_id) for r in found) == by_id(zip(ids, map(len, sets), smallest, strict=True))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_documents_with_missing_or_repeated_ids_stay(spark):
    rng = random.Random(9)
    one, two, three, four = (sentence(rng, 60) for _ in range(4))
    data = [(None, one, "s"), (None, two, "s"), (7, three, "s"), (7, four, "s"), (7, four, "s"), (8, three + " end", "s"), (None, four + " end", "s")]
    frame = spark.createDataFrame(data, "doc_id long, text string, source string")
    kept = corpus_pipeline.without_near_duplicates(spark, frame, "")
    assert by_id(kept.collect()) == by_id([(None, one, "s"), (None, two, "s"), (7, three, "s"), (7, four, "s")])
    assert {r.text for r in corpus_pipeline.mixed_to_weights(spark, kept, "").collect()} == {one, two, three, four}


def test_a_copy_without_id_leaves_the_group_its_smallest_id(spark):
    text = sentence(random.Random(2), 40)
    frame = spark.createDataFrame([(None, text), (5, text), (9, text + " end")], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(frame).collect()
    assert by_id((r.doc_id, r.component_id, r.kept) for r in found) == by_id([(None, 5, False), (5, 5, True), (9, 5, False)])


def test_links_of_large_buckets_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 0)
    rng = random.Random(1)
    base = sentence(rng, 200).split()
    copies = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 200, 10)]
    frame = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(frame).collect()} == {0}


def test_repeated_passages_match_all_strings(docs, rows):
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(d[k:k + 200] for _, d in data for k in range(len(d) - 199))
    expected = []
    for i, d in data:
        steps = np.zeros(len(d) + 1, int)
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                steps[k] += 1
                steps[k + 200] -= 1
        gone = np.cumsum(steps[:-1]) > 0
        expected.append((i, len(d), np.frombuffer(d, np.uint8)[~gone].tobytes(), int((np.diff(np.append(False, gone).astype(int)) == 1).sum())))
    found = repeated_passages.without_repeats(docs).collect()
    assert by_id((r.doc_id, r.n_bytes, bytes(r.kept), r.n_spans) for r in found) == by_id(expected)


def test_many_contexts_of_an_anchor_are_counted_alike(docs, monkeypatch):
    searched = by_id((r.doc_id, bytes(r.kept)) for r in repeated_passages.without_repeats(docs).collect())
    monkeypatch.setattr(repeated_passages, "SEARCHED_CONTEXTS", 0)
    assert by_id((r.doc_id, bytes(r.kept)) for r in repeated_passages.without_repeats(docs).collect()) == searched


def test_rows_that_share_half_an_id_keep_their_own_cuts(docs, monkeypatch):
    cuts = lambda: by_id((r.doc_id, bytes(r.kept)) for r in repeated_passages.without_repeats(docs).collect())
    expected, whole_id = cuts(), repeated_passages.row_id
    monkeypatch.setattr(repeated_passages, "row_id", lambda *row: whole_id(*row).withField("a", F.lit(0).cast("long")))
    assert cuts() == expected


def test_quality_rule_measurements(docs, rows):
    expected = []
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected.append((i, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)))
    ledger = quality_rules.rule_ledger(docs)
    assert by_id((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()) == by_id(expected)
    few = {r.rule: r.failed for r in quality_rules.ablations(ledger, "base").collect()}["few_words"]
    assert few == sum(e[1] < 10 for e in expected)


def test_mix_meets_targets(docs):
    mix = mixing.mixed_copies(docs)
    again = by_id(mixing.mixed_copies(docs.repartition(5)).collect())
    found = mix.collect()
    assert by_id(found) == again
    largest = 60_000
    total = sum(r["size"] for r in found)
    targets = {r.key: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for key, target in targets.items():
        own = [r for r in found if r.key == key]
        assert all(0 <= r.copies <= 2 for r in own) and target <= 2 * sum(r["size"] for r in own) + 1e-6
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= largest / 2


def targets_by_filling(sizes: dict) -> dict:
    """Targets by the rule in words: share by weight, fill what is above its limit, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, targets = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] if s in full else unit * weights[s] for s in open_}
        if not full:
            return targets
        left, open_ = left - sum(targets[s] for s in full), open_ - full


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100, "d": 100}, {"a": 10, "b": 900, "c": 5, "d": 300, None: 40}, {"a": 7}])
def test_source_targets_follow_the_weights(spark, sizes):
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    found = {r.key: r.target for r in mixing.mixed_copies(docs).collect()}
    assert found == pytest.approx({"" if s is None else f"={s}": t for s, t in targets_by_filling(sizes).items()})


def test_long_documents_are_drawn_more_often(spark):
    rows = [(i if i % 3 else None, f"n{i} " + "w " * (9 if i % 2 else 89), "s") for i in range(4000)]
    found = mixing.mixed_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    twice = {n: sum(r.copies == 2 for r in found if r["size"] == n) / 2000 for n in (10, 90)}
    assert abs(sum(r.copies * r["size"] for r in found) - found[0].target) <= 45
    # The odds of both sizes are as 9 to 1.
    assert twice[90] / (1 - twice[90]) == pytest.approx(9 * twice[10] / (1 - twice[10]), rel=0.35)
    without_id = {r.copies for r in found if r.doc_id is None}
    assert without_id == {1, 2}


def test_packing_is_a_round_trip(docs, rows):
    ranks = packing.vocabulary_file()
    encoding = packing.load_encoding(ranks)
    pieces = packing.packed_pieces(docs, ranks, with_ids=True).collect()
    places: dict[int, list] = {}
    texts: dict[tuple, bytes] = {}
    for p in sorted(pieces, key=lambda p: p.start):
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id != 106:  # this row comes twice
            texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.ids)
    for row in rows:
        if row[0] != 106:
            assert encoding.decode(np.frombuffer(texts[row[0]], "<u4").tolist()[:-1]) == (row[1] or "")
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS


def test_pipeline_delivers_the_token_ids(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 40_000)
    encoding = packing.load_encoding(packing.vocabulary_file())
    ids: dict[int, bytes] = {}
    pieces = corpus_pipeline.packed(spark, docs.where("doc_id != 106"), "").collect()
    for p in sorted(pieces, key=lambda p: p.start):
        ids[p.doc_id] = ids.get(p.doc_id, b"") + bytes(p.ids)
    assert {i: encoding.decode(np.frombuffer(x, "<u4").tolist()[:-1]) for i, x in ids.items()} == {
        r[0]: r[1] or "" for r in rows if r[0] not in (None, 106)}
    assert len({p.sequence_id >> 32 for p in pieces}) > 1


def test_chunked_encoding_equals_the_tokenizer():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    chunks = packing.ChunkIds(packing.load_encoding(packing.vocabulary_file()))
    for text in ["", " ", "a b", " a  b ", "it's  's\n\n x\ty", "été ß x", "x" * 5000, "<|endoftext|> y", "a <|endoftext|><|endoftext|>b  c"]:
        assert np.frombuffer(chunks.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 16))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [None] + [1.0] * 15), (0, x[0].tolist())]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    vectors = nearest_vectors.usable_vectors(frame)
    found = nearest_vectors.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10, block_rows=1500).collect()
    hits = 0
    for q in range(0, 4000, 100):
        scores = x @ x[q]
        scores[q] = -np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and all(abs(scores[r.vec_id] - r.score) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 400


def test_languages_of_held_out_texts(docs):
    passages = language_id.language_passages(docs.where("doc_id % 3 != 0 or doc_id is null"))
    found = docs.where("doc_id < 60 and doc_id % 3 = 0").select("lang", language_id.language_classifier(passages)(F.col("text")).alias("f")).collect()
    assert found and all(r.lang == r.f.lang for r in found)
    odd = docs.where("doc_id in (103, 104, 105)").select(language_id.language_classifier(passages)(F.col("text")).alias("f")).collect()
    assert {(r.f.lang, r.f.score, r.f.rejected) for r in odd} == {("und", 0.0, True)}


def test_short_clean_texts_keep_their_language(spark, docs):
    classify = language_id.language_classifier(language_id.language_passages(docs.where("doc_id < 60")))
    rng = random.Random(8)
    texts = [(n, lang, sentence(rng, n, letters)) for n in (1, 2, 3, 5, 20) for lang, letters in (("ab", "abcdefgh"), ("st", "stuvwxyz")) for _ in range(40)]
    found = spark.createDataFrame(texts, "words int, lang string, text string").select("words", "lang", classify(F.col("text")).alias("f")).collect()
    lost = Counter(r.words for r in found if r.f.rejected or r.f.lang != r.lang)
    assert all(lost[n] <= 4 for n in (1, 2, 3, 5, 20)), lost


def test_clean_labelled_documents_are_not_rejected(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    found = language_id.document_languages(spark, sf001).join(labels.where("quality = 1"), "doc_id").join(docs, "doc_id")
    lost = found.groupBy(F.least(F.size(F.split("text", " ")), F.lit(20)).alias("words")).agg(F.sum(F.col("rejected").cast("int")).alias("lost"))
    assert {r.words: r.lost for r in lost.collect() if r.lost} == {}


def test_quality_ranking_orders_held_out_texts(spark):
    rng = random.Random(3)
    made = [(i, sentence(rng, 60) if i % 4 else " | ".join(sentence(rng, 60).split()), int(i % 4 > 0)) for i in range(200)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, quality int")
    rank = quality_ranking.quality_ranker(labelled.where("doc_id < 150"))
    assert all((r.score >= 0.7) == (r.quality == 1) for r in labelled.where("doc_id >= 150").select("quality", rank(F.col("text")).alias("score")).collect())
    assert 0 <= spark.sql("select string(null) as text").select(rank(F.col("text")).alias("s")).first().s <= 1


def test_quality_ranking_compares_every_labelled_row(spark):
    """Made-up features; one label is so rare that its rows join several groups."""
    rng = np.random.default_rng(5)
    made = [(i, i % 100 > 0, rng.normal(i % 100 > 0, 1, quality_ranking.N_FEATURES).tolist()) for i in range(3000)]
    groups = quality_ranking.comparison_groups(spark.createDataFrame(made, "doc_id long, good boolean, x array<double>"), 2970, 30, size=100).collect()
    features = lambda side: {tuple(x) for g in groups for x in np.reshape(g[side], (-1, quality_ranking.N_FEATURES))}
    assert all(g.good and g.poor for g in groups) and len(groups) == 30
    assert (features("good"), features("poor")) == tuple({tuple(x) for _, good, x in made if good == side} for side in (True, False))

    good, poor, weights = rng.normal(size=(3, 14)), rng.normal(size=(2, 14)), rng.normal(size=14)
    gaps = [a - b for a in good for b in poor]
    chances = [1 / (1 + np.exp(g @ weights)) for g in gaps]
    expected = [[6], sum(p * g for p, g in zip(chances, gaps, strict=True)), sum(p * (1 - p) * np.outer(g, g) for p, g in zip(chances, gaps, strict=True)).ravel()]
    assert np.allclose(quality_ranking.pair_sums(good, poor, weights), np.concatenate(expected))


def test_personal_data():
    trees, limits = personal_data.proposal_judge()
    # Made-up personal data.
    text = 'é call (521) 555-6210, a.b@c.org 10.0.0.1 token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" 4390698575873170 +1 (521) 555-6210 on 2021-03-04'
    base, spans = personal_data.personal_spans(text, trees, limits)
    assert [(k, text[a:b]) for a, k, b in base] == [("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4390698575873170"), ("phone", "+1 (521) 555-6210")]
    assert {text[a:b] for a, _, b in spans} >= {"9f8e7d6c5b4a39281706f5e4d3c2b1a0", "(521) 555-6210"}
    assert not any(text[a:b].startswith("2021") for a, _, b in spans)


@pytest.mark.parametrize(("text", "expected"), [  # made-up numbers
    ("521-555-6210 521-555-6211", [(0, "phone", 12), (13, "phone", 25)]),
    ("call 521-555-6210 2019 again", [(5, "phone", 17)]),
    ("(521) 555-6210, 0201 555 1234", [(0, "phone", 14), (16, "phone", 29)]),
    ("ssn 123-45-6789", [(4, "id", 15)]),
    ("in 1999-2004, pages 12", []),
])
def test_likeliest_of_overlapping_numbers_is_personal_data(text, expected):
    assert personal_data.personal_spans(text, *personal_data.proposal_judge())[1] == expected


def by_plain_patterns(text: str) -> list[tuple]:
    """The checked spans as the plain definition of each kind gives them."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and sum(
            sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits(t)))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    found = [(m.start(), k, m.end()) for k, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m[0])]
    return sorted(found, key=lambda s: (s[0], list(kinds).index(s[1])))


def test_checked_spans_equal_plain_patterns():
    rng = random.Random(8)
    parts = ["1", "25", "255", "300", ".", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "é", "4390698575873170", "10.0.0.1", "x@y.org"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        base, spans = personal_data.personal_spans(text, *personal_data.proposal_judge())
        assert base == by_plain_patterns(text) and set(base) <= set(spans)


def test_personal_data_of_odd_rows(docs):
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("p")).collect()
    assert len(found) == docs.count() and all(r.p.base == "" for r in found)
    assert hashlib.sha256(b"").hexdigest() == docs.sparkSession.sql("select sha2('', 256) as h").first().h


def test_language_model_counts_and_held_out_score(docs, rows):
    found = language_model.score_documents(docs, docs.where("doc_id < 40")).collect()
    counts = Counter(w for r in rows if r[0] is not None and r[0] < 40 for w in [*lowered(r[1]), ""])
    total = sum(counts.values())
    logs = lambda text: sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*lowered(text), ""])
    assert by_id((r.doc_id, r.n_tokens, round(r.base_score, 4)) for r in found) == by_id(
        (r[0], len(lowered(r[1])) + 1, round(float(logs(r[1])), 4)) for r in rows)


def test_language_model_learns_what_follows_in_every_text(docs, rows):
    texts = [[*lowered(r[1]), ""] for r in rows]
    words, first = language_model.tokens_of([" ".join(t).encode() for t in texts])
    own = np.concatenate([[0], np.unique(words[words != 0])[:100]]).astype(np.uint64)
    expected: Counter = Counter()
    for a, b in zip(first[:-1], first[1:], strict=True):
        classes = [0, 0, *language_model.classes_of(words[a:b], own).tolist()]
        expected.update((one << 16) + (two << 8) + c for two, one, c in zip(classes, classes[1:], classes[2:], strict=False))
    assert {r.triple: r["count"] for r in language_model.followers(docs, own).collect()} == expected
    assert language_model.follower_counts(docs, own).sum() == sum(map(len, texts))


def test_language_model_uses_texts_of_a_large_table_alike(spark):
    texts = spark.range(40_000).selectExpr("id as doc_id", "if(id % 100 = 7, 'rare pair', 'a b') as text")
    own = np.sort(language_model.tokens_of([b"rare pair a b"])[0])
    assert language_model.follower_counts(texts, own).sum() == 3 * 40_000


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(6)
    texts = spark.createDataFrame([(i, sentence(rng, 80, "abcdefgh" if i % 2 else "stuvwxyz")) for i in range(600)], "doc_id long, text string")
    held = language_model.score_documents(texts.where("doc_id >= 500"), texts.where("doc_id < 500")).collect()
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_empty_table(docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert mixing.mixed_copies(none).count() == 0
    assert packing.packed_pieces(none, packing.vocabulary_file()).count() == 0
    assert language_model.score_documents(none, none).count() == 0
    assert none.select(language_id.language_classifier(language_id.language_passages(none))(F.col("text"))).count() == 0
    vectors = nearest_vectors.usable_vectors(none.select("doc_id", F.array("score").alias("v")), "doc_id", "v")
    assert nearest_vectors.nearest(vectors, vectors).count() == 0


def test_numbers_of_any_length_are_judged():
    assert personal_data.checked_spans("0" * 5000 + "1.2.3.4")[0][1] == "ip"
    assert personal_data.checked_spans("9" * 5000 + ".2.3.4") == []


def test_number_signs_are_no_letters():
    assert not any(map(language_id.has_letter, ["½ ² ① Ⅷ 12 _", ""])) and language_id.has_letter("½ é")
