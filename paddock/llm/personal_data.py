"""Finding and redacting personal data by candidate gradient boosting.

Strict patterns find addresses, numbers and cards whose form can be checked;
these always count.  Besides, generous generators propose further spans:
disguised e-mail addresses, national phone and identity numbers, secrets.
Boosted trees judge each proposal by its format and its surroundings, and a
threshold calibrated for its kind decides.
"""

from __future__ import annotations

import bisect
import functools
import random
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.boosted_trees import BoostedTrees
from paddock.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone", "id", "secret")
BASE_KINDS = KINDS[:4]
Span = tuple[int, str, int]  # start, kind, end

LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[\w-]")

GENERATORS = ("email", "number", "secret")
DISGUISED = re.compile(r"[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,64}){1,4}", re.I)
NUMBER_RUN = re.compile(r"(?<![\w.+-])\(?[0-9][0-9 ().-]{6,}+")
NUMBER_FORM = re.compile(  # looks ahead only, so that numbers are found at every start, overlapping ones included
    r"(?<![\w.+-])(?=((?:\(0?[0-9]{3}\)|0?[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-]))")
SECRET = re.compile(r"(?<![\w+/-])[A-Za-z0-9_+/-]{12,}+")
PHONE_CUE = re.compile(r"\b(?:tel|phone|call|mobile|fax|cell)\b\W*$", re.I)
ID_CUE = re.compile(r"\b(?:ssn|passport|social security|tax id|insurance)\b\W*$", re.I)
SECRET_CUE = re.compile(r"(?:token|secret|key|password|passwd|pwd|bearer)\W*$", re.I)
OTHER_CUE = re.compile(r"\b(?:order|invoice|version|isbn|page|pages|year|no|commit|from|in|build)\b\W*$", re.I)
PHONE_FORM = re.compile(r"\(?0?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}")
ID_FORM = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
DATE_FORM = re.compile(r"(?:19|20)[0-9]{2}[-./ ][0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2}")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def checked_spans(text: str) -> list[Span]:
    """Spans that a strict pattern and its check confirm, per kind leftmost and without overlap."""
    found: list[Span] = []
    at, after = text.find("@"), 0
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            after = domain.end()
            found.append((start, "email", after))
        at = text.find("@", at + 1)
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), "ip", m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), "card", m.end()))
        for m in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def proposals(text: str) -> set[tuple[str, int, int]]:
    """Everything that might be personal data, by generator; spans may overlap.

    Numbers are proposed both as the longest run of digits and separators and
    in each usual form, wherever one starts: two numbers in a row, or a number
    and a year, are one run but hold numbers of their own.
    """
    found = set()
    if any(at in text for at in ("(at)", "[at]", "(AT)", "[AT]")):
        found.update(("email", *m.span()) for m in DISGUISED.finditer(text))
    if DIGIT.search(text):
        for m in NUMBER_RUN.finditer(text):
            end = m.start() + len(m[0].rstrip(" ().-"))
            if end - m.start() >= 7 and not WORD.match(text, end):
                found.add(("number", m.start(), end))
        found.update(("number", *m.span(1)) for m in NUMBER_FORM.finditer(text))
        found.update(("secret", *m.span()) for m in SECRET.finditer(text) if DIGIT.search(text, *m.span()))
    return found


def span_features(name: str, text: str, start: int, end: int) -> list[float]:
    """Format and context of a proposal."""
    span, left = text[start:end], text[max(0, start - 24):start]
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:], strict=False))
    return [
        GENERATORS.index(name), len(span), digits, digits / len(span), letters / len(span), len(set(span)) / len(span),
        changes, len(re.findall(r"[ ().-]", span)), sum(c.isupper() for c in span) / len(span),
        bool(PHONE_FORM.fullmatch(span)), bool(ID_FORM.fullmatch(span)), bool(DATE_FORM.match(span)),
        bool(PHONE_CUE.search(left)), bool(ID_CUE.search(left)), bool(SECRET_CUE.search(left)), bool(OTHER_CUE.search(left)),
        left[-1:] in ("\"", "'", "=", ":"), bool(re.fullmatch(r"[0-9a-f]+", span)), len(re.findall(r"[_/-]", span)) / len(span),
    ]


def example(rng: random.Random) -> tuple[str, str, int, int, bool]:
    """A training example made up from a template: generator, text, span, and whether it is personal data.

    No real data of this kind is labelled; numbers, names and secrets are random.
    """
    word = lambda low=2, high=9: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(low, high)))
    d = lambda n: "".join(rng.choices(string.digits, k=n))
    mixed = lambda n, letters=string.ascii_letters: "".join(rng.choices(letters + string.digits * 2, k=n)) + d(1)
    year = lambda: str(rng.randint(1900, 2030))
    phone = lambda: rng.choice([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"{d(3)}.{d(3)}.{d(4)}", f"0{d(3)} {d(3)} {d(4)}"])
    quote = rng.choice(["\"", "'", ""])
    name, yes, cue, value = rng.choice([
        ("number", True, rng.choice(["", "call ", "tel: ", "phone ", word() + " "]), phone()),
        ("number", True, rng.choice(["ssn ", "SSN: ", "social security ", word() + " "]), f"{d(3)}-{d(2)}-{d(4)}"),
        ("email", True, rng.choice(["", "mail "]), f"{word()} (at) {word()} {rng.choice(['(dot)', '.'])} {rng.choice(['com', 'org', 'net'])}"),
        ("secret", True, rng.choice(["token", "secret", "api_key", "password", "key"]) + rng.choice(["=", " = ", ": "]) + quote, mixed(rng.randint(15, 48))),
        ("secret", True, rng.choice(["token", "secret", "key"]) + rng.choice(["=", " = "]) + quote, mixed(rng.choice([19, 31, 39, 63]), "abcdef")),
        ("secret", True, word() + " ", "AKIA" + mixed(15, string.ascii_uppercase)),
        ("number", False, rng.choice(["in ", "from ", ""]), rng.choice([f"{year()}-{year()}", f"{year()}-0{d(1)}-1{d(1)}", f"1{d(1)}.0{d(1)}.{year()}"])),
        ("number", False, rng.choice(["order ", "no. ", "invoice ", word() + " "]), d(rng.randint(7, 14))),
        ("number", False, word() + " ", " ".join(d(rng.randint(1, 3)) for _ in range(rng.randint(4, 6)))),
        ("number", False, rng.choice(["isbn ", "version ", "pages "]), f"{d(3)}-{d(1)}-{d(4)}-{d(4)}-{d(1)}"),
        ("number", False, rng.choice(["", "call ", "tel: ", word() + " "]), f"{phone()} {rng.choice([phone(), year(), d(2)])}"),
        ("secret", False, rng.choice(["", "call ", "tel: ", "ssn ", word() + " "]), rng.choice([f"{d(3)}-{d(3)}-{d(4)}", f"{d(4)}-{d(2)}-{d(5)}", d(14)])),
        ("secret", False, word() + " ", rng.choice("_-/").join([word(4), word(5), d(rng.randint(1, 4)), word(3)])),
        ("secret", False, word() + " ", word(8, 14) + word(4) + d(rng.randint(1, 4))),
        ("secret", False, rng.choice(["commit ", "build "]), mixed(39, "abcdef")),
        ("secret", False, word() + " ", f"{word(3)}_{year()}{d(4)}_{d(6)}"),
    ])
    text = f"{word()} {word()} {cue}{value}{quote if cue[-1:] == quote else ''} {word()}"
    start = text.index(cue + value) + len(cue)
    return name, text, start, start + len(value), yes


@functools.cache
def proposal_judge(examples: int = 4000, precision: float = 0.995, seed: int = 1) -> tuple[BoostedTrees, dict[str, float]]:
    """The trees, and for each generator the log odds from which this share of accepted proposals is right.

    Three quarters of the examples fit the trees, the rest calibrate the thresholds.
    """
    rng = random.Random(seed)
    made = [example(rng) for _ in range(examples)]
    x, y = np.array([span_features(*m[:4]) for m in made], float), np.array([m[4] for m in made], float)
    part = 3 * examples // 4
    trees = BoostedTrees().fit(x[:part], y[:part])
    odds = np.array([trees.log_odds(row) for row in x[part:].tolist()])
    limits = {}
    for name in GENERATORS:
        own = np.array([m[0] == name for m in made[part:]])
        order = np.argsort(-odds[own])
        right = np.cumsum(y[part:][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        limits[name] = max(float(odds[own][order][good[-1]]), 0.0) if len(good) else float("inf")
    return trees, limits


def personal_spans(text: str, trees: BoostedTrees, limits: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """The checked spans of a text, and all spans: those and the accepted proposals that overlap none of them.

    Of accepted proposals that overlap each other the likeliest stays; of equally likely ones the longest, then the first.
    """
    base = checked_spans(text)
    taken = []  # places of spans without overlap, in order
    for start, _, end in base:
        if taken and start < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(taken[-1][1], end))
        else:
            taken.append((start, end))

    def free(start: int, end: int) -> int | None:
        """Where a span belongs among those taken, if it overlaps none."""
        at = bisect.bisect_left(taken, (end,))
        return at if not at or taken[at - 1][1] <= start else None

    accepted = []
    for name, start, end in proposals(text):
        if free(start, end) is not None:
            odds = trees.log_odds(span_features(name, text, start, end))
            if odds >= limits[name]:
                accepted.append((-odds, start - end, start, name))
    found = list(base)
    for _, length, start, name in sorted(accepted):
        end = start - length
        at = free(start, end)
        if at is not None:
            taken.insert(at, (start, end))
            found.append((start, name if name != "number" else "id" if ID_FORM.fullmatch(text[start:end]) else "phone", end))
    return base, sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def personal_data(text: Column) -> Column:
    """struct(n_email, n_ip, n_card, n_phone, n_spans, base, spans): counts of checked and of all spans, and both lists as text.

    Places are code points, ends exclusive.  A null text is an empty one.
    """
    trees, limits = proposal_judge()
    kinds = [pa.int64()] * 5 + [pa.string()] * 2
    names = [f"n_{k}" for k in BASE_KINDS] + ["n_spans", "base", "spans"]

    def compute(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            base, spans = personal_spans(t.as_py() or "", trees, limits)
            rows.append((*[sum(s[1] == k for s in base) for k in BASE_KINDS], len(spans), listed(base), listed(spans)))
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return F.arrow_udf(compute, ", ".join(f"{n} {'long' if n[:2] == 'n_' else 'string'}" for n in names))(text)


def redacted(text: Column) -> Column:
    """The text with every span of personal data replaced by its kind in brackets; null stays null."""
    trees, limits = proposal_judge()

    def redact(value: str | None) -> str | None:
        if not value:
            return value
        out, at = [], 0
        for start, kind, end in personal_spans(value, trees, limits)[1]:
            if start >= at:
                out += [value[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        return "".join(out) + value[at:]

    return F.arrow_udf(lambda texts: pa.array([redact(t.as_py()) for t in texts], pa.string()), "string")(text)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("p"))
    return docs.select("doc_id", *[f"p.n_{k}" for k in BASE_KINDS], F.sha2(F.col("p.base").cast("binary"), 256).alias("base_sha256"), "p.spans", "p.n_spans")
