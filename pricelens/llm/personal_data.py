"""Personal data: fixed patterns, and a skip-chain conditional random field that adds to them.

Tokens with a digit or an at sign are the nodes of a graph.  Neighbouring tokens are linked, and so
are equal or similar tokens anywhere in the document, so what is clear in one place decides the
others.  Labels follow from loopy message passing over all documents of a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: The first two patterns where nothing before them could belong to them.
EMAIL_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL.pattern}")
IP_START = re.compile(rf"(?<![0-9]){IP.pattern}")
SIGN = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
EDGES = ".,;:!?\"'|<>[]{}"
DIGITS = re.compile(r"[0-9]+")
FOUND = "struct<base:array<struct<kind:string,start:bigint,end:bigint>>,added:array<struct<kind:string,start:bigint,end:bigint>>>"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGITS.findall(text))


def is_ip(text: str) -> bool:
    # Longer parts can't be 255 at most, unless they begin with zeros.
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


CHECKS = ((EMAIL, EMAIL_START, "@", lambda t: True), (IP, IP_START, ".", is_ip),
          (CARD, CARD, "", lambda t: 13 <= len(d := digits_of(t)) <= 19 and luhn(d)),
          (PHONE, PHONE, "+", lambda t: 9 <= len(digits_of(t)) <= 15))


def matches(pattern: re.Pattern, start: re.Pattern, text: str) -> Iterator[re.Match]:
    """The matches of ``pattern.finditer``, in time that grows with the text alone.

    A leftmost match starts where a run of its first characters does, or where the last match ended;
    trying every other place of a long run would take the square of its length.
    """
    found = start.search(text)
    while found:
        yield found
        found = pattern.match(text, found.end()) or start.search(text, found.end())


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of the leftmost matches of each pattern that pass its check."""
    return [(kind, m.start(), m.end()) for kind, (pattern, start, sign, check) in enumerate(CHECKS)
            if sign in text for m in matches(pattern, start, text) if check(m[0])]


def tokens(text: str) -> list[tuple[int, int, str]]:
    out = []
    for m in TOKEN.finditer(text):
        if SIGN.search(m[0]):  # so something is left without the marks at its ends
            own = m[0].lstrip(EDGES)
            start = m.end() - len(own)
            own = own.rstrip(EDGES)
            out.append((start, start + len(own), own))
    return out


def features(token: str) -> list[float]:
    digits = digits_of(token)
    n, plain = len(digits), re.fullmatch(r"[0-9 -]+", token) is not None
    name, at, host = token.partition("@")
    return [1, n == 0, 1 <= n <= 3, 4 <= n <= 6, n == 7, 8 <= n <= 12, 13 <= n <= 19, n > 19, plain,
            plain and 13 <= n <= 19 and luhn(digits), bool(at), bool(at and name and "." in host.strip(".")),
            token.count(".") == 3, IP.fullmatch(token) is not None and is_ip(token), token[0] == "+", token[0] == "(",
            "-" in token, any(c.isalpha() for c in token)]


def likeness(token: str) -> str:
    """What similar tokens share: the last nine digits of a long number, else the token without punctuation of numbers."""
    plain = re.sub(r"[ ().+-]", "", token.lower())
    return plain[-9:] if plain.isdigit() else plain


def graph(texts: list[str]) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes ``text number, start, end, token``, their features, and links of neighbours and of similar tokens."""
    nodes, chain, skip = [], [], []
    for number, text in enumerate(texts):
        if not SIGN.search(text):
            continue
        last, before = {}, None
        for start, end, token in tokens(text):
            place = len(nodes)
            nodes.append((number, start, end, token))
            # Only a space or two between them: parts of one number, perhaps.
            if before is not None and start - nodes[before][2] <= 2:
                chain.append((before, place))
            same = likeness(token)
            if same in last:
                skip.append((last[same], place))
            last[same] = before = place
    links = lambda pairs: np.array(pairs, np.int64).reshape(-1, 2)
    return nodes, np.array([features(n[3]) for n in nodes], float).reshape(len(nodes), len(features("0"))), links(chain), links(skip)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_personal_data(docs: DataFrame) -> dict | None:
    """Fit the field on the ``text`` of rows that the caller has bounded; the patterns label their tokens.

    Each kind of potential is fitted by itself: the tokens' by logistic regression, the links' by how much
    more often two labels meet than by chance.  The executors read the texts; only the features, labels and
    links of their tokens reach Spark's driver.  Without a token there is no model (None).
    """

    @F.pandas_udf("x binary, labels binary, chain binary, skip binary")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            nodes, x, chain, skip = graph([text])
            spans = base_spans(text)
            labels = [next((k + 1 for k, a, b in spans if a <= start and end <= b), 0) for _, start, end, _ in nodes]
            out.append((x.astype(np.uint8).tobytes(), np.array(labels, np.uint8).tobytes(), chain.tobytes(), skip.tobytes()))
        return pd.DataFrame(out, columns=["x", "labels", "chain", "skip"])

    # The order of the rows must not depend on which task ended first.
    rows = sorted(tuple(map(bytes, r["t"])) for r in
                  docs.where(F.col("text").rlike("[0-9@]")).select(labelled("text").alias("t")).collect())
    labels = np.frombuffer(b"".join(r[1] for r in rows), np.uint8)
    if not len(labels):
        return None
    x = np.frombuffer(b"".join(r[0] for r in rows), np.uint8).reshape(len(labels), -1).astype(float)
    before = np.cumsum([0, *(len(r[1]) for r in rows)])
    chain, skip = (np.vstack([np.frombuffer(r[part], np.int64).reshape(-1, 2) + n for r, n in zip(rows, before[:-1], strict=True)])
                   for part in (2, 3))
    wanted, weights = np.eye(len(KINDS) + 1)[labels], np.zeros((x.shape[1], len(KINDS) + 1))
    for _ in range(500):
        weights += 2 * (x.T @ (wanted - softmax(x @ weights)) / len(x) - 1e-4 * weights)
    share = (wanted.sum(0) + 1) / (len(x) + len(KINDS) + 1)

    def table(links: np.ndarray) -> np.ndarray:
        together = np.outer(share, share) * 10
        np.add.at(together, (labels[links[:, 0]], labels[links[:, 1]]), 1)
        return np.clip(np.log(together / together.sum() / np.outer(share, share)), -2, 2)

    # Similar tokens agree whichever comes first.
    same = table(np.vstack([skip, skip[:, ::-1]]))
    return {"weights": weights, "chain": table(chain), "skip": same}


def marginals(x: np.ndarray, chain: np.ndarray, skip: np.ndarray, model: dict, tolerance: float = 1e-3,
              rounds: int = 500) -> np.ndarray:
    """The probability of each label for each node, by loopy message passing.

    Messages pass until none changes by ``tolerance``; ``rounds`` only ends an exchange that would swing for ever.
    """
    own = x @ model["weights"]
    links = np.vstack([chain, skip])
    if not len(links):
        return softmax(own)
    tables = np.concatenate([np.repeat(model[k][None], len(p), 0) for k, p in (("chain", chain), ("skip", skip))])
    # Each link sends a message either way.
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(links))
    sent = np.zeros((len(source), own.shape[1]))
    total, live = own.copy(), np.arange(len(source))
    for _ in range(rounds):
        new = np.logaddexp.reduce((total[source[live]] - sent[back[live]])[:, :, None] + tables[live], axis=1)
        step = 0.5 * (new - new.max(1, keepdims=True) - sent[live])
        sent[live] += step
        np.add.at(total, target[live], step)
        # A message can only change again where one that still changes arrives, or while it nears its own goal.
        moved = live[np.abs(step).max(1) > tolerance]
        if not len(moved):
            break
        reached = np.zeros(len(own), bool)
        reached[target[moved]] = True
        awake = reached[source]
        awake[moved] = True
        live = np.flatnonzero(awake)
    return softmax(total)


def all_spans(texts: list[str], model: dict | None, sure: float) -> list[tuple[list, list]]:
    """Of each text the pattern's spans and the added ones, by kind, then start."""
    found = [(base_spans(t), []) if SIGN.search(t) else ([], []) for t in texts]
    nodes, x, chain, skip = graph(texts)
    if model is None or not nodes:
        return found
    chances = marginals(x, chain, skip, model)
    linked, open_span = {b: a for a, b in chain.tolist()}, {}
    for place, ((number, start, end, token), chance) in enumerate(zip(nodes, chances, strict=True)):
        label = int(chance.argmax())
        base, added = found[number]
        if not label or chance[label] < sure or any(a < end and start < b for _, a, b in base):
            continue
        part = label > 2 and len(digits_of(token)) < 13  # of a card or phone number that spaces cut
        before = open_span.get(linked.get(place))
        if part and before is not None and added[before][0] == label - 1:
            added[before] = (label - 1, added[before][1], end)
        else:
            before = len(added)
            added.append((label - 1, start, end))
        if part:
            open_span[place] = before
    for _, added in found:
        added.sort()
    return found


def find_personal_data(text: Column, model: dict | None, sure: float = 0.9) -> Column:
    """A struct ``base, added`` of spans ``kind, start, end`` (code points, end exclusive), by kind, then start.

    ``base`` is what the patterns match; ``added`` are tokens that the field labels with a chance of ``sure`` or
    more and that no pattern's span overlaps.  Null and empty texts have none.
    """

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]
        for texts in batches:
            yield pd.DataFrame([(named(b), named(a)) for b, a in all_spans([t or "" for t in texts], model, sure)],
                               columns=["base", "added"])

    return find(text)


def mask_personal_data(text: Column, model: dict | None, sure: float = 0.9) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one. Null stays null."""

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text, (base, added) in zip(texts, all_spans([t or "" for t in texts], model, sure), strict=True):
                parts, at = [], 0
                for start, end, kind in sorted((a, b, k) for k, a, b in base + added):
                    if start >= at:
                        parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                    at = max(at, end)
                out.append("".join([*parts, text[at:]]) if parts else text)
            yield pd.Series(out, dtype=object)

    return mask(text)
