"""Document quality by attention over passages.

A document is a bag of passages and has one label.  Every passage is encoded, gated attention
learns from the document labels how much each passage says, and the weighted sum of the
passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE = 512  # bytes
BLOCK = 2048 * PASSAGE  # bytes encoded at a time, which bounds the memory that long texts take
#: Passages of one document that the model is fitted on, at most; scores use all.
TRAINING_PASSAGES = 64
LAGS = range(2, 25)
#: Kinds of characters whose neighbourhoods describe a passage; all others are one more kind.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".", ",;:",
         "'\"", "-", "!?", "|/\\", "#$%&*@^~+=", "<>[](){}")


def kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), np.int64)
    table[128:] = 0  # parts of accented and non-Latin letters
    for kind, chars in enumerate(KINDS):
        table[list(chars.encode())] = kind
    return table


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the first row of each text.

    Passages have the same size in texts of every length and cover the whole text; an empty or null
    text has one passage of zeros.
    """
    encoded, first, passages, block, size = [], [], 0, [], 0
    for text in texts:
        data = (text or "").encode()
        first.append(passages)
        passages += max(1, -(-len(data) // PASSAGE))
        for i in range(0, max(len(data), 1), BLOCK):
            part = data[i:i + BLOCK]
            if block and size + len(part) > BLOCK:
                encoded.append(encode_block(block))
                block, size = [], 0
            block.append(part)
            size += len(part)
    return np.vstack([*encoded, encode_block(block)]), np.array(first)


def encode_block(block: list[bytes]) -> np.ndarray:
    """A row for each passage: the square roots of the shares of character-kind pairs, and how often a
    byte equals the one some bytes earlier (repeated words)."""
    table, kinds, pad = kind_table(), len(KINDS) + 1, b"\0" * max(LAGS)
    parts, lengths, passages = [], [], 0
    for data in block:
        cuts = [min(PASSAGE, len(data) - i) for i in range(0, len(data), PASSAGE)] or [0]
        passages += len(cuts)
        parts += [data, pad]
        lengths += [*cuts, -1]
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array(lengths)
    real = sizes >= 0
    owner = np.repeat(np.where(real, np.cumsum(real) - 1, passages), np.where(real, sizes, len(pad)))
    kind = table[data]
    count = np.maximum(sizes[real], 1)[:, None]
    pairs = np.bincount(owner[:-1] * kinds**2 + kind[:-1] * kinds + kind[1:], minlength=(passages + 1) * kinds**2)
    out = [np.sqrt(pairs[:passages * kinds**2].reshape(passages, -1) / count)]
    for lag in LAGS:
        same = owner[lag:][data[lag:] == data[:-lag]]
        out.append(np.bincount(same, minlength=passages + 1)[:passages, None] / count)
    return np.hstack(out).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: dict, x: np.ndarray, first: np.ndarray) -> dict:
    owner = np.repeat(np.arange(len(first)), np.diff([*first, len(x)]))
    h = np.tanh((x - model["mean"]) / model["scale"] @ model["W"] + model["b"])
    t, s = np.tanh(h @ model["V"]), sigmoid(h @ model["U"])
    e = (t * s) @ model["w"]
    e = np.exp(e - np.maximum.reduceat(e, first)[owner])
    a = e / np.add.reduceat(e, first)[owner]
    z = np.add.reduceat(a[:, None] * h, first)
    return {"owner": owner, "h": h, "t": t, "s": s, "a": a, "z": z, "p": sigmoid(z @ model["c"] + model["d"])}


def fit(x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 150, width: int = 16, rate: float = 0.02) -> dict:
    """Fit encoder, gated attention and score together by Adam on the log-loss of the labels."""
    rng = np.random.default_rng(7)
    new = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    model = {"W": new(x.shape[1], width), "b": new(width) * 0, "V": new(width, 8), "U": new(width, 8), "w": new(8),
             "c": new(width), "d": np.zeros(1, np.float32), "mean": x.mean(0), "scale": x.std(0) + 0.02}
    normal = (x - model["mean"]) / model["scale"]
    names = ["W", "b", "V", "U", "w", "c", "d"]
    mean, var = ({n: np.zeros_like(model[n]) for n in names} for _ in range(2))
    for step in range(1, steps + 1):
        f = forward(model, x, first)
        owner, h, t, s, a = f["owner"], f["h"], f["t"], f["s"], f["a"]
        off = ((f["p"] - labels) / len(labels)).astype(np.float32)
        back = (off[:, None] * model["c"])[owner]
        gain = (back * h).sum(1)
        de = a * (gain - np.add.reduceat(a * gain, first)[owner])
        dg = de[:, None] * model["w"]
        dt, ds = dg * s * (1 - t * t), dg * t * s * (1 - s)
        dh = (a[:, None] * back + dt @ model["V"].T + ds @ model["U"].T) * (1 - h * h)
        grads = {"W": normal.T @ dh + 1e-4 * model["W"], "b": dh.sum(0), "V": h.T @ dt, "U": h.T @ ds,
                 "w": (t * s).T @ de, "c": f["z"].T @ off + 1e-4 * model["c"], "d": off.sum(keepdims=True)}
        for n in names:
            mean[n] = 0.9 * mean[n] + 0.1 * grads[n]
            var[n] = 0.99 * var[n] + 0.01 * grads[n] ** 2
            model[n] = (model[n] - rate * (mean[n] / (1 - 0.9**step))
                        / (np.sqrt(var[n] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train_quality_model(labelled: DataFrame) -> dict | None:
    """Fit on rows ``text, quality`` (1 good, 0 bad), which the caller has bounded.

    Passages are encoded on the executors; only the features of at most ``TRAINING_PASSAGES`` passages
    a document, evenly spaced over it, reach the driver. Without any labelled row there is no model (None).
    """

    @F.pandas_udf("passages binary")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        x, first = encode_passages(list(texts))
        picked = (p[np.linspace(0, len(p) - 1, min(len(p), TRAINING_PASSAGES)).astype(int)] for p in np.split(x, first[1:]))
        return pd.DataFrame({"passages": [p.astype(np.float16).tobytes() for p in picked]})

    rows = labelled.where(F.col("quality").isin(0, 1)).select("quality", encoded("text").alias("e")).collect()
    if not rows:
        return None
    width = (len(KINDS) + 1) ** 2 + len(LAGS)
    # The order of the rows must not depend on which task ended first.
    bags = sorted((bytes(r["e"]["passages"]), r["quality"]) for r in rows)
    x = np.frombuffer(b"".join(b for b, _ in bags), np.float16).astype(np.float32).reshape(-1, width)
    first = np.cumsum([0, *(len(b) // (2 * width) for b, _ in bags[:-1])])
    return fit(x, first, np.array([q for _, q in bags], np.float32))


def quality_score(text: Column, model: dict | None) -> Column:
    """The probability (0 to 1) that a text is good; 0.5 for every text without a model."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if model is None or texts.empty:
                yield pd.Series(0.5, index=texts.index, dtype="float64")
            else:
                yield pd.Series(forward(model, *encode_passages(list(texts)))["p"].astype("float64"))

    return score(text)
