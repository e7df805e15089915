"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for whole documents only, so tokens are labelled first: in a toxic document, a
word counts as toxic if it or its beginning occurs in toxic documents almost alone. The field
learns from those tokens, with features that also fit words it has not seen, and from their
neighbours through its transitions. Forward-backward gives each token's probability; what a
document's tokens say together becomes its score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .features import fold, labelled_sample

WORD = re.compile(r"\w+")
BUCKETS = 1 << 16  # weights that hashed word features share
FEATURES = 4
SAMPLE_ROWS = 2000  # labelled documents of each class that the field learns from, at most
SAMPLE_CHARS = 6000  # and their length
MEMO_WORDS = 1 << 18
STEPS = 60


def word_features(word: str) -> list[int]:
    """Buckets of the word, of its first four and five letters, and of its last four."""
    word = word.lower()
    return [zlib.crc32(word.encode()) % BUCKETS, zlib.crc32(word[:4].encode(), 1) % BUCKETS,
            zlib.crc32(word[:5].encode(), 2) % BUCKETS, zlib.crc32(word[-4:].encode(), 3) % BUCKETS]


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of state 1 for each token, and of each pair of neighbours' states.

    ``scores`` are the tokens' log-odds, one document after the other; ``transitions[a, b]``
    scores state b after a. All documents advance together, one token a step. The second
    array has the expected number of each transition in total.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    size = lengths[order]
    active = np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")  # longer than t
    (a00, a01), (a10, a11) = np.exp(transitions)
    odds = np.exp(np.clip(scores, -30, 30))
    ahead, back = np.empty_like(odds), np.ones_like(odds)  # state 1 over state 0, from either side
    for t, k in enumerate(active.tolist()):
        at = first[:k] + t
        if t:
            r = ahead[at - 1]
            ahead[at] = odds[at] * (a01 + r * a11) / (a00 + r * a10)
        else:
            ahead[at] = odds[at]
    for t in range(len(active) - 2, -1, -1):
        at = first[:active[t + 1]] + t
        r = odds[at + 1] * back[at + 1]
        back[at] = (a10 + r * a11) / (a00 + r * a01)
    both = ahead * back
    inner = np.ones(len(odds), bool)
    inner[(np.cumsum(lengths) - 1)[lengths > 0]] = False
    i = np.flatnonzero(inner)
    r, s = ahead[i], odds[i + 1] * back[i + 1] if len(i) else np.empty(0)
    pair = np.array([np.full(len(i), a00), a01 * s, a10 * r, a11 * r * s])
    return both / (1 + both), (pair / pair.sum(axis=0)).sum(axis=1).reshape(2, 2)


def summary(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: the highest chance's log-odds, and the expected number of toxic tokens."""
    out = np.zeros((len(lengths), 2))
    out[:, 0] = -12
    full = np.flatnonzero(lengths)
    if len(full):
        start = (np.cumsum(lengths) - lengths)[full]
        top = np.clip(np.maximum.reduceat(chances, start), 1e-6, 1 - 1e-6)
        out[full, 0] = np.log(top / (1 - top))
        out[full, 1] = np.log1p(np.add.reduceat(np.where(chances > 0.1, chances, 0), start))
    return out


@dataclass
class ToxicField:
    """A trained field: feature weights, transitions, and how token chances make a score."""

    weights: np.ndarray
    transitions: np.ndarray
    scale: np.ndarray
    memo: dict = field(default_factory=dict, repr=False)
    plain: list = field(default_factory=list, repr=False)

    def token_scores(self, words: list[str]) -> np.ndarray:
        memo = self.memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
        weights = self.plain = self.plain or self.weights.tolist()
        for word in set(words).difference(memo):
            a, b, c, d = word_features(word)
            memo[word] = weights[a] + weights[b] + weights[c] + weights[d] + weights[-1]
        return np.fromiter(map(memo.__getitem__, words), np.float64, len(words))

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document scores, token chances, and the documents' numbers of tokens."""
        each = [self.token_scores(WORD.findall(text)) for text in texts]
        lengths = np.array([len(x) for x in each], np.int64)
        chances, _ = marginals(np.concatenate([np.empty(0), *each]), lengths, self.transitions)
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(summary(chances, lengths) @ self.scale[:2] + self.scale[2]))), chances, lengths


def token_labels(texts: list[list[str]], toxic: np.ndarray) -> list[np.ndarray]:
    """1 for words of toxic documents that hardly occur in others, alone or by their first
    four letters, and too often for that to be chance; 0 for all other words."""
    seen = (Counter(), Counter())
    for words, label in zip(texts, toxic):
        seen[label].update({x for word in words for x in (word, word[:4] + "*")})
    share = min(max(toxic.mean() if len(toxic) else 0.5, 1e-3), 0.999)

    def tells(x: str, n: int) -> bool:
        others = seen[0][x]
        part = n / (n + others)
        surprise = n * np.log(part / share) + (others * np.log((1 - part) / (1 - share)) if others else 0)
        return part > max(0.9, share) and surprise > 9

    telling = {x for x, n in seen[1].items() if n >= 3 and tells(x, n)}
    return [np.fromiter((label and (w in telling or w[:4] + "*" in telling) for w in words), np.float64, len(words))
            for words, label in zip(texts, toxic)]


def train(rows: list[tuple[str, int]]) -> ToxicField:
    """Fit the field on two thirds of the rows, and the documents' scores on the rest, which
    shows how far the field can be trusted with new texts. Where rows of one label or of both
    are missing, no text gets a high score."""
    if len({label for _, label in rows}) < 2:
        return _fit_field([])
    parts = [zlib.crc32(text.encode()) % 3 for text, _ in rows]
    model = _fit_field([row for part, row in zip(parts, rows) if part])
    rest = [row for part, row in zip(parts, rows) if not part]
    each = [model.token_scores(WORD.findall(text)) for text, _ in rest]
    lengths = np.array([len(x) for x in each], np.int64)
    chances, _ = marginals(np.concatenate([np.empty(0), *each]), lengths, model.transitions)
    model.scale = _fit_scale(summary(chances, lengths), np.array([label for _, label in rest], np.int64))
    return model


def _fit_field(rows: list[tuple[str, int]]) -> ToxicField:
    """Gradient ascent on the likelihood of the token labels."""
    texts = [WORD.findall(text.lower()) for text, _ in rows]
    toxic = np.array([label for _, label in rows], np.int64)
    wanted = token_labels(texts, toxic)
    lengths = np.array([len(x) for x in texts], np.int64)
    weights, transitions = np.zeros(BUCKETS + 1), np.zeros((2, 2))
    weights[-1] = -4
    if lengths.sum() and any(x.any() for x in wanted):
        known: dict[str, list[int]] = {}
        used = np.array([known.get(w) or known.setdefault(w, [*word_features(w), BUCKETS]) for t in texts for w in t])
        target = np.concatenate(wanted)
        inner = np.ones(len(target), bool)
        inner[(np.cumsum(lengths) - 1)[lengths > 0]] = False
        i = np.flatnonzero(inner)
        steps_seen = np.bincount((2 * target[i] + target[i + 1]).astype(int), minlength=4).reshape(2, 2)
        grown, grown_t = np.full(BUCKETS + 1, 1e-8), np.full((2, 2), 1e-8)
        for _ in range(STEPS):
            chances, steps = marginals(weights[used].sum(axis=1), lengths, transitions)
            slope = np.bincount(used.ravel(), np.repeat(target - chances, FEATURES + 1), BUCKETS + 1) - 0.01 * weights
            slope_t = steps_seen - steps - 0.1 * transitions
            grown += slope**2
            grown_t += slope_t**2
            weights += slope / np.sqrt(grown)
            transitions += 0.5 * slope_t / np.sqrt(grown_t)
    return ToxicField(weights, transitions, np.array([1.0, 0.0, 0.0]))


def _fit_scale(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, kept small by a penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.05, 0.05, 1e-3])
        w += np.linalg.solve(hessian, x.T @ (y - p) - np.array([0.05, 0.05, 1e-3]) * w)
    return w


def tag(docs: DataFrame, model: ToxicField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score, spans`` for every row.

    ``spans`` lists the start and end (in characters) of each run of words that are rather
    toxic than not. A null or empty text has no spans and the score of a text without signs.
    """
    blank = ToxicField(model.weights, model.transitions, model.scale)

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                texts = [x.as_py() or "" for x in part.column(1)]
                scores, chances, lengths = blank.score(texts)
                ends = np.cumsum(lengths)
                hits = np.split(np.flatnonzero(chances > 0.5), np.searchsorted(np.flatnonzero(chances > 0.5), ends[:-1]))
                spans = [_spans(text, (hit - end + size).tolist()) for text, hit, end, size in zip(texts, hits, ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(scores), pa.array(spans, SPANS)], ["doc_id", "score", "spans"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(
        run, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def toxicity(model: ToxicField):
    """Column function: the score of each text; null counts as empty."""
    blank = ToxicField(model.weights, model.transitions, model.scale)

    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(at, 2048).to_pylist() for at in range(0, len(texts), 2048))
        return pa.array(np.concatenate([np.empty(0), *(blank.score([x or "" for x in part])[0] for part in parts)]))

    return scores


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _spans(text: str, hits: list[int]) -> list[dict]:
    spans: list[dict] = []
    if hits:
        words, last = [m.span() for m in WORD.finditer(text)], -2
        for hit in hits:
            if hit == last + 1:
                spans[-1]["end"] = words[hit][1]
            else:
                spans.append({"start": words[hit][0], "end": words[hit][1]})
            last = hit
    return spans


def learn(docs: DataFrame, labels: DataFrame) -> ToxicField:
    """A field trained on the documents that ``labels.toxic`` marks."""
    return train(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_CHARS))


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``. A fifth of the ids is held out: their labels are unused."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold("doc_id", 5) == 0
    return tag(docs, learn(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
