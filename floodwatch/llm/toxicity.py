"""Toxicity scores from weak supervision.

Many weak voters look at a text: lexicons of words and of word beginnings mined from
labelled examples, and fixed patterns. A generative model of their votes estimates how
often each voter is right in either class and how much voters repeat one another, and
turns each example's votes into a posterior label. A linear classifier over the lexicon
entries and patterns is then trained on the posterior labels and scores every text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5)
#: Patterns of hostile writing: insults aimed at a person, threats, shouting.
PATTERNS = {
    "you_are": r"\b(?:you|u|ur|you're) (?:are |r )?(?:a |an |such )",
    "threat": r"\b(?:kill|hurt|beat|shoot) (?:you|him|her|them|yourself)\b",
    "hate": r"\bi? ?hate (?:you|him|her|them|those|these)\b",
    "shut_up": r"\b(?:shut up|go away|get lost)\b",
    "many_marks": r"[!?]{3,}",
}
_PATTERNS = {name: re.compile(pattern) for name, pattern in PATTERNS.items()}


def features_of(text: str | None) -> set[str]:
    """Lexicon entries and patterns in a text: ``w:word``, ``s:stem`` and ``p:pattern``."""
    lower = (text or "").lower()
    words = set(_WORD.findall(lower))
    found = {f"w:{w}" for w in words}
    for n in STEM_LENGTHS:
        found.update({f"s:{w[:n]}" for w in words if len(w) > n})
    found.update(f"p:{name}" for name, pattern in _PATTERNS.items() if pattern.search(lower))
    return found


def contexts_of(text: str | None) -> Iterator[tuple[str, int]]:
    """Every lexicon entry of a text with a hash of the words before and after it."""
    words = _WORD.findall((text or "").lower())
    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
        context = zlib.crc32(f"{before} {after}".encode())
        yield f"w:{word}", context
        for n in STEM_LENGTHS:
            if len(word) > n:
                yield f"s:{word[:n]}", context


def posterior_labels(votes: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """Probability that each row is toxic, from a (rows, voters) matrix of 0/1 votes.

    Expectation-maximisation over each voter's rates in the two classes. Voters that agree
    beyond what the classes explain count for less: a voter's evidence is divided by one
    plus the sum of its residual correlations with the others.
    """
    started = votes.sum(1) / max(1, votes.shape[1])
    cut = np.quantile(started, 1 - prior) if len(started) else 0
    # A text that no voter speaks against starts as clean, however few texts have votes.
    toxic = np.where((started > 0) & (started > min(cut, started.max(initial=0) - 1e-9)), 0.95, 0.05)
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
        rates = [(w @ votes + 1) / (w.sum() + (20 if k else 2)) for k, w in enumerate((toxic, 1 - toxic))]
        expected = np.outer(toxic, rates[0]) + np.outer(1 - toxic, rates[1])
        rest = votes - expected
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        repeated = np.abs((rest.T @ rest) / np.outer(spread, spread))
        weight = 1 / np.maximum(1, (repeated - 0.1).clip(0).sum(1))
        for_vote = np.log(rates[0] / rates[1]) * weight
        against = np.log((1 - rates[0]) / (1 - rates[1])) * weight
        logit = np.log(share / (1 - share)) + votes @ for_vote + (1 - votes) @ against
        toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return toxic


def fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, n_columns: int, steps: int = 400) -> np.ndarray:
    """Logistic regression on sparse 0/1 features; the last weight is the intercept."""
    weights, momentum = np.zeros(n_columns + 1), np.zeros(n_columns + 1)
    size = np.bincount(columns, minlength=n_columns) + 5.0
    for _ in range(steps):
        logit = weights[-1] + np.bincount(rows, weights[columns], minlength=len(target))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target
        slope = np.append(np.bincount(columns, error[rows], minlength=n_columns) / size, error.mean())
        slope[:-1] += 0.002 * weights[:-1]
        momentum = 0.9 * momentum + slope
        weights -= 0.5 * momentum
    return weights


@dataclass
class ToxicityModel:
    """Weights of lexicon entries and patterns, and the scale of the final score."""

    weights: dict[str, float]
    intercept: float
    scale: float = 1.0
    shift: float = 0.0

    def __post_init__(self) -> None:
        self.words = {k[2:]: v for k, v in self.weights.items() if k[0] == "w"}
        self.stems = {n: {k[2:]: v for k, v in self.weights.items() if k[0] == "s" and len(k) == n + 2} for n in STEM_LENGTHS}
        self.patterns = [(_PATTERNS[k[2:]], v) for k, v in self.weights.items() if k[0] == "p"]

    def logit(self, text: str | None) -> float:
        lower = (text or "").lower()
        words = set(_WORD.findall(lower))
        total = self.intercept + sum(self.words[w] for w in words & self.words.keys())
        for n, stems in self.stems.items():
            if stems:
                total += sum(stems[s] for s in {w[:n] for w in words if len(w) > n} & stems.keys())
        return total + sum(v for pattern, v in self.patterns if pattern.search(lower))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        logits = np.array([self.logit(t) for t in texts], dtype=float)
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30)))


def fit_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 12_000,
    lexicon_size: int = 2000,
    voters: int = 24,
    min_precision: float = 0.6,
    min_evidence: float = 14.0,
    id_col: str = "doc_id",
) -> ToxicityModel:
    """Learn a model from texts labelled 0 or 1.

    At most about ``sample_rows`` labelled texts are read, chosen by a hash of id and text, so
    that copies of a text are not all in or all out. The
    lexicon is the ``lexicon_size`` entries tied most closely to toxic texts: at least
    ``min_precision`` of their places are in toxic texts, and chance is ruled out by
    ``min_evidence`` nats. In toxic texts a place counts once for each pair of neighbouring
    words, so copies of a passage are no evidence. The lexicon is dealt out to ``voters`` voters. Rows without a label are left out; without any toxic example every text
    scores the share of toxic labels.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1)")
    n_rows = known.count()
    chosen = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_rows / max(1, n_rows))
    sample = known.filter(chosen).select("text", "label")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places in toxic texts one by one, those in clean texts as a count."""
        for batch in batches:
            toxic, clean = set(), Counter()
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                if label:
                    toxic.update(contexts_of(text))
                else:
                    clean.update(f for f, _ in contexts_of(text))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*(f for f, _ in toxic), *clean], pa.string()),
                    pa.array([*(c for _, c in toxic), *([None] * len(clean))], pa.int64()),
                    pa.array([*([1] * len(toxic)), *clean.values()], pa.int64()),
                ],
                names=["feature", "context", "n"],
            )

    classes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = classes.get(1, 0), classes.get(0, 0)
    prior = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    found = (
        sample.mapInArrow(tally, "feature string, context bigint, n bigint")
        .groupBy("feature", "context").agg(F.sum("n").alias("n"))
        .groupBy("feature")
        .agg(
            F.count("context").alias("toxic"),
            F.sum(F.when(F.col("context").isNull(), F.col("n")).otherwise(1)).alias("all"),
        )
    )
    rate = F.col("toxic") / F.col("all")
    surprise = F.col("toxic") * F.log(rate / prior) + F.when(rate < 1, (F.col("all") - F.col("toxic")) * F.log((1 - rate) / (1 - prior))).otherwise(0.0)
    lexicon = [
        r["feature"]
        for r in found.filter((rate >= min_precision) & (surprise >= min_evidence))
        .orderBy(surprise.desc(), "feature").limit(lexicon_size).collect()
    ]
    lexicon = sorted({*lexicon, *(f"p:{name}" for name in PATTERNS)})
    column = {feature: i for i, feature in enumerate(lexicon)}

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(column[f] for f in features_of(t) & column.keys()) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))], names=["label", "found"])

    # Bounded by the sample: one row per example with its few lexicon entries.
    examples = sample.mapInArrow(look, "label int, found array<int>").toPandas()
    labels = examples["label"].to_numpy(float)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    rows = np.repeat(np.arange(len(examples)), examples["found"].map(len))
    columns = np.concatenate([*examples["found"], np.zeros(0, np.int32)]).astype(int)
    names = list(PATTERNS)
    voter = np.array([voters + names.index(f[2:]) if f[0] == "p" else zlib.crc32(f.encode()) % voters for f in lexicon])
    votes = np.zeros((len(examples), voters + len(names)))
    votes[rows, voter[columns]] = 1
    votes = votes[:, votes.any(0)]
    weights = fit_linear(rows, columns, posterior_labels(votes, prior), len(lexicon))
    logit = weights[-1] + np.bincount(rows, weights[columns], minlength=len(examples))
    shift = _best_shift(logit, labels)
    return ToxicityModel({f: float(w) for f, w in zip(lexicon, weights) if abs(w) > 1e-4}, float(weights[-1]), shift=shift)


def _best_shift(logit: np.ndarray, labels: np.ndarray, cut: float = 0.7) -> float:
    """Shift of the logits that makes a score of ``cut`` the best border on the examples (by F1).

    At least half of the examples above the border must be toxic; without such a border it lies
    above them all.
    """
    order = np.argsort(-logit, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    f1[:-1][np.diff(logit[order]) == 0] = -1
    f1[2 * hits < np.arange(1, len(order) + 1)] = -1
    best = int(f1.argmax())
    if f1[best] <= 0:
        return float(np.log(cut / (1 - cut)) - logit.max() - 1)
    below = logit[order][best + 1] if best + 1 < len(order) else logit[order][best] - 1
    return float(np.log(cut / (1 - cut)) - (logit[order][best] + below) / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, 0 to 1, of every text. Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()))

    return docs.select(F.col(id_col), score(F.col(text_col).cast("string")).alias("score"))
