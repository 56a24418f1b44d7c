"""Quality rules: a linear-chain CRF labels every line as content or boilerplate.

Each line has a few features of its characters and words.  The conditional
random field adds a bonus for neighbouring lines of the same label, and Viterbi
decoding finds the best labels of a whole document.  A document is kept when
enough of its characters lie in content lines and it isn't too short or too
repetitive.  The field is trained by maximum likelihood on a bounded sample of
documents with quality labels, whose lines inherit the document's label.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.llm.staging import documents

SYMBOLS = b"#*$%&|<>"
TRAINING_DOCUMENTS = 2000  # at most so many labelled documents are used for training
TRAINING_LINES = 60  # and so many lines of each
MIN_WORDS = 50
CONTENT_SHARE = 0.5

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_MARKS = SYMBOLS + b"!?{}[]=_\\/~^"
_DIGITS = bytes(range(48, 58))
FEATURES = 9


def line_features(line: bytes) -> tuple[float, ...]:
    """Features of one line, each between 0 and 1."""
    words = line.split()
    n, size = len(words), len(line) or 1
    if not n:
        return (1.0,) + (0.0,) * (FEATURES - 1)
    letters = size - len(line.translate(None, _LETTERS))
    return (
        1.0,
        (size - len(line.translate(None, _UPPER))) / (letters or 1),
        min(1.0, (size - len(line.translate(None, _MARKS))) / n),
        (size - len(line.translate(None, _DIGITS))) / size,
        1 - letters / size,
        sum(map(eq, words, words[1:])) / n,
        1 / n,
        min(1.0, size / n / 20),
        float(n > 30 or words[-1][-1:] in (b".", b"!", b"?", b":", b'"')),
    )


@dataclass(frozen=True)
class LineModel:
    """``weights`` score a line as content against boilerplate; ``stay``, never negative, is the bonus of two equal labels in a row."""

    weights: tuple[float, ...] = (0.0,) * FEATURES
    stay: float = 0.0

    def decode(self, lines: list[bytes]) -> list[bool]:
        """The most likely labels of a document's lines, True for content; ties are content."""
        if not lines:
            return []
        scores = (np.array([line_features(line) for line in lines]) @ np.array(self.weights)).tolist()
        stay, lead, back = self.stay, 0.0, []
        for i, score in enumerate(scores):
            # lead: by how much the best labelling that ends in content beats the one that ends in boilerplate.
            if i:
                back.append((lead + stay >= 0, lead - stay >= 0))  # the label before a content line, before a boilerplate line
                lead = max(-stay, min(stay, lead))
            lead += score
        label = lead >= 0
        labels = [label]
        for content, boilerplate in reversed(back):
            label = content if label else boilerplate
            labels.append(label)
        return labels[::-1]


def train(documents_lines: list[list[bytes]], good: list[bool], steps: int = 150, rate: float = 0.3) -> LineModel:
    """Fit the field to documents whose lines all have the document's label, by gradient ascent on the likelihood.

    Without documents of both kinds the model is neutral: it calls every line content.
    """
    if len(set(good)) < 2:
        return LineModel()
    lengths = np.array([len(d) for d in documents_lines])
    x = np.zeros((len(lengths), lengths.max(), FEATURES))
    for i, lines in enumerate(documents_lines):
        x[i, : len(lines)] = [line_features(line) for line in lines]
    mask = np.arange(lengths.max()) < lengths[:, None]
    y = np.array(good, float)[:, None] * mask
    # Both kinds weigh the same, however many there are of each.
    share = np.where(np.array(good), 0.5 / np.sum(good), 0.5 / np.sum(~np.array(good)))[:, None]
    weight = share / lengths[:, None] * mask
    w, stay = np.zeros(FEATURES), 0.0
    m, v = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        scores = x @ w
        marginal, same = _expectations(scores, mask, stay)
        pairs = (mask[:, 1:] * weight[:, 1:]).sum()
        gradient = np.append(np.einsum("dl,dlf->f", weight * (y - marginal), x) - 1e-3 * w, pairs - (same * weight[:, 1:]).sum() - 1e-2 * stay)
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, stay = w + move[:-1], max(0.0, stay + move[-1])
    return LineModel(tuple(w.tolist()), float(stay))


def _expectations(scores: np.ndarray, mask: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is content, and that each line from the second has the label of the one before."""
    docs, lines = scores.shape
    trans = np.array([[stay, 0.0], [0.0, stay]])
    emit = np.stack([np.zeros_like(scores), scores], axis=2)
    forward, backward = np.zeros((docs, lines, 2)), np.zeros((docs, lines, 2))
    forward[:, 0] = emit[:, 0]
    for t in range(1, lines):
        forward[:, t] = np.logaddexp.reduce(forward[:, t - 1, :, None] + trans, axis=1) + emit[:, t]
    for t in range(lines - 2, -1, -1):
        ahead = np.logaddexp.reduce(trans + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        backward[:, t] = np.where(mask[:, t + 1, None], ahead, 0.0)
    both = forward + backward
    total = np.logaddexp(both[:, :, 0], both[:, :, 1])
    marginal = np.exp(both[:, :, 1] - total) * mask
    ends = (emit + backward)[:, 1:]
    same = sum(np.exp(forward[:, :-1, k] + stay + ends[:, :, k] - total[:, 1:]) for k in (0, 1)) * mask[:, 1:]
    return marginal, same


def train_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineModel:
    """Train on at most TRAINING_DOCUMENTS documents of ``labels`` (doc_id, quality), chosen by a hash of their id."""
    chosen = (
        labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    lines = F.slice(F.split(F.col(text_col), "\n"), 1, TRAINING_LINES)
    texts = docs.filter(F.length(text_col) > 0).select(F.col(id_col).alias("doc_id"), lines.alias("lines"))
    # Of rows that share an id, the smallest text is used.
    sample = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "good").agg(F.min("lines").alias("lines")).orderBy("doc_id").collect()
    return train([[line.encode("utf-8", "surrogatepass") for line in r["lines"]] for r in sample], [r["good"] > 0 for r in sample])


def measure(text: str | None, model: LineModel) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the share of characters in content lines."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    word_chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, upto = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    content = sum(len(line) for line, label in zip(lines, model.decode(lines)) if label)
    return (
        n,
        word_chars,
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        content / (sum(map(len, lines)) or 1),
    )


def judge(docs: DataFrame, model: LineModel, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per input row: document (the whole row) and its verdict.

    verdict has n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, content_share, base_failed (under
    ``min_words`` words or more than half of them repeated) and kept.  NULL texts count as empty, have no words and aren't kept.  Repeated rows
    get the same verdict; an empty table gives an empty result.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t, model) for t in texts], columns=range(6))

    failed = f"(m.n_words < {min_words} OR 100 * m.n_repeat_words > 50 * m.n_words)"
    return docs.select(F.struct("*").alias("document"), measured(F.col(text_col)).alias("m")).select(
        "document",
        F.struct("m.*", F.expr(failed).alias("base_failed"), F.expr(f"NOT {failed} AND m.content_share >= {CONTENT_SHARE}").alias("kept")).alias("verdict"),
    )


def good_documents(docs: DataFrame, model: LineModel, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps."""
    return judge(docs, model, text_col, min_words).filter("verdict.kept").select("document.*")


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document, by a model trained on the labelled ones."""
    docs = documents(spark, root)
    model = train_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judge(docs, model).select("document.doc_id", "verdict.*")
