"""Main text of web pages, by a recurrent labeller of their blocks.

A page is parsed into leaf blocks of text, each with the tags, classes and ids
that it stands in.  Hashed vectors of that path and of the block's words go
through a bidirectional LSTM, so every block is judged with all blocks before
and after it in view, and the blocks labelled as main text are joined.

The network is small and trained in numpy when the job starts, on layouts made
from the names that pages commonly give their parts, filled with blocks of a
bounded sample of the pages themselves.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIDDEN = 16
PATH_SIZE, WORD_SIZE = 192, 16
INPUTS = PATH_SIZE + WORD_SIZE + 3
TRAINING_PAGES = 200  # at most so many pages lend their blocks to the training layouts

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD_TAGS = frozenset("head script style template noscript textarea svg iframe object title".split())

# Places of main text and of everything else, as pages name them.
MAIN_PATHS = """article h1|article p|article h2|article ul li|article ol li|article blockquote p|article pre|article table tr td|article div p
article section p|article header h1|h1|h2|p|p|ul li|blockquote p|table tr td||div p|section p|div.wrapper p|div.wrapper h1|div.container p|div.container h1|div.page p|div#main p|div#main h1|main p|main h1|main article p|main div p|div.content p|div.content h1|div#content p|div.post p|div.entry-content p|div.article-body p
section.story p|div.text p|article figure figcaption|main section h2|main ul li|article div.body p|article p""".replace("\n", "|").split("|")
OTHER_PATHS = """nav ul li a|nav a|nav div a|header div|header p|header nav ul li a|header a|footer|footer p|footer div|footer ul li a|aside p|aside ul li a|aside div|aside h3
div.ad|div.ads|div.advert p|div.advertisement|div.banner p|div.sponsored a|div.promo p|section.promo p|article div.ad|article aside p|article div.advert p|main div.ad
div.comments p|div.comments div.comment p|section.comments p|section#comments div p|ol.comment-list li p|article div.comments p|article section.comments p|main div.comments div.comment p
form label|form p|form button|form div|article form p|div.newsletter form p|div.sidebar p|div#sidebar ul li a|div.sidebar h3|main div.sidebar p
div.cookie-notice p|div.cookie p|div.notice p|div.notice|div.consent p|div#cookies p|div.menu a|div.menu ul li a|ul.menu li a|div.breadcrumb a|div.breadcrumbs a
div.share a|div.social a|article div.share a|div.related ul li a|div.related a|section.related a|div.pagination a|div.header p|div.footer p|div#footer p|div#header a|div.copyright p
section.replies p|div.replies div.reply p|div.responses p|ul.responses li p|div.discussion p|section.feedback p|div.reviews p|div.user-comments p|ol.commentlist li p|div#disqus p
div.reactions p|div.letters p|div.thread p|div.login form label|div.search form button|div.tags a|button|select option""".replace("\n", "|").split("|")


class _Blocks(HTMLParser):
    """Collects (path, text, share of characters in links) of the leaf blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []  # tag, tag with its names
        self.found: list[tuple[str, str, float]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.path = ""

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((self.path, text, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag == "body" or tag in BLOCK_TAGS and self.open and self.open[-1][0] == "head":
            self.leave("head")  # its end tag may be left out
        if tag in BLOCK_TAGS:
            self.flush()
            # A paragraph ends where the next block begins, a list item or cell where its next sibling does.
            self.leave("p")
            if tag in ("li", "dt", "dd", "option", "tr", "td", "th") and self.open and self.open[-1][0] == tag:
                self.open.pop()
        if tag not in VOID_TAGS:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, f"{tag} {names}".lower()))

    def leave(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag == "p" and self.open[i][0] in BLOCK_TAGS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        tags = [t for t, _ in self.open]
        if UNREAD_TAGS.isdisjoint(tags):
            if not self.parts or self.parts == [" "]:
                self.path = " ".join(names for t, names in self.open if t in BLOCK_TAGS or t == "a")
            self.parts.append(data)
            if "a" in tags:
                self.linked += len(data)


def blocks(html: str | None) -> list[tuple[str, str, float]]:
    """Leaf blocks of a page in order: the tags and names around them, their text with single spaces, the share in links."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.found


@functools.lru_cache(maxsize=50_000)
def _path_vector(path: str) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    for token in set(path.replace("-", " ").replace("_", " ").split()):
        vector[zlib.crc32(token.encode()) % PATH_SIZE] = 1
    return vector


def block_vector(path: str, text: str, linked: float) -> np.ndarray:
    words = text.lower().encode("utf-8", "surrogatepass").split()
    hashed = np.bincount([zlib.crc32(w) % WORD_SIZE for w in words], minlength=WORD_SIZE) / len(words)
    return np.concatenate([_path_vector(path), hashed, [min(1.0, np.log1p(len(words)) / 6), linked, text[-1:] in ".!?"]]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, mask: np.ndarray, kept: list | None = None) -> np.ndarray:
    """One direction over pages x blocks x inputs; blocks beyond a page's end leave its state as it is."""
    pages, steps, _ = x.shape
    inputs = x @ w + b
    h, c, out = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32), np.empty((pages, steps, HIDDEN), np.float32)
    for t in range(steps):
        z = inputs[:, t] + h @ u
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = np.split(gates, 3, axis=1)
        m = mask[:, t, None]
        cell = f * c + i * new
        if kept is not None:
            kept.append((h, c, i, f, o, new, cell, m))
        c = np.where(m, cell, c)
        h = np.where(m, o * np.tanh(cell), h)
        out[:, t] = h
    return out


def _backward(x: np.ndarray, u: np.ndarray, kept: list, dout: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the input, recurrent and bias weights of one direction."""
    dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    du = np.zeros_like(u)
    dh, dc = np.zeros_like(dout[:, 0]), np.zeros_like(dout[:, 0])
    for t in range(x.shape[1] - 1, -1, -1):
        h, c, i, f, o, new, cell, m = kept[t]
        dh = dh + dout[:, t]
        squashed = np.tanh(cell)
        dcell = (dh * o * (1 - squashed**2) + dc) * m
        dz = np.concatenate([dcell * new * i * (1 - i), dcell * c * f * (1 - f), dh * m * squashed * o * (1 - o), dcell * i * (1 - new**2)], axis=1)
        dz_all[:, t] = dz
        du += h.T @ dz
        dh, dc = np.where(m, dz @ u.T, dh), np.where(m, dcell * f, dc)
    flat = dz_all.reshape(-1, 4 * HIDDEN)
    return x.reshape(-1, x.shape[2]).T @ flat, du, flat.sum(axis=0)


class BlockLabeller:
    """Bidirectional LSTM with one logistic output per block."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        shapes = [(INPUTS, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)] * 2 + [(2 * HIDDEN,), (1,)]
        self.weights = [(r.normal(0, 0.15, s) if len(s) == 2 else np.zeros(s)).astype(np.float32) for s in shapes]
        self.weights[6] = r.normal(0, 0.3, 2 * HIDDEN).astype(np.float32)

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, pages))
        x, mask = np.zeros((len(pages), longest, INPUTS), np.float32), np.zeros((len(pages), longest), bool)
        for i, page in enumerate(pages):
            x[i, : len(page)], mask[i, : len(page)] = page, True
        return x, mask

    def _scores(self, x: np.ndarray, mask: np.ndarray, kept: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Score of each block, and the states of both directions that it comes from."""
        w = self.weights
        ahead = _forward(x, *w[:3], mask, kept[0])
        back = _forward(x[:, ::-1], *w[3:6], mask[:, ::-1], kept[1])[:, ::-1]
        both = np.concatenate([ahead, back], axis=2)
        return both @ w[6] + w[7], both

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, given as blocks x inputs, which blocks are main text."""
        labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        start = 0
        while start < len(order):
            end = start + 1
            while end < len(order) and end - start < 256 and (end + 1 - start) * len(pages[order[end]]) <= 50_000:
                end += 1
            part = order[start:end]
            scores, _ = self._scores(*self._padded([pages[i] for i in part]))
            for i, row in zip(part, scores):
                labels[i] = row[: len(pages[i])] > 0
            start = end
        return labels

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, batch: int = 32, rate: float = 0.02, seed: int = 0) -> None:
        """Minimise the logistic loss over all blocks with Adam."""
        r = np.random.default_rng(seed)
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            for part in np.array_split(r.permutation(len(pages)), max(1, len(pages) // batch)):
                x, mask = self._padded([pages[i] for i in part])
                y = np.zeros(mask.shape, np.float32)
                for row, i in enumerate(part):
                    y[row, : len(labels[i])] = labels[i]
                w, kept = self.weights, ([], [])
                scores, both = self._scores(x, mask, kept)
                error = (_sigmoid(scores) - y) * mask / mask.sum()
                dboth = error[:, :, None] * w[6]
                gradients = [
                    *_backward(x, w[1], kept[0], dboth[:, :, :HIDDEN]),
                    *_backward(x[:, ::-1], w[4], kept[1], dboth[:, ::-1, HIDDEN:]),
                    np.einsum("pb,pbh->h", error, both),
                    error.sum(keepdims=True)[0],
                ]
                step += 1
                for k, g in enumerate(gradients):
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    w[k] = w[k] - (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def training_layouts(texts: list[str], count: int = 900, seed: int = 0) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Pages laid out at random from MAIN_PATHS and OTHER_PATHS: blocks around, and sometimes within, a run of main text.

    Some parts get names of their own, so that the labeller also learns to go by their place on the page.
    """
    r = np.random.default_rng(seed)
    texts = texts or ["Words of a page."]

    def part(paths: list[str], runs: int, main: bool) -> list[tuple[np.ndarray, bool]]:
        rows = []
        for _ in range(runs):
            path = paths[r.integers(len(paths))]
            if r.random() < (0.05 if main else 0.25):
                path = re.sub(r"(?<=[.#])\w+", lambda _: f"x{r.integers(1 << 30)}", path)
            for _ in range(r.integers(1, 7)):
                text = texts[r.integers(len(texts))]
                if path.endswith(" a") or r.random() < 0.15:
                    text = " ".join(text.split()[: r.integers(1, 5)]) or text
                around = "html body " + path.replace(".", " ").replace("#", " ")
                rows.append((block_vector(around, text, float(path.endswith(" a"))), main))
        return rows

    pages, labels = [], []
    for _ in range(count):
        rows = part(OTHER_PATHS, r.integers(0, 5), False) + part(MAIN_PATHS, r.integers(1, 4), True)
        if r.random() < 0.4:
            rows += part(OTHER_PATHS, 1, False) + part(MAIN_PATHS, 1, True)
        rows += part(OTHER_PATHS, r.integers(0, 5), False)
        pages.append(np.array([v for v, _ in rows]))
        labels.append(np.array([m for _, m in rows]))
    return pages, labels


def trained_labeller(pages: DataFrame, html_col: str = "html") -> BlockLabeller:
    """A labeller trained on layouts filled with the blocks of at most TRAINING_PAGES pages, chosen by a hash."""
    hashed = pages.filter(F.length(html_col) > 0).select(F.xxhash64(html_col).alias("hash"), F.col(html_col).alias("html"))
    # Only hashes are ranked, so no task sends pages that aren't among the chosen.
    lowest = [r["hash"] for r in hashed.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).collect()]
    sample = hashed.filter(F.col("hash") <= max(lowest, default=0)).groupBy("hash").agg(F.min("html")).orderBy("hash").select("min(html)").collect()
    model = BlockLabeller()
    model.train(*training_layouts([text for row in sample for _, text, _ in blocks(row[0])]))
    return model


def main_text(pages: DataFrame, model: BlockLabeller, html_col: str = "html") -> DataFrame:
    """One row per input row: page (the whole row) and text, the main text's blocks in page order, one a line.

    Character references are decoded and white space within a block becomes one space.  NULL, empty and textless pages
    have the empty text.  Repeated rows get the same text; an empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 500):
                found = [blocks(html) for html in batch[start : start + 500]]
                labels = model.label([np.array([block_vector(*b) for b in page]) for page in found])
                texts += ["\n".join(b[1] for b, keep in zip(page, kept) if keep) for page, kept in zip(found, labels)]
            yield pd.Series(texts, dtype=object)

    return pages.select(F.struct("*").alias("page"), extract(F.col(html_col)).alias("text"))


def page_text_query(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return main_text(pages, trained_labeller(pages)).select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
