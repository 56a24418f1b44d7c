"""Token counts that follow edits without encoding a whole text again.

A text is cut into leaves of a few hundred characters at places where no token
can cross.  A tree keeps the characters and tokens of every leaf and their sums
over ever larger runs of leaves, so the root has the document's count.  An edit
looks up the leaves it touches by the sums of characters, takes in those whose
border depends on the edited characters, encodes only these again and updates
the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.llm.tokens import Encoder, encoder

LEAF_CHARS = 400
TREE = "chars array<long>, tokens array<long>"
EDITS = "array<struct<at: long, removed: long, inserted: string>>"


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """The text in parts of ``size`` characters or a little more, each but the first beginning with the only space between two words."""
    parts, start = [], 0
    while (cut := text.find(" ", start + size)) > 0:
        while 0 < cut and (cut + 1 >= len(text) or text[cut - 1].isspace() or text[cut + 1].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        parts.append(text[start:cut])
        start = cut
    return parts + [text[start:]]


def _sums(values: list[int]) -> list[int]:
    """Tree as a list: node n has the sum of nodes 2n and 2n + 1, node 1 is the root, the second half holds the leaves."""
    width = 1 << max(0, len(values) - 1).bit_length()
    nodes = [0] * width + values + [0] * (width - len(values))
    for n in range(width - 1, 0, -1):
        nodes[n] = nodes[2 * n] + nodes[2 * n + 1]
    return nodes


class CountTree:
    """Characters and tokens of a text by leaf, with their sums; ``encoded`` counts the characters encoded so far."""

    def __init__(self, encode: Encoder, chars: list[int], tokens: list[int]):
        self.encode, self.chars, self.tokens, self.encoded = encode, chars, tokens, 0

    @classmethod
    def of(cls, text: str, encode: Encoder) -> CountTree:
        tree = cls(encode, [], [])
        parts = leaves(text)
        tree.chars, tree.tokens = _sums([len(p) for p in parts]), _sums([tree._count(p) for p in parts])
        return tree

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _count(self, part: str) -> int:
        self.encoded += len(part)
        return len(self.encode.encode(part))

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf with the character ``at``, the last one beyond the end, and the characters before it."""
        node, before, width = 1, 0, len(self.chars) // 2
        while node < width:
            node *= 2
            if at - before >= self.chars[node]:
                before += self.chars[node]
                node += 1
        return node - width, before

    def edit(self, text: str, at: int, removed: int, inserted: str) -> str:
        """Replace ``removed`` characters from ``at`` on and return the new text; places beyond the end mean the end."""
        at = max(0, min(at, len(text)))
        end = min(len(text), at + max(0, removed))
        changed = text[:at] + inserted + text[end:]
        # A border stands firm if neither the characters around its space nor the space are touched.
        first, start = self._leaf(max(0, at - 2))
        last, before_last = self._leaf(min(end, max(0, len(text) - 1)))
        width = len(self.chars) // 2
        stop = before_last + self.chars[width + last] + len(changed) - len(text)
        parts = leaves(changed[start:stop])
        slots = last - first + 1
        new = [len(p) for p in parts], [self._count(p) for p in parts]
        for nodes, values in zip((self.chars, self.tokens), new):
            if len(values) > slots:
                nodes[:] = _sums(nodes[width : width + first] + values + nodes[width + last + 1 :])
                continue
            for leaf, value in zip(range(width + first, width + last + 1), values + [0] * slots):
                node, more = leaf, value - nodes[leaf]
                while more and node:
                    nodes[node] += more
                    node //= 2
        return changed


def count_tokens(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per input row: document (the whole row), n_tokens and tree, to be kept for later edits.  NULL texts count as empty."""

    @F.pandas_udf(TREE)
    def trees(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir)
        for texts in batches:
            found = [CountTree.of(t or "", encode) for t in texts]
            yield pd.DataFrame({"chars": [t.chars for t in found], "tokens": [t.tokens for t in found]})

    return docs.select(F.struct("*").alias("document"), trees(F.col(text_col)).alias("tree")).select(
        "document", F.expr("tree.tokens[1]").alias("n_tokens"), "tree"
    )


def recount(edited: DataFrame, text_col: str = "text", tree_col: str | None = "tree", edits_col: str = "edits", tokenizer_dir: str | None = None) -> DataFrame:
    """Apply edits and follow their effect on the count.

    ``edited`` has a text, its tree from :func:`count_tokens` (no ``tree_col`` where none was kept) and its edits, an array of (at, removed, inserted) that are
    applied in order, each to the text the one before left.  Returns a row per input row: document (the whole row),
    text, n_tokens and tree after the edits, n_tokens_before, and encoded_chars, the characters that had to be encoded for
    the edits.  NULL edits are none, a NULL text is empty and a NULL tree is built anew.  An empty table gives an empty result.
    """

    @F.pandas_udf(f"text string, tree struct<{TREE.replace(' array', ': array')}>, n_tokens_before long, encoded_chars long")
    def applied(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir)
        for columns in batches:
            rows = []
            for text, chars, tokens, edits in zip(*columns):
                text = text or ""
                tree = CountTree.of(text, encode) if chars is None else CountTree(encode, list(map(int, chars)), list(map(int, tokens)))
                before, tree.encoded = tree.total, 0
                for e in edits if edits is not None else ():
                    text = tree.edit(text, e["at"] or 0, e["removed"] or 0, e["inserted"] or "")
                rows.append((text, {"chars": tree.chars, "tokens": tree.tokens}, before, tree.encoded))
            yield pd.DataFrame(rows, columns=["text", "tree", "n_tokens_before", "encoded_chars"])

    none = F.lit(None).cast("array<long>")
    tree = (none, none) if tree_col is None else (F.col(tree_col)["chars"], F.col(tree_col)["tokens"])
    done = applied(F.col(text_col), *tree, F.col(edits_col).cast(EDITS))
    return edited.select(F.struct("*").alias("document"), done.alias("done")).select(
        "document", "done.text", F.expr("done.tree.tokens[1]").alias("n_tokens"), "done.tree", "done.n_tokens_before", "done.encoded_chars"
    )
