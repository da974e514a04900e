"""Extract a page's main text with a linear-chain conditional random field.

A page is a sequence of leaf blocks, each main text or not.  Features come from
the block's ancestors (tags and the words of their class, id and role) and from
its text; weights between neighbours make runs of one kind likelier.  The model
learns from labelled pages, and Viterbi finds the likeliest labels of a page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aeflow.llm.html_blocks import Block, blocks
from aeflow.llm.labelled_pages import labelled_pages

STEPS = 250


def block_features(block: Block) -> list[str]:
    tags = [tag for tag, _, _ in block.path]
    n = len(block.text)
    share = block.linked / max(n, 1)
    found = {f"in {tag}" for tag in tags if tag not in ("html", "body", "div", "a", "b", "i", "span")}
    found |= {f"name {word}" for _, words, _ in block.path for word in words}
    found |= {"any", f"long {min(n.bit_length(), 10)}", f"links {0 if share == 0 else 1 if share < 0.5 else 2}",
              f"ends {block.text[-1] in '.!?:;'}", f"own {tags[-1] if tags else ''}"}
    if "©" in block.text:
        found.add("copyright")
    return sorted(found)


@dataclass(frozen=True)
class BlockLabeller:
    weights: dict[str, float]
    """How much each feature speaks for main text."""
    steps: np.ndarray
    """Scores of a label after another; [0, 1] is from clutter to main text."""

    def main_blocks(self, page: list[Block]) -> list[bool]:
        """Viterbi: the likeliest labels of all blocks together."""
        if not page:
            return []
        (stay_out, enter), (leave, stay_in) = self.steps.tolist()
        out, inside, came = 0.0, 0.0, []
        for i, block in enumerate(page):
            score = sum(self.weights.get(f, 0.0) for f in block_features(block))
            if i:
                from_out = (out + stay_out >= inside + leave, out + enter > inside + stay_in)
                came.append(from_out)
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
            inside += score
        labels = [inside > out]
        for to_out, to_inside in reversed(came):
            labels.append(not (to_inside if labels[-1] else to_out))
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        found = blocks(page)
        return "\n".join(b.text for b, main in zip(found, self.main_blocks(found)) if main)


def train(pages: list[str] | None = None, steps: int = STEPS) -> BlockLabeller:
    """Fit by gradient ascent on the likelihood of the labels, all pages at once.

    Elements of main text are marked ``data-main``; without ``pages`` the
    built-in labelled pages are used.
    """
    sequences = [s for s in map(blocks, labelled_pages() if pages is None else pages) if s]
    names = sorted({f for s in sequences for b in s for f in block_features(b)})
    index = {f: i for i, f in enumerate(names)}
    n, longest = len(sequences), max(map(len, sequences))
    x = np.zeros((n, longest, len(names)), np.float32)
    y, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, s in enumerate(sequences):
        real[i, :len(s)] = True
        for j, b in enumerate(s):
            x[i, j, [index[f] for f in block_features(b)]] = 1
            y[i, j] = any(main for _, _, main in b.path)
    flat = x[real]
    w, t = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(t), np.zeros_like(t)]
    pair = real[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pair).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, steps + 1):
        score = np.zeros((n, longest, 2))
        score[real, 1] = flat @ w
        ahead, back = score.copy(), np.zeros_like(score)
        for j in range(1, longest):
            ahead[:, j] += np.logaddexp(ahead[:, j - 1, :1] + t[0], ahead[:, j - 1, 1:] + t[1])
        for j in range(longest - 2, -1, -1):
            after = score[:, j + 1] + back[:, j + 1]
            after = np.logaddexp(after[:, :1] + t[:, 0], after[:, 1:] + t[:, 1])
            back[:, j] = np.where(real[:, j + 1, None], after, 0)
        total = np.logaddexp(ahead[..., 0] + back[..., 0], ahead[..., 1] + back[..., 1])
        chance = np.exp(ahead[..., 1] + back[..., 1] - total)
        steps_p = np.exp(ahead[:, :-1, :, None] + t + (score + back)[:, 1:, None, :] - total[:, :-1, None, None])
        slope_w = flat.T @ (y - chance)[real] / n - 0.0001 * w
        slope_t = (seen - steps_p[pair].sum(axis=0)) / n - 0.0001 * t
        for value, slope, m, v in ((w, slope_w, *moments[:2]), (t, slope_t, *moments[2:])):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return BlockLabeller({f: float(w[i]) for f, i in index.items()}, t)


def extract(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html).

    Blocks are joined by a line feed; a page that is null, empty or without main
    text gives an empty text.  Repeated rows stay repeated.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    types = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(run, f"{types}, text string")
