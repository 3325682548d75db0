"""Extracting the main text of web pages with a conditional random field over their blocks.

A page becomes a chain of blocks: the runs of text between block-level tags. Each
block has features from its ancestors' tags, classes and ids, and from its text.
A linear-chain conditional random field, trained on labelled pages, marks the
blocks of the article; the most likely marks come from Viterbi's algorithm.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence
from functools import cache, lru_cache
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parcelspark.llm.tables import with_column

# Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr object "
                   "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover "
                   "semantics annotation".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not text of the page.
HIDDEN = frozenset("script style title template textarea select iframe svg canvas audio video".split())
# Elements whose content is not parsed for tags.
RAW = frozenset("script style title textarea iframe".split())
# An opening tag of the first ends an open element of the second.
CLOSES = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}
# What words in class names and ids hint at.
HINTS = {
    "advert": "ad ads adv advert advertisement advertising promo promoted promotion sponsor sponsored banner",
    "article": "article post entry story content main body text prose blog",
    "comment": "comment comments commentlist commentary respond response responses reply replies discussion disqus review reviews",
    "footer": "footer foot bottom copyright colophon legal",
    "form": "form newsletter subscribe subscription signup login search",
    "header": "header masthead top logo brand",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toc",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay warning",
    "side": "sidebar side aside widget widgets related recommended more also popular trending share social tags meta",
}
_HINT = {word: hint for hint, words in HINTS.items() for word in words.split()}
# A quote opens a value only after an equals sign; elsewhere it is a stray one.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)"""
                    r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>?""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARK = re.compile(r'\bdata-mark="(\w+)"')  # a label, in training pages


class Block(NamedTuple):
    """Text between block-level tags, with the features it stands under."""

    text: str
    features: tuple[str, ...]


def _own(tag: str, attributes: str) -> frozenset[str]:
    """Features that an element gives to all text in it."""
    names = " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m)))
    hints = {f"hint {_HINT[w]}" for w in map(str.lower, _WORD.findall(names)) if w in _HINT}
    return frozenset({f"in {tag}", *hints, *(f"mark {m}" for m in _MARK.findall(attributes))})


@lru_cache(1 << 14)
def _nested(outer: frozenset[str], tag: str, attributes: str) -> frozenset[str]:
    return outer | _own(tag, attributes)


@lru_cache(1 << 14)
def _listed(features: frozenset[str], tag: str) -> tuple[str, ...]:
    return (*sorted(features), f"tag {tag}")


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    share = linked / len(text)
    return (f"words {'few' if words < 4 else 'some' if words < 12 else 'many' if words < 40 else 'most'}",
            f"links {'none' if not linked else 'some' if share < 0.5 else 'most'}",
            f"sentence {text[-1] in '.!?…:;'}", f"sign {any(x in text for x in '©®|»')}")


def blocks(page: str) -> list[Block]:
    """The page's blocks in order, from markup that may be broken. White space is one space; no block is empty."""
    out: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    linked = at = hidden = 0
    under = stack[0]

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append(Block(text, (*_listed(under[1], under[0]), *_text_features(text, linked))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal under, linked
        text = html.unescape(text)  # before it is joined: a reference doesn't go on behind a tag
        if text and not hidden:
            if not parts:
                under = next((x for x in reversed(stack) if x[0] not in INLINE), stack[0])[0], stack[-1][1]
            parts.append(text)
            if "in a" in stack[-1][1]:
                linked += len(text)

    while found := _TOKEN.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            add(" ")
        if closing:
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
                hidden = sum(x[0] in HIDDEN for x in stack)
        elif tag not in VOID and not (found[3].endswith("/") and tag in HIDDEN):
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            closes = CLOSES.get(tag, "" if tag in INLINE else "p")
            for other in {tag, closes} if tag in CLOSES else {closes}:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == other:
                        del stack[i:]
                        break
                    if stack[i][0] not in INLINE:
                        break
            stack.append((tag, _nested(stack[-1][1], tag, found[3])))
            hidden += tag in HIDDEN
    add(page[at:])
    flush()
    return out


class BlockModel(NamedTuple):
    """Weights for the mark 'main text' by feature, and for each pair of neighbouring marks."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]


def best_marks(found: Sequence[Block], model: BlockModel) -> list[bool]:
    """The most likely marks of a page's blocks, by Viterbi's algorithm."""
    other = main = 0.0
    (stay_out, enter), (leave, stay_in) = model.steps
    back = []
    for i, block in enumerate(found):
        own = sum(model.weights.get(f, 0.0) for f in block.features)
        if not i:
            main = own
            continue
        back.append((main + leave > other + stay_out, main + stay_in > other + enter))
        other, main = max(main + leave, other + stay_out), max(main + stay_in, other + enter) + own
    marks = [main > other] if found else []
    for before in reversed(back):
        marks.append(before[marks[-1]])
    return marks[::-1]


def fit_blocks(pages: Sequence[tuple[Sequence[Block], Sequence[bool]]], rounds: int = 400,
               prior: float = 0.02) -> BlockModel:
    """Train on a modest number of labelled pages, by gradient steps on the likelihood of their marks.

    Pages are padded to one length, and the forward and backward sums run over all at once.
    """
    names = {f: i for i, f in enumerate(sorted({f for page, _ in pages for b in page for f in b.features}))}
    longest = max(len(page) for page, _ in pages)
    inputs = np.zeros((len(pages), longest, len(names)))
    marks, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, (page, labels) in enumerate(pages):
        real[i, :len(page)], marks[i, :len(page)] = True, labels
        for j, block in enumerate(page):
            inputs[i, j, [names[f] for f in block.features]] = 1
    both = real[:, 1:]
    seen = np.array([[(both & (marks[:, :-1] == a) & (marks[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    first, second = np.zeros(len(names) + 4), np.zeros(len(names) + 4)
    for n in range(1, rounds + 1):
        own = np.stack([np.zeros(real.shape), inputs @ weights], axis=2)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
            ahead[:, t] = np.where(real[:, t, None], ahead[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(steps + (own + behind)[:, t + 1, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], after, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead + behind - total[:, None, None])[..., 1] * real
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.concatenate([np.einsum("pt,ptf->f", marks * real - chance, inputs),
                                (seen - (pairs * both[..., None, None]).sum(axis=(0, 1))).ravel()])
        slope -= prior * np.concatenate([weights, steps.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.99**n)) + 1e-8)
        weights, steps = weights + move[:-4], steps + move[-4:].reshape(2, 2)
    return BlockModel(dict(zip(names, weights.tolist(), strict=True)), tuple(map(tuple, steps.tolist())))


def labelled_pages() -> list[tuple[list[Block], list[bool]]]:
    """The pages in labelled_pages.html. An element's ``data-mark`` labels the text in it as "main" or "other";
    "other" wins, and text without a mark is no main text either."""
    text = resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    out = []
    for page in text.split("<!DOCTYPE html>")[1:]:
        found = blocks(page)
        labels = ["mark main" in b.features and "mark other" not in b.features for b in found]
        out.append(([b._replace(features=tuple(f for f in b.features if not f.startswith("mark "))) for b in found], labels))
    return out


@cache
def default_model() -> BlockModel:
    """The model trained on the labelled pages of this package."""
    return fit_blocks(labelled_pages())


def main_text(page: str, model: BlockModel) -> str:
    """The article's blocks in page order, joined by one space; empty if there are none."""
    found = blocks(page)
    return " ".join(b.text for b, main in zip(found, best_marks(found, model), strict=True) if main)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text",
                      model: BlockModel | None = None) -> DataFrame:
    """Add each page's main text; null and empty pages have an empty one.

    Pages of any length are read whole. Repeated rows get equal texts. A column that
    already has the new name is replaced.
    """
    model = model or default_model()

    def run(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([main_text(page or "", model) for page in batch.column(html_col).to_pylist()], pa.string())

    return with_column(pages, out_col, T.StringType(), html_col, run)
