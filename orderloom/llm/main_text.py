"""The main text of web pages by a linear-chain conditional random field.

A page is a sequence of blocks of text. Every block gets features of the elements around
it and of its wording, and belongs to the article or not. The model weighs the features
together with the labels of neighbouring blocks; Viterbi's algorithm finds the likeliest
labels of the whole page.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.page_blocks import Block, page_blocks
from orderloom.llm.training_pages import training_pages
from orderloom.llm.words import Memo

TRAINING_PAGES = 1000
STEPS, STEP_SIZE, RIDGE = 120, 0.2, 1e-5
# Elements that say what their content is for; the innermost one counts most.
LANDMARKS = frozenset("article main nav header footer aside section form dialog figure table".split())
_LENGTHS = (3, 10, 40, 200, 1000)  # characters that part short from long blocks


def block_features(block: Block) -> tuple:
    """What the model knows about a block: the same tuple for blocks that look alike."""
    length = sum(len(block.text) > size for size in _LENGTHS)
    linked = sum(block.linked > share * len(block.text) for share in (0, 0.5, 0.9))
    return block.around, length, linked, block.text[-1] in ".!?:;\"'”»…"


def _names(features: tuple) -> set[str]:
    around, length, linked, sentence = features
    landmark = next((tag for tag in reversed(around.tags) if tag in LANDMARKS), "none")
    return {
        f"tag {around.tags[-1] if around.tags else 'none'}", f"nearest {landmark}", *[f"inside {t}" for t in around.tags],
        *[f"named {n}" for n in around.names], *[f"closest {n}" for n in around.closest],
        *[f"closest like {n[:5]}" for n in around.closest],
        f"length {length}", f"linked {linked}", f"sentence {sentence}",
    }


def _sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    high = values.max(axis=axis, keepdims=True)
    return np.squeeze(high, axis) + np.log(np.exp(values - high).sum(axis=axis))


@dataclass
class MainTextModel:
    """Weight of each feature for the article, and of each step from label to label."""

    weights: dict[str, float]
    steps: np.ndarray

    def extractor(self):
        """A function from html to the text of its article, a line per block."""
        known = Memo(lambda features: sum(self.weights.get(name, 0.0) for name in _names(features)))
        (stay_out, enter), (leave, stay_in) = self.steps.tolist()

        def extract(html: str | None) -> str:
            blocks = page_blocks(html)
            outside = inside = 0.0
            origins = []
            for block in blocks:
                from_out, from_in = outside + stay_out >= inside + leave, outside + enter > inside + stay_in
                origins.append((0 if from_out else 1, 0 if from_in else 1))
                outside, inside = (
                    outside + stay_out if from_out else inside + leave,
                    (outside + enter if from_in else inside + stay_in) + known[block_features(block)])
            label, main = int(inside > outside), []
            for block, origin in zip(reversed(blocks), reversed(origins)):
                if label:
                    main.append(block.text)
                label = origin[label]
            return "\n".join(reversed(main))

        return extract


def _labelled_blocks(html: str, text: str) -> tuple[list[tuple], list[int]]:
    """Features of a page's blocks, and which of them are the lines of ``text``, in order."""
    lines, blocks, labels = text.split("\n"), page_blocks(html), []
    found = 0
    for block in blocks:
        labels.append(int(found < len(lines) and block.text == lines[found]))
        found += labels[-1]
    return [block_features(b) for b in blocks], labels


def train(pages: Iterable[tuple[str, str]]) -> MainTextModel:
    """Fit the model to pages given as html and the text to extract, a line per block.

    Maximises the conditional likelihood of the labels of all pages by gradient steps.
    """
    read = [p for p in (_labelled_blocks(html, text) for html, text in pages) if p[0]]
    if not read:
        return MainTextModel({}, np.zeros((2, 2)))
    longest = max(len(labels) for _, labels in read)
    names = {name: i for i, name in enumerate(sorted({n for page, _ in read for f in page for n in _names(f)}))}
    truth, real = np.zeros((longest, len(read)), int), np.zeros((longest, len(read)), bool)
    place, feature = [], []
    for p, (page, labels) in enumerate(read):
        truth[: len(labels), p], real[: len(labels), p] = labels, True
        for b, features in enumerate(page):
            found = [names[n] for n in _names(features)]
            feature += found
            place += [b * len(read) + p] * len(found)
    place, feature = np.array(place), np.array(feature)
    pairs = real[1:]
    seen_steps = np.array([[(pairs & (truth[:-1] == a) & (truth[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])

    found = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(found), np.zeros_like(found)
    for step in range(1, STEPS + 1):
        weights, steps = found[:-4], found[-4:].reshape(2, 2)
        scores = np.zeros((longest, len(read), 2))
        scores[..., 1] = np.bincount(place, weights[feature], truth.size).reshape(truth.shape)
        chance, expected_steps = _expected(scores, steps, real)
        miss = np.where(real, chance - truth, 0).ravel()
        slope = np.concatenate([
            np.bincount(feature, miss[place], len(names)), (expected_steps - seen_steps).ravel()]) / len(read) + RIDGE * found
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        found -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return MainTextModel({n: float(found[i]) for n, i in names.items()}, found[-4:].reshape(2, 2))


def _expected(scores: np.ndarray, steps: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each block to be in the article, and expected number of each step, by forward-backward sums."""
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for b in range(1, len(scores)):
        ahead[b] = np.where(real[b][:, None], scores[b] + _sum_exp(ahead[b - 1][:, :, None] + steps, 1), ahead[b - 1])
    for b in range(len(scores) - 2, -1, -1):
        onward = _sum_exp(steps + (scores[b + 1] + behind[b + 1])[:, None, :], 2)
        behind[b] = np.where(real[b + 1][:, None], onward, 0)
    total = _sum_exp(ahead[-1], 1)
    chance = np.exp(ahead[..., 1] + behind[..., 1] - total)
    joint = ahead[:-1, :, :, None] + steps + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]
    return chance, np.where(real[1:, :, None, None], np.exp(np.minimum(joint, 0)), 0).sum(axis=(0, 1))


def default_model() -> MainTextModel:
    """The model for pages of common layouts."""
    return train(training_pages(TRAINING_PAGES))


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """``page_id``, ``url``, the article's ``text`` and its number of characters ``n_chars``.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Menus, headers,
    footers, sidebars, notices, adverts, forms and reader comments are left out, as are
    scripts, styles and markup. Blocks of text are joined by line breaks in page order;
    within a block, white space becomes one space. A missing or empty page, or one
    without an article, has an empty text. Repeated rows are returned each.
    """
    model = model or default_model()

    def extract(batches):
        main_text = model.extractor()
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                text = main_text(one.column(2)[0].as_py())
                yield pa.RecordBatch.from_arrays(
                    [one.column(0), one.column(1), pa.array([text.encode("utf-8", "replace")]).cast(pa.string()),
                     pa.array([len(text)], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = {field.name: field.dataType.simpleString() for field in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
