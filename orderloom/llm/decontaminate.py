"""Find benchmark passages in documents, also where a few words were changed.

A random walk reads a word sequence and, at each step, stays on its word or passes on
to the next one, by a random bit that depends on the word and the step. Two sequences a
few edits apart soon walk in step again, so their walks differ in few places: edit
distance becomes Hamming distance. Windows of an item's size are then compared by a few
sampled steps of their walks, through a hash lookup, and many independent walks and
samples make up for unlucky ones.

With a quarter of the words edited, walks seldom stay in step for long. So walks start at
every word of the item and of the document, and the sampled steps lie near the start. No
more steps are sampled than an edited copy is sure to hold unchanged words in a row.

Every hit is checked by the exact edit distance between the whole item and the text
around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.words import Memo, mix, split_words

MOST_EDITS = 0.25  # word edits allowed, as a share of the item's words
WALKS = 8          # independent walks from each word
WALK_STEPS = 5     # steps of a walk that samples are drawn from
MOST_SAMPLED = 3   # steps compared, two for some items of up to eight words
ITEMS_AT_ONCE = 50_000
WORDS_AT_ONCE = 100_000
HITS_AT_ONCE = 20_000
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_GAP = np.uint64(0)  # stands between texts; no word has this hash


def _word_hash(word: bytes) -> int:
    word = word.strip(_PUNCTUATION)
    return xxhash.xxh3_64_intdigest(word) | 1 if word else 0


def _words(text: str | None, hashes: Memo) -> np.ndarray:
    """Hashes of a text's words without case and outer punctuation."""
    words = split_words(text)
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return found[found != _GAP]


def _joined(texts: list[np.ndarray]) -> np.ndarray:
    """All texts in one sequence, with a gap behind each."""
    return np.concatenate([np.zeros(0, np.uint64), *(np.append(t, _GAP) for t in texts)])


def _walk(words: np.ndarray, starts: np.ndarray, walk: int | None, sampled: int) -> tuple[np.ndarray, list]:
    """Hash the words met at the sampled steps of a walk from each start.

    Also gives the places of these words, one array for each sampled step. A walk never leaves
    its text, since it stays on the gap behind it. Without a number, it passes on at every
    step and each step is sampled.
    """
    chance = np.random.default_rng([walk or 0, sampled])
    steps = {0, *(1 + chance.choice(WALK_STEPS - 1, sampled - 1, replace=False)).tolist()}
    if walk is None:
        steps = set(range(sampled))
    factors = chance.integers(1, 2**63, WALK_STEPS, dtype=np.uint64) | np.uint64(1)
    at, found, places = starts, np.full(len(starts), sampled, np.uint64), []
    for step in range(max(steps) + 1):
        met = words[at]
        if step in steps:
            found = mix(found + met)
            places.append(at)
        if step < max(steps):
            at = at + ((met != _GAP) if walk is None else ((met * factors[step]) >> np.uint64(63)).view(np.int64))
    return found, places


def _edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn the item into a part of the text, and where that part lies."""
    edit = len(text) + 1  # a cell holds its edits times this, plus the place where its part begins
    inserted = edit * np.arange(len(text) + 1)
    cells = np.arange(len(text) + 1)
    for word in item:
        row = cells + edit
        row[1:] = np.minimum(row[1:], cells[:-1] + edit * (text != word))
        cells = np.minimum.accumulate(row - inserted) + inserted
    end = int(np.argmin(cells // edit))
    return int(cells[end] // edit), int(cells[end] % edit), end


class _Samples:
    """Samples of one walk by hash: the items they belong to, and where in the item they start."""

    def __init__(self, walk: int | None, sampled: int, words: np.ndarray, starts: np.ndarray, owners: np.ndarray, offsets: np.ndarray):
        self.walk, self.sampled = walk, sampled
        keys, places = _walk(words, starts, walk, sampled)
        # A sample that met a word twice, or the gap behind the item, says too little.
        moved = (np.diff(places, axis=0) > 0).all(axis=0) & (words[places[-1]] != _GAP)
        order = np.flatnonzero(moved)[np.argsort(keys[moved], kind="stable")]
        self.keys, self.owners, self.offsets = keys[order], owners[order], offsets[order]
        # Most samples of a text are in no item; their first bits tell so for nearly all of them.
        bits = (16 * len(keys)).bit_length()
        self.shift, self.known = np.uint64(64 - bits), np.zeros(2**bits, bool)
        self.known[self.keys >> self.shift] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, item and offset in the item of every sample met among ``words``."""
        keys = _walk(words, np.arange(len(words)), self.walk, self.sampled)[0]
        at = np.flatnonzero(self.known[keys >> self.shift])
        first, last = np.searchsorted(self.keys, keys[at], "left"), np.searchsorted(self.keys, keys[at], "right")
        spans = last - first
        sample = np.repeat(first - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        return np.repeat(at, spans), self.owners[sample], self.offsets[sample]


class _Items:
    """The items and the samples of their walks."""

    def __init__(self, ids: list, texts: list[str]):
        self.hashes = Memo(_word_hash)
        self.ids, self.words = ids, [_words(t, self.hashes) for t in texts]
        joined = _joined(self.words)
        sizes = np.array([len(w) for w in self.words], int)
        owners = np.repeat(np.arange(len(ids)), sizes)
        starts = np.flatnonzero(joined != _GAP)
        offsets = starts - (np.cumsum(sizes + 1) - sizes - 1)[owners]
        spare = (MOST_EDITS * sizes).astype(int)
        unchanged = np.minimum(MOST_SAMPLED, sizes // (spare + 1))
        self.spare, self.sizes = spare, sizes
        # One bit for each pair of an item and one of its words; some other pairs share it.
        members = self._members(owners, joined[starts])
        self.shift = np.uint64(64 - (16 * len(members) + 1).bit_length())
        self.member = np.zeros(1 << (64 - int(self.shift)), bool)
        self.member[members >> self.shift] = True
        self.samples = []
        for edited, sampled in np.unique(np.column_stack([spare > 0, unchanged])[sizes > 0], axis=0).tolist():
            some = ((spare > 0) == edited)[owners] & (unchanged == sampled)[owners]
            for walk in range(WALKS) if edited else [None]:  # items that allow no edit are met whole
                self.samples.append(_Samples(walk, sampled, joined, starts[some], owners[some], offsets[some]))

    @staticmethod
    def _members(items: np.ndarray, words: np.ndarray) -> np.ndarray:
        return mix(words + mix(items.astype(np.uint64)))

    def _near(self, hits: np.ndarray, joined: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The hits around which the text has enough of the item's words."""
        texts, items, starts = hits.T
        spare, sizes = self.spare[items], self.sizes[items]
        first = begins[texts] + np.maximum(0, starts - spare)
        spans = np.minimum(begins[texts] + starts + sizes + spare, begins[texts + 1] - 1) - first
        rows = np.repeat(np.arange(len(hits)), spans)
        at = np.repeat(first - np.cumsum(spans) + spans, spans) + np.arange(len(rows))
        shared = self.member[self._members(items[rows], joined[at]) >> self.shift]
        return hits[np.bincount(rows[shared], minlength=len(hits)) >= sizes - spare]

    def find(self, texts: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
        """Text, item, first word, number of words and edits of every passage."""
        joined = _joined(texts)
        begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
        hits = [np.zeros((0, 3), int)]
        for samples in self.samples:
            at, items, offsets = samples.find(joined)
            owners = np.searchsorted(begins, at, "right") - 1
            hits.append(np.column_stack([owners, items, at - begins[owners] - offsets]))
        found, covered = set(), {}
        hits = np.unique(np.concatenate(hits), axis=0)
        near = [self._near(hits[i : i + HITS_AT_ONCE], joined, begins) for i in range(0, len(hits), HITS_AT_ONCE)]
        for text, item, start in (hit for part in near for hit in part.tolist()):
            words, spare = self.words[item], int(self.spare[item])
            if start <= covered.get((text, item), -(10**9)):
                continue  # the same passage, met by another walk
            low = max(0, start - spare)
            around = texts[text][low : max(0, start + len(words) + spare)]
            if (~np.isin(words, around)).sum() > spare:
                continue  # each missing word is an edit
            edits, begin, end = _edits(words, around)
            if 0 < edits <= spare:
                # A phrase that the item repeats may have hit too early, so that the passage was cut off.
                first = low + begin
                low = max(0, first - spare)
                edits, begin, end = _edits(words, texts[text][low : first + len(words) + spare])
            if edits <= spare:
                found.add((text, item, low + begin, end - begin, edits))
                covered[text, item] = low + end - max(1, len(words) // 2)
        return sorted(found)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``documents`` that repeat an item of ``benchmark``.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``. Returns one row per
    passage: ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` (counted over
    words that are not mere punctuation) and ``edits``, at most a quarter of the
    item's words.

    Missing and empty texts hold no passage. Items of fewer than four words are found
    as exact copies only, since a quarter of their words is less than one. Repeated
    items and repeated documents each give their own rows. Items are handed to the
    workers in portions of ITEMS_AT_ONCE, one scan of the documents for each.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", F.col("text").cast("string"))
    portions = max(1, -(-items.count() // ITEMS_AT_ONCE))
    kinds = [documents.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word int, n_words int, edits int"

    def finder(rows: list):
        def find(batches):
            known, names = _Items([r[0] for r in rows], [r[1] for r in rows]), [f.split()[0] for f in schema.split(", ")]
            kind = items_kind
            for batch in batches:
                texts, first, held = [], 0, 0
                for i, text in enumerate(batch.column("text").to_pylist()):
                    texts.append(_words(text, known.hashes))
                    held += len(texts[-1])
                    if held >= WORDS_AT_ONCE or i == batch.num_rows - 1:
                        found = known.find(texts)
                        yield pa.RecordBatch.from_arrays([
                            batch.column("doc_id").take(pa.array([first + f[0] for f in found], pa.int64())),
                            pa.array([known.ids[f[1]] for f in found], kind),
                            *[pa.array([f[k] for f in found], pa.int32()) for k in (2, 3, 4)]], names)
                        texts, first, held = [], i + 1, 0
        return find

    items_kind = items.select("item_id").limit(0).toArrow().schema.field(0).type
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(portions))
    found = None
    for portion in range(portions):
        rows = [tuple(r) for r in items.where(part == portion).collect()]
        scan = documents.select("doc_id", "text").mapInArrow(finder(rows), schema)
        found = scan if found is None else found.union(scan)
    return found
