"""Language of words and texts by a linear-chain conditional random field.

Each word is scored for each language from hashed features: itself (a learned
lexicon), its first and last bytes (affixes) and the n-grams inside. Learned
transitions say how readily a text switches language between words, so a word
that several languages share follows its neighbours. Forward-backward gives
each word's probability of each language; a text's is the mean of its words'.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cragpulse.llm.text_bytes import RunHasher, byte_groups, raw_bytes, runs, texts_of

#: The model is fitted on passages of up to so many labelled texts of each language,
TEXTS_PER_LANGUAGE = 150

#: on this many of those passages at most,
PASSAGES_PER_LANGUAGE = 300

#: each of so many characters.
PASSAGE_CHARS = 4000

#: Words times languages that are worked on at once.
CELLS = 1 << 22

#: Hash buckets of the features.
BUCKETS = 1 << 16

#: Words in one chain; a longer text is several.
CHAIN = 128

UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


class WordFeatures:
    """Feature buckets of every word in a group of texts."""

    def __init__(self, texts: pa.Array, hasher: RunHasher) -> None:
        data, bounds = raw_bytes(texts)
        self.starts, self.ends = starts, ends = runs(_LETTERS[data], bounds)
        self.firsts = np.searchsorted(starts, bounds)
        spans = [(starts, ends)]
        for k in (1, 2, 3, 4):
            spans += [(starts, np.minimum(starts + k, ends)), (np.maximum(ends - k, starts), ends)]
        self.affixes = np.stack([self._buckets(hasher(data, a, b, lower=True), k) for k, (a, b) in enumerate(spans)])
        at = np.arange(max(len(data) - 2, 0))
        self.trigrams = self._buckets(hasher(data, at, at + 3, lower=True), len(spans))
        # Trigrams inside a word: from its start to its end less two.
        self.inner = starts, np.maximum(starts, ends - 2)

    @staticmethod
    def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
        salt = np.uint64(kind * 0x9E3779B97F4A7C15 % 2**64)
        return ((hashes + salt) >> np.uint64(48)).astype(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the features' weights, one row per word."""
        found = weights[self.affixes].sum(axis=0)
        total = np.zeros((len(self.trigrams) + 1, weights.shape[1]))
        np.cumsum(weights[self.trigrams], axis=0, out=total[1:])
        first, stop = (np.minimum(x, len(self.trigrams)) for x in self.inner)
        return found + total[stop] - total[first]

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """What each bucket's weights add to, given each word's errors."""
        out = np.zeros((BUCKETS, errors.shape[1]))
        first, stop = (np.minimum(x, len(self.trigrams)) for x in self.inner)
        owner = np.repeat(np.arange(len(errors)), stop - first)
        inside = self.trigrams[np.repeat(first, stop - first) + _within(stop - first)]
        for k in range(errors.shape[1]):
            out[:, k] = np.bincount(inside, errors[owner, k], BUCKETS)
            for row in self.affixes:
                out[:, k] += np.bincount(row, errors[:, k], BUCKETS)
        return out


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def chains(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of each word when the texts are laid out in chains."""
    sizes = np.diff(firsts)
    place = _within(sizes)
    rows = -(-sizes // CHAIN)
    return np.repeat(np.cumsum(rows) - rows, sizes) + place // CHAIN, place % CHAIN


def forward_backward(scores: np.ndarray, used: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label at each place, and expected moves between labels over all chains.

    scores: chain, place, label; used: whether a place holds a word; moves:
    log weights from one label to the next.
    """
    n, length, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    local[~used] = 1.0
    step = np.exp(moves)
    ahead, back = np.empty_like(local), np.empty_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = ahead[:, t - 1] @ step * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    back[:, -1] = 1.0
    for t in range(length - 2, -1, -1):
        # Places after the last word say nothing.
        now = np.where(used[:, t + 1, None], (local[:, t + 1] * back[:, t + 1]) @ step.T, 1.0)
        back[:, t] = now / now.sum(axis=1, keepdims=True)
    chance = ahead * back
    chance /= chance.sum(axis=2, keepdims=True)
    expected = np.zeros_like(step)
    for t in range(1, length):
        live = used[:, t]
        before, after = ahead[live, t - 1], local[live, t] * back[live, t]
        expected += step * ((before / ((before @ step) * after).sum(axis=1, keepdims=True)).T @ after)
    return chance, expected


class LanguageModel:
    """Weights of word features and of moves between languages."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray) -> None:
        self.languages, self.weights, self.moves = languages, weights, moves

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], rounds: int = 15, rate: float = 0.5) -> LanguageModel:
        """Maximise the likelihood of the words' languages by AdaGrad.

        Texts are shuffled and joined by twos, so that chains hold switches
        from which the moves can be learned.
        """
        languages = sorted(set(labels))
        place_of = {name: k for k, name in enumerate(languages)}
        order = np.random.default_rng(5).permutation(len(texts))
        joined, known = [], []
        hasher = RunHasher()
        for k in range(0, len(order), 2):
            two = [int(i) for i in order[k : k + 2]]
            joined.append(" ".join(texts[i] for i in two))
            for i in two:
                words = WordFeatures(pa.array([texts[i]], pa.large_string()), hasher)
                known.append(np.full(len(words.starts), place_of[labels[i]]))
        weights, moves = np.zeros((BUCKETS, len(languages))), np.zeros((len(languages),) * 2)
        truth = np.concatenate(known) if known else np.zeros(0, np.int64)
        if len(languages) < 2 or not len(truth):
            return cls(languages, weights, moves)
        seen, groups = np.zeros_like(moves), []
        # Texts are gone through in groups, so that memory doesn't grow with words times languages.
        sizes = np.cumsum([0, *(len(a) + len(b) for a, b in zip_longest(known[::2], known[1::2], fillvalue=()))])
        place = sizes[:-1] * len(languages) // CELLS
        for k in np.unique(place):
            chosen = np.flatnonzero(place == k)
            features = WordFeatures(pa.array(joined[chosen[0] : chosen[-1] + 1], pa.large_string()), hasher)
            own = truth[sizes[chosen[0]] : sizes[chosen[-1] + 1]]
            row, _ = chains(features.firsts)
            same = row[1:] == row[:-1]
            np.add.at(seen, (own[:-1][same], own[1:][same]), 1.0)
            groups.append((features, own))
        past, past_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
        for _ in range(rounds):
            step, turn = -1e-6 * weights, seen / len(truth)
            for features, own in groups:
                errors, expected = cls(languages, weights, moves)._chances(features)
                errors *= -1
                errors[np.arange(len(own)), own] += 1
                step += features.gradient(errors) / len(truth)
                turn -= expected / len(truth)
            past += step**2
            weights = weights + rate * step / np.sqrt(past)
            past_moves += turn**2
            moves = moves + rate * turn / np.sqrt(past_moves)
        return cls(languages, weights, moves)

    def _chances(self, features: WordFeatures) -> tuple[np.ndarray, np.ndarray]:
        row, place = chains(features.firsts)
        if not len(row):
            return np.zeros((0, len(self.languages))), np.zeros_like(self.moves)
        laid = np.zeros((row[-1] + 1, CHAIN, len(self.languages)))
        used = np.zeros(laid.shape[:2], bool)
        laid[row, place], used[row, place] = features.scores(self.weights), True
        chance, expected = forward_backward(laid, used, self.moves)
        return chance[row, place], expected

    def label_words(self, text: str) -> list[tuple[str, str, float]]:
        """Each word of a text, in lower or upper case as it is, with its language and probability."""
        features = WordFeatures(pa.array([text], pa.large_string()), RunHasher())
        data, best = text.encode(), self._chances(features)[0]
        return [
            (data[a:b].decode(), self.languages[int(p.argmax())], float(p.max()))
            for a, b, p in zip(features.starts, features.ends, best, strict=True)
        ]

    def label_texts(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language of each text and its mean probability over the words."""
        found, sure = [], []
        hasher = RunHasher()
        for _, group in byte_groups(texts, max(1 << 12, min(1 << 20, 4 * CELLS // max(1, len(self.languages))))):
            features = WordFeatures(group, hasher)
            total = np.zeros((len(features.starts) + 1, len(self.languages)))
            np.cumsum(self._chances(features)[0], axis=0, out=total[1:])
            sums = total[features.firsts[1:]] - total[features.firsts[:-1]]
            for text, size, row in zip(group, np.diff(features.firsts), sums, strict=True):
                known = size > 0 and len(row) and _LETTER.search(text.as_py())
                found.append(self.languages[int(row.argmax())] if known else UNKNOWN)
                sure.append(min(1.0, max(0.0, float(row.max() / size))) if known else 0.0)
        return found, sure


def fit_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of every language that labelled rows of ``docs`` have.

    It is fitted on passages of labelled texts, taken by hash and bounded for
    each language by the constants above. Rows without a language, an id or a
    text are left out.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    labelled = labelled.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
    by_hash = Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id")
    chosen = labelled.select("_id", "_lang", F.row_number().over(by_hash).alias("_rank"))
    chosen = chosen.where(F.col("_rank") <= TEXTS_PER_LANGUAGE).select("_id", "_lang").distinct()
    starts = F.sequence(F.lit(0), F.length("_text"), F.lit(PASSAGE_CHARS))
    # A bounded number of ids for each language, so texts stay where they are.
    passages = labelled.join(F.broadcast(chosen), ["_id", "_lang"]).select("_id", "_lang", "_text", F.explode(starts).alias("_start")).select(
        "_id", "_lang", "_start", F.substr("_text", F.col("_start") + 1, F.lit(PASSAGE_CHARS)).alias("_passage")
    )
    by_place = Window.partitionBy("_lang").orderBy(F.xxhash64("_id", "_start"), "_id", "_start", "_passage")
    ranked = passages.withColumn("_rank", F.row_number().over(by_place)).where(F.col("_rank") <= PASSAGES_PER_LANGUAGE)
    rows = sorted(map(tuple, ranked.select("_id", "_start", "_lang", "_passage").collect()))
    return LanguageModel.fit([r[3] for r in rows], [r[2] for r in rows])


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, lang_pred and score (0 to 1) of every row.

    A null text, one without letters, and every text under a model without
    languages give ``und`` with score 0. Repeated rows and null ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sure = model.label_texts(texts_of(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                names=[id_col, "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col), F.col(text_col))
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double")


def held_out(id_col: Column) -> Column:
    """Whether a row is kept from training, to measure the model on it: one in four, by checksum of the id."""
    return F.crc32(id_col.cast("string").cast("binary")) % 4 == 2
