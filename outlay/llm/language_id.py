"""Language identification word by word with a linear-chain conditional random field.

Every word gets a score for each language from its affixes, character n-grams
and, if frequent, itself; learned transitions say how languages follow each
other. Forward-backward then gives each word's probabilities in the context
of its whole text, so words of a second language inside a text are labelled
as such, and the text's language is the one with the largest mean.

The model is trained on a bounded sample of labelled texts, spliced into
sequences that switch languages. It is small and travels with the tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

# Longer runs of letters, as in scripts without spaces, count as several words.
WORD = regex.compile(r"\p{L}{1,40}")
UNKNOWN = "und"

HASHED = 1 << 15
LEXICON = 2000
SEQUENCE = 60

# Words whose scores each Python worker keeps.
_WORDS = 300_000
# Arrow batches are cut into parts of about so many characters.
_PART = 1 << 20


def _features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Rows of the weight table: affixes of up to 3 characters, all 2- and 3-grams, and the word itself."""
    framed = f"<{word}>".encode("utf-32-le")
    n = len(framed) // 4
    grams = [framed[4 * i : 4 * (i + k)] for k in (2, 3) for i in range(n - k + 1)]
    affixes = [b"p" + framed[4 : 4 * k] for k in (2, 3, 4)] + [b"s" + framed[-4 * k : -4] for k in (2, 3, 4)]
    found = [zlib.crc32(g) % HASHED for g in grams + affixes]
    if word in lexicon:
        found.append(HASHED + lexicon[word])
    return found


def _marginals(scores: np.ndarray, active: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``scores`` holds word scores by place, then sequence, longest sequence
    first; ``active`` how many sequences reach each place. Returns the words'
    probabilities and the expected transition counts.
    """
    start = np.append(0, np.cumsum(active))
    factor = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions)
    forward = np.empty_like(factor)
    last = None
    for t, n in enumerate(active.tolist()):
        now = factor[start[t] : start[t + 1]]
        if t:
            now = now * (last[:n] @ step)
        last = forward[start[t] : start[t + 1]] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros_like(step)
    backward = np.ones((int(active[-1]), len(step)))
    for t in range(len(active) - 1, -1, -1):
        here = slice(start[t], start[t + 1])
        if t + 1 < len(active):
            ahead = factor[start[t + 1] : start[t + 2]] * backward
            pairs = forward[start[t] : start[t] + len(ahead)]
            total = np.einsum("ni,ij,nj->n", pairs, step, ahead)[:, None]
            expected += step * (pairs.T @ (ahead / total))
            following = ahead @ step.T
            backward = np.ones((int(active[t]), len(step)))
            backward[: len(following)] = following / following.sum(axis=1, keepdims=True)
        forward[here] *= backward
    return forward / forward.sum(axis=1, keepdims=True), expected


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, word: str) -> np.ndarray:
        return self.weights[_features(word, self.lexicon)].sum(axis=0)


def _train(texts: list[tuple[str, str]], rounds: int = 50) -> LanguageModel:
    """Maximise the likelihood of the labels of spliced sequences (Adam, with a small penalty on weights)."""
    languages = sorted({lang for _, lang in texts})
    rng = np.random.default_rng(11)
    runs = []
    for text, lang in texts:
        words = WORD.findall(text.lower())
        cut = 0
        while cut < len(words):
            size = int(rng.integers(3, 40))
            runs.append((languages.index(lang), words[cut : cut + size]))
            cut += size
    order = rng.permutation(len(runs))
    words = [word for i in order for word in runs[i][1]]
    labels = np.array([runs[i][0] for i in order for _ in runs[i][1]], dtype=np.int64)
    counts = Counter(words)
    lexicon = {word: i for i, (word, n) in enumerate(counts.most_common(LEXICON)) if n > 1}
    model = LanguageModel(
        languages, lexicon, np.zeros((HASHED + LEXICON, len(languages))), np.zeros((len(languages), len(languages)))
    )
    if len(languages) < 2 or len(words) < SEQUENCE:
        return model

    many = len(words) // SEQUENCE
    words, labels = words[: many * SEQUENCE], labels[: many * SEQUENCE].reshape(many, SEQUENCE)
    distinct = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.array([distinct[w] for w in words]).reshape(many, SEQUENCE).T.ravel()
    features = [_features(word, lexicon) for word in distinct]
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.concatenate([np.array(f) for f in features])
    truth = np.eye(len(languages))[labels.T.ravel()]
    seen = np.zeros_like(model.transitions)
    np.add.at(seen, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    active = np.full(SEQUENCE, many)

    def summed(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(at, v, size) for v in values.T], axis=1)

    state = [[p, np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.transitions)]
    for turn in range(1, rounds + 1):
        scores = summed(model.weights[flat], owner, len(features))
        found, expected = _marginals(scores[ids], active, model.transitions)
        by_word = summed(truth - found, ids, len(features))
        slopes = (
            summed(by_word[owner], flat, len(model.weights)) / len(ids) - 1e-6 * model.weights,
            (seen - expected) / len(ids),
        )
        for (p, mean, square), slope in zip(state, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-9)
    return model


def train_language_model(labelled: DataFrame, texts_per_language: int = 250, characters: int = 1500) -> LanguageModel:
    """Fit the model to rows of text and lang, null in neither.

    It learns from about ``texts_per_language`` random texts of each language
    and at most ``characters`` of each, a random stretch of longer ones; the
    sample comes to the driver and doesn't grow with the table.
    """
    labelled = labelled.select("text", F.col("lang").cast("string")).where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count().collect()
    fractions = {row["lang"]: min(1.0, texts_per_language / row["count"]) for row in counts}
    at = F.greatest(F.lit(1), (F.rand(5) * (F.length("text") - characters)).cast("int") + 1)
    sample = labelled.sampleBy("lang", fractions, seed=3).select(F.substring("text", at, F.lit(characters)).alias("text"), "lang")
    return _train(sorted((row["text"], row["lang"]) for row in sample.collect()))


def _parts(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of texts, from and to, of about _PART characters."""
    first = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > _PART:
            yield first, i
            first, held = i, 0
        held += size
    if first < len(sizes):
        yield first, len(sizes)


def _means(ids: list[np.ndarray], table: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language of each text, its mean probability over the words, and the mean of each word's largest one.

    ``ids`` holds the rows of ``table`` with the scores of each text's words.
    """
    size = np.array([len(own) for own in ids])
    order = np.argsort(-size, kind="stable")
    order = order[size[order] > 0]
    best, score, certain = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids)), np.zeros(len(ids))
    if not len(order):
        return best, score, certain
    longest = size[order]
    active = np.searchsorted(-longest, -np.arange(longest[0]), side="left")
    base = np.append(0, np.cumsum(active))[:-1]
    flat = np.concatenate([ids[i] for i in order])
    starts = np.cumsum(longest) - longest
    at = base[np.arange(len(flat)) - np.repeat(starts, longest)] + np.repeat(np.arange(len(order)), longest)
    by_place = np.empty(len(flat), dtype=np.int32)
    by_place[at] = flat
    found, _ = _marginals(table[by_place], active, transitions)
    means = np.add.reduceat(found[at], starts) / longest[:, None]
    best[order], score[order] = means.argmax(axis=1), np.clip(means.max(axis=1), 0, 1)
    certain[order] = np.clip(np.add.reduceat(found.max(axis=1)[at], starts) / longest, 0, 1)
    return best, score, certain


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with three columns on top of ``row``, which holds all columns as they came: lang_pred, score, certainty.

    ``lang_pred`` is the language with the largest mean probability over the
    text's words and ``score`` that mean. ``certainty`` is the mean of each
    word's largest probability, so it is high for a text in several languages
    too. Null texts and texts without a letter are ``und`` with 0 for both,
    and so are all texts if the model has learnt no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict[str, int] = {}
        table = np.zeros((1 << 16, len(model.languages)))

        def lookup(word: str) -> int:
            nonlocal table
            i = place[word] = len(place)
            if i == len(table):
                table = np.concatenate([table, np.zeros_like(table)])
            table[i] = model.word_scores(word)
            return i

        for batch in batches:
            texts = batch["row"].field("text").cast(pa.string())
            for a, b in _parts(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
                if len(place) > _WORDS:
                    place.clear()
                ids = []
                for text in texts[a:b].to_pylist():
                    words = WORD.findall((text or "").lower()) if model.languages else []
                    ids.append(np.fromiter((place[w] if w in place else lookup(w) for w in words), np.int32, len(words)))
                best, *figures = _means(ids, table, model.transitions)
                names = [model.languages[k] if len(own) else UNKNOWN for k, own in zip(best, ids)]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"][a:b], pa.array(names, pa.string()), *[pa.array(x, pa.float64()) for x in figures]],
                    ["row", "lang_pred", "score", "certainty"],
                )

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, lang_pred string, score double, certainty double")
