"""Tags toxic spans with a linear-chain conditional random field and scores documents by them.

Documents are labelled, words are not, so training first labels words: those
of toxic documents whose spelling, or its beginning, hardly occurs in clean
ones.  The field then learns weights for words, their beginnings and endings,
and for toxic words next to each other.  Forward and backward sums give each
word's chance of being toxic in its context; words above one half form the
offending spans, and the chances together give the document's score.

Training runs on the driver over a bounded sample of labelled rows; scoring
runs over all documents, many at once in each task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.pieces import text_slices
from kontor.llm.tables import read_table, written

WORD = re.compile(r"\w+")
CELLS = 1 << 16
#: Labelled rows of each class that the model is fitted on.
SAMPLE = 3000
#: Words in each stretch of training text, and the most stretches of either kind.
STRETCH, STRETCHES = 24, 6000
TOXICITY = "struct<score:double,spans:array<struct<start:long,end:long,chance:double>>>"


class ToxicityModel(NamedTuple):
    """Weights of hashed features, odds of moving between states, and the scale of the document score."""

    weights: np.ndarray
    bias: float
    links: np.ndarray  # [from state, to state], 1 is toxic
    scale: tuple[float, float, float]


def features(word: str) -> tuple[int, int, int]:
    """Cells of a lower-case word, its first four and its last four letters."""
    return tuple(zlib.crc32(f"{kind}{part}".encode()) % CELLS for kind, part in (("w", word), ("a", word[:4]), ("z", word[-4:])))


def forward_backward(scores: Sequence[np.ndarray], links: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each word's chance of the toxic state, and how many neighbours of each two states to expect.

    ``scores`` holds the log odds of every word of each sequence without its
    neighbours.  All sequences take a step together; the longest come first, so
    finished ones drop off the end.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order], np.int64)
    neighbours = np.zeros((2, 2))
    if not len(lengths) or not lengths[0]:
        return [np.zeros(0) for _ in scores], neighbours
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    first = np.concatenate([[0], np.cumsum(active)])
    flat = np.zeros(first[-1])  # step after step, each with its active sequences
    where = [first[: len(scores[i])] + rank for rank, i in enumerate(order)]
    for at, i in zip(where, order):
        flat[at] = scores[i]
    odds = np.exp(np.clip(flat, -30, 30))
    (stay_clean, turn), (back, stay) = links
    forward, after = odds.copy(), np.ones_like(odds)
    for t in range(1, len(active)):
        before = forward[first[t - 1] : first[t - 1] + active[t]]
        forward[first[t] : first[t + 1]] *= (turn + before * stay) / (stay_clean + before * back)
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        before, ahead = forward[first[t] : first[t] + n], after[first[t + 1] : first[t + 2]] * odds[first[t + 1] : first[t + 2]]
        after[first[t] : first[t] + n] = (back + ahead * stay) / (stay_clean + ahead * turn)
        both = np.array([[np.full(n, stay_clean), turn * ahead], [before * back, before * stay * ahead]])
        neighbours += (both / both.sum((0, 1))).sum(2)
    both = forward * after
    chance = both / (1 + both)
    found: list[np.ndarray] = [np.zeros(0)] * len(scores)
    for at, i in zip(where, order):
        found[i] = chance[at]
    return found, neighbours


def _labelled_words(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Words, and beginnings of four letters with a star, that mark toxic documents."""
    seen: dict[str, list[int]] = {}
    for words, label in zip(texts, toxic):
        for part in {w for w in words if len(w) > 2} | {w[:4] + "*" for w in words if len(w) > 4}:
            seen.setdefault(part, [0, 0])[label] += 1
    clean, marked = max(1, int((toxic == 0).sum())), max(1, int((toxic == 1).sum()))
    least = max(3, marked // 40)
    return {part for part, (a, b) in seen.items() if b >= least and b / marked > 30 * (a + 0.5) / clean}


def labelled_texts(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """text and toxic of up to ``rows`` labelled documents of each class.

    They are chosen by a hash of the doc_id from ``labels`` (doc_id, toxic)
    alone, so only their texts are fetched, in one pass over ``documents``.
    """
    drawn = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "toxic") for label in (0, 1)]
    few = F.broadcast(drawn[0].union(drawn[1]))  # at most 2 * rows ids
    return written(documents.join(few, "doc_id").select("text", "toxic"), "labelled")


def fit_toxicity(labelled: DataFrame, rows: int = SAMPLE, passes: int = 80) -> ToxicityModel:
    """Fits the field on at most ``rows`` toxic and ``rows`` clean rows of ``labelled`` (text, toxic).

    The sample is drawn by a hash of the text, so it is the same each time.
    Rows with a null label or text are not used.  Without rows of both
    classes, the model finds every text clean.
    """
    drawn = [
        labelled.where((F.col("toxic") == label) & F.col("text").isNotNull()).select("text")
        .orderBy(F.xxhash64("text"), "text").limit(rows).toPandas()["text"].tolist()
        for label in (0, 1)
    ]
    texts = [WORD.findall(t.lower()) for part in drawn for t in part]
    toxic = np.repeat([0, 1], [len(part) for part in drawn])
    marks = _labelled_words(texts, toxic) if all(drawn) else set()
    if not marks:
        return ToxicityModel(np.zeros(CELLS), -30.0, np.ones((2, 2)), (-10.0, 0.0, 0.0))

    stretches: tuple[list, list] = ([], [])
    for words, label in zip(texts, toxic):
        tags = [int(label and (w in marks or len(w) > 4 and w[:4] + "*" in marks)) for w in words]
        rest = -len(words) % STRETCH
        words, tags = words + [""] * rest, tags + [0] * rest
        for i in range(0, len(words), STRETCH):
            part = tags[i : i + STRETCH]
            if label == 0 or any(part):
                stretches[max(part)].append((words[i : i + STRETCH], part))
    random = np.random.default_rng(7)
    chosen = [kind[i] for kind in stretches for i in random.permutation(len(kind))[:STRETCHES]]
    cells = np.array([[features(w) for w in words] for words, _ in chosen]).reshape(-1, 3)
    tags = np.array([t for _, t in chosen], float)
    model = _climb(cells, tags, passes)

    known: dict[str, float] = {}
    chances, _ = forward_backward([_word_scores(words, model, known) for words in texts], model.links)
    return model._replace(scale=_fit_scale(np.array([_evidence(c) for c in chances]), toxic))


def _climb(cells: np.ndarray, tags: np.ndarray, passes: int) -> ToxicityModel:
    """Raises the likelihood of the tags by adaptive gradient steps."""
    weights, bias, links = np.zeros(CELLS), -2.0, np.zeros((2, 2))
    steps = [np.full(CELLS, 1e-3), 1e-3, np.full((2, 2), 1e-3)]
    pairs = np.stack([(tags[:, :-1] == a) * (tags[:, 1:] == b) for a in (0, 1) for b in (0, 1)]).sum((1, 2)).reshape(2, 2)
    for _ in range(passes):
        scores = (weights[cells].sum(1) + bias).reshape(tags.shape)
        moves = np.exp(links)
        chances, expected = forward_backward(list(scores), moves)
        chance = np.array(chances)
        wrong = (tags - chance).ravel()
        slope = np.bincount(cells.ravel(), np.repeat(wrong, 3), CELLS) - 0.02 * weights
        slopes = [slope, wrong.sum(), pairs - expected - 0.5 * links]
        steps = [s + g * g for s, g in zip(steps, slopes)]
        weights = weights + 0.5 * slopes[0] / np.sqrt(steps[0])
        bias += 0.5 * slopes[1] / np.sqrt(steps[1])
        links = links + 0.1 * slopes[2] / np.sqrt(steps[2])
    return ToxicityModel(weights, float(bias), np.exp(links), (0.0, 0.0, 0.0))


def _word_scores(words: list[str], model: ToxicityModel, known: dict[str, float]) -> np.ndarray:
    weight = model.weights.item
    for word in set(words).difference(known):
        known[word] = sum(map(weight, features(word)), model.bias)
    return np.fromiter(map(known.__getitem__, words), float, len(words))


def _evidence(chances: np.ndarray) -> tuple[float, float]:
    """The strongest word's chance, and how many words are likely toxic, on a log scale."""
    return (float(chances.max()), float(np.log1p(chances[chances > 0.5].sum()))) if len(chances) else (0.0, 0.0)


def _fit_scale(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    inputs, scale = np.column_stack([np.ones(len(toxic)), evidence]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ scale))
        curve = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 0.1 * np.eye(3)
        scale = scale + np.linalg.solve(curve, inputs.T @ (toxic - p) - 0.1 * scale)
    return tuple(scale)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a struct ``toxicity``: a score from 0 to 1 and the offending spans by character.

    Only the text counts.  A null or empty text has no spans and the score of
    a text without toxic words.  A column named ``toxicity`` is replaced.
    """
    kept = documents.drop("toxicity")
    schema = kept.select("*", F.lit(None).cast(TOXICITY).alias("toxicity")).schema
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())])))])

    def scored(batches: Iterator[pa.RecordBatch]):
        known: dict[str, float] = {}
        for batch in batches:
            for first, texts in text_slices(batch.column("text").to_pylist()):
                if len(known) > 1_000_000:
                    known.clear()
                chances, _ = forward_backward([_word_scores(WORD.findall(t.lower()), model, known) for t in texts], model.links)
                rows = []
                for text, chance in zip(texts, chances):
                    constant, strongest, number = model.scale
                    top, many = _evidence(chance)
                    score = 1 / (1 + np.exp(-(constant + strongest * top + number * many)))
                    rows.append({"score": float(score), "spans": _spans(text, chance)})
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, kind)], names=[*part.schema.names, "toxicity"])

    return kept.mapInArrow(scored, schema)


def _spans(text: str, chances: np.ndarray) -> list[dict]:
    """Runs of likely toxic words with their place in the text."""
    likely = np.flatnonzero(chances > 0.5)
    if not len(likely):
        return []
    places = [m.span() for m in WORD.finditer(text)]
    if len(places) != len(chances):  # a letter whose lower case splits a word: place spans in the lower-case text
        places = [m.span() for m in WORD.finditer(text.lower())]
    runs = np.split(likely, np.flatnonzero(np.diff(likely) > 1) + 1)
    return [{"start": places[r[0]][0], "end": places[r[-1]][1], "chance": float(chances[r].max())} for r in runs]


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a model that has not seen the labels of the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity(labelled_texts(documents, labels))
    score = F.col("toxicity.score")
    return score_toxicity(documents, model).select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"), F.size("toxicity.spans").alias("n_spans"),
    )
