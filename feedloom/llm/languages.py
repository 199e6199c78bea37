"""Language of every text, and of its parts where a text changes language.

Each word gets a score for each language from its byte trigrams. The script of
a word first narrows the languages that come into question. A Viterbi path over
the words, with a penalty for each change of language, then labels the spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedloom.llm.words import Words, fold_case, split_words, text_slices

#: Texts of each language that a model is fitted on, about; a bounded sample by a hash of the id.
SAMPLE_TEXTS = 2000
#: Log-probability that a change of language costs.
SWITCH_PENALTY = 12.0
FEATURES = 1 << 15
#: Code points of each script; only the letters among them count.
SCRIPTS = {
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xAA, 0x2AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F), (0xFB13, 0xFB17)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x600, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Indic or Thai": [(0x900, 0xFFF)],
    "Burmese": [(0x1000, 0x109F), (0xA9E0, 0xA9FF), (0xAA60, 0xAA7F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF), (0x2D00, 0x2D2F)],
    "Ethiopic": [(0x1200, 0x139F), (0x2D80, 0x2DDF), (0xAB00, 0xAB2F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
}
#: What a word can be: 0 without letters, 1 in letters of no listed script, then the scripts.
KINDS = len(SCRIPTS) + 2

_SCRIPT = np.array([chr(code).isalpha() for code in range(0x34000)], np.int8)
for _k, _ranges in enumerate(SCRIPTS.values(), 2):
    for _first, _last in _ranges:
        _SCRIPT[_first : _last + 1] *= _k


def _scripts(data: np.ndarray) -> np.ndarray:
    """The script of the character that begins at each byte of UTF-8; 0 inside characters."""
    found = np.where(data < 0x80, _SCRIPT[data], 0).astype(np.int8)
    at = np.flatnonzero(data >= 0xC0)
    lead, padded = data[at].astype(np.int32), np.append(data, np.zeros(3, np.uint8))
    second, third, fourth = (padded[at + k].astype(np.int32) & 0x3F for k in (1, 2, 3))
    two, three = (lead & 0x1F) << 6 | second, (lead & 0xF) << 12 | second << 6 | third
    code = np.select([lead < 0xE0, lead < 0xF0], [two, three], (lead & 7) << 18 | second << 12 | third << 6 | fourth)
    found[at] = _SCRIPT[np.minimum(code, len(_SCRIPT) - 1)]
    return found


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, the trigram feature around each byte, and the script of each word."""
    data = fold_case(data)
    words = split_words(data, bounds)
    spaced = np.full(len(data) + 2, 32, np.uint32)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, words.first, 1)
    np.subtract.at(inside, words.last, 1)
    spaced[1:-1][np.cumsum(inside[:-1], dtype=np.int8) > 0] = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    mixed = spaced[:-2] * np.uint32(0x9E3779B1) + spaced[1:-1] * np.uint32(0x85EBCA77) + spaced[2:] * np.uint32(0xC2B2AE3D)
    script = np.maximum.reduceat(_scripts(data), words.first) if len(words.first) else np.zeros(0, np.int8)
    return words, (mixed ^ (mixed >> 15)) * np.uint32(0x2C1B3C6D) >> np.uint32(17), script


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: how often each feature, and behind them each script, occurs in each language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for rows, data, bounds in text_slices(batch, "text"):
            words, features, script = _features(data, bounds)
            byte_row = np.repeat(np.arange(words.rows), np.diff(bounds))
            for row_language in set(languages[rows]):
                own = np.array([x == row_language for x in languages[rows]])
                total = totals.setdefault(row_language, np.zeros(FEATURES + KINDS, np.int64))
                total[:FEATURES] += np.bincount(features[own[byte_row]], minlength=FEATURES)
                total[FEATURES:] += np.bincount(script[own[words.row]], minlength=KINDS)
    for language, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "feature", "n"])


class LanguageModel:
    """Log-probabilities of trigram features, and the scripts each language is written in."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        features, scripts = counts[:, :FEATURES] + 0.5, counts[:, FEATURES:]
        scores = np.log(features / features.sum(axis=1, keepdims=True))
        self.scores = (scores - scores.mean(axis=0)).astype(np.float32)
        written = scripts >= 0.01 * np.maximum(scripts[:, 1:].sum(axis=1, keepdims=True), 1)
        self.ruled_out = (~written & written.any(axis=0)).T
        self.ruled_out[:2] = False

    def word_scores(self, data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
        """Words, the score of each in each language, and the number of bytes that count: 0 without letters."""
        words, features, script = _features(data, bounds)
        scores = np.empty((len(script), len(self.languages)))
        for k, table in enumerate(self.scores):
            sums = np.concatenate([[0.0], np.cumsum(table[features], dtype=np.float64)])
            scores[:, k] = sums[words.last] - sums[words.first]
        scores[script == 0] = 0
        return words, scores - 50.0 * self.ruled_out[script], np.where(script > 0, words.last - words.first, 0)


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path of its text. ``counts``: words of each text."""
    ends = np.cumsum(counts)
    starts, labels = ends - counts, np.zeros(len(scores), np.int64)
    full = np.flatnonzero(counts)
    if not len(full):
        return labels
    top = np.zeros(len(counts), np.int64)
    top[full] = np.argmax(np.add.reduceat(scores, starts[full], axis=0), axis=1)
    labels = np.repeat(top, counts)
    # One language throughout is best if no run of words gains more than half the penalty in another one: k runs cost k - 1 changes at least.
    gain = np.zeros(len(counts))
    row = np.repeat(np.arange(len(counts)), counts)
    own = scores[np.arange(len(scores)), labels]
    for k in range(scores.shape[1]):
        sums = np.concatenate([[0.0], np.cumsum(scores[:, k] - own)])
        drop = 2 * np.abs(sums).max() + 1  # texts follow each other far below, so that a running minimum starts anew
        low = np.minimum.accumulate(sums[:-1] - row * drop) + row * drop
        gain[full] = np.maximum(gain[full], np.maximum.reduceat(sums[1:] - low, starts[full]))
    mixed = np.flatnonzero(gain > penalty / 2)
    mixed = mixed[np.argsort(-counts[mixed], kind="stable")]
    if not len(mixed):
        return labels
    active = np.searchsorted(-counts[mixed], -np.arange(counts[mixed[0]]), side="left")
    best, back = np.zeros((len(mixed), scores.shape[1])), []
    for t, n in enumerate(active.tolist()):
        now, leader = best[:n], best[:n].argmax(axis=1)
        switched = now[np.arange(n), leader] - penalty
        stay = now >= switched[:, None]
        back.append(np.where(stay, np.arange(now.shape[1]), leader[:, None]).astype(np.int16))
        best[:n] = np.where(stay, now, switched[:, None]) + scores[starts[mixed[:n]] + t]
    state = best.argmax(axis=1)
    for t in range(len(back) - 1, -1, -1):
        n = active[t]
        labels[starts[mixed[:n]] + t] = state[:n]
        state[:n] = back[t][np.arange(n), state[:n]]
    return labels


def fit(documents: DataFrame) -> LanguageModel:
    """Fit a model on a bounded sample of ``documents`` (``id``, ``text``, ``lang``); null texts and labels are passed over."""
    known = documents.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES + KINDS)))
    share = F.coalesce(*(F.when(F.col("lang") == name, F.lit(SAMPLE_TEXTS / n)) for name, n in sizes.items()))
    sample = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    table = sample.select("text", "lang").mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.zeros((len(languages), FEATURES + KINDS))
    row = np.searchsorted(np.array(languages), np.array(table.column("lang").to_pylist()))
    counts[row, table.column("feature").to_numpy()] = table.column("n").to_numpy()
    return LanguageModel(languages, counts)


def _identify(model: LanguageModel):
    """For mapInArrow: (id, lang_pred, score, spans, lettered) of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"])
        for batch in batches:
            for rows, data, bounds in text_slices(batch, "text"):
                words, scores, weights = model.word_scores(data, bounds)
                lettered = np.bincount(words.row, weights, words.rows) > 0
                labelled = lettered & bool(model.languages)
                shares, spans = np.zeros((len(labelled), len(names))), [[] for _ in labelled]
                if model.languages:
                    labels = best_path(scores, words.counts, SWITCH_PENALTY)
                    shares = np.bincount(words.row * len(names) + labels, weights, shares.size).reshape(shares.shape)
                    starts = np.cumsum(words.counts) - words.counts
                    turns = np.flatnonzero(np.diff(words.row, prepend=-1).astype(bool) | np.diff(labels, prepend=-1).astype(bool))
                    for at, to in zip(turns.tolist(), [*turns[1:].tolist(), len(labels)], strict=True):
                        row = int(words.row[at])
                        if labelled[row]:
                            spans[row].append({"first": at - int(starts[row]), "last": to - int(starts[row]), "lang": names[labels[at]]})
                best = np.where(labelled, shares.argmax(axis=1), len(names) - 1)
                score = np.where(labelled, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(rows.start, len(best)),
                        pa.array(names[best].tolist(), pa.string()),
                        pa.array(score),
                        pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("lang", pa.string())]))),
                        pa.array(lettered),
                    ],
                    ["id", "lang_pred", "score", "spans", "lettered"],
                )

    return run


def identify(documents: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of each text, by the text alone.

    Returns the id, ``lang_pred`` (the language of most of the text's lettered
    words by length), ``score`` (its share of them, 0 to 1), ``spans`` of words
    with their languages, and ``lettered``: whether the text has any letter. A
    text that is null or has no letter is ``und`` with score 0, as is every text
    if the model knows no language.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = StructType.fromDDL("lang_pred string, score double, spans array<struct<first:int,last:int,lang:string>>, lettered boolean")
    schema = StructType([StructField("id", texts.schema["id"].dataType), *found])
    return texts.mapInArrow(_identify(model), schema).withColumnRenamed("id", id_column)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, which no model is fitted on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_on_documents(documents: DataFrame) -> LanguageModel:
    """A model from the labelled documents outside the held-out fifth."""
    return fit(documents.filter(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(documents, fit_on_documents(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents with text in a language, all columns kept; a null ``lang`` becomes the language found.

    Only a text that is null or has no letter goes; one whose language the model
    does not know stays, as do rows without a doc_id.
    """
    rows = documents.select(F.struct(*documents.columns).alias("document"), "text")
    found = identify(rows, fit_on_documents(documents), id_column="document").filter("lettered")
    lang = F.coalesce("document.lang", F.nullif("lang_pred", F.lit("und")))
    return found.select(*(lang.alias(c) if c == "lang" else F.col("document")[c].alias(c) for c in documents.columns))
