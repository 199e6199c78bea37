"""Phrases whose words belong together, mined from a whole corpus by language.

Every word begins a suffix: itself and up to three words after it in the same
piece of text. A multikey three-way quicksort over pointers to the suffixes
splits them by one word at a time. The size of a partition with equal words is
the count of these words as a phrase; a partition too small to hold a frequent
phrase is abandoned.

Suffixes are dealt to tasks by their leading word. Where that word is very
common, the next word also counts, and so on, so that no phrase fills a task.
Equal suffixes within about a million words travel as one, with their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.saved import saved
from feedloom.llm.words import fold_case, mix, split_words, text_slices

#: Words of the longest phrase.
LONGEST = 4
#: Words that a task gathers before it deals out their suffixes; below 2**21, as three word numbers share 64 bits.
CHUNK_WORDS = 1_000_000
#: Suffixes of a part, about, which one task sorts.
PART_WORDS = 1_500_000
#: Leading words that begin more than this share of all suffixes are split by the word after them. At most 6 / HOT_SHARE are known to each task.
HOT_SHARE = 1 / 10_000

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True

_DEALT = "part long, words binary, suffixes binary, counts binary, leads array<string>"
_FOUND = "words array<long>, lang string, lead string, n long"


class Chunk:
    """The distinct suffixes of some texts, sorted, each with its number of occurrences.

    ``held`` has, for slices of the texts, their bytes, and for each word its first
    and end byte, its number, its piece and the number of its language in
    ``names``. It is emptied on the way, to save memory.
    """

    def __init__(self, held: list[tuple], names: list[str]):
        columns = list(zip(*held, strict=True))
        held.clear()
        sizes, steps = np.cumsum([0, *map(len, columns[0])]), np.cumsum([0, *(p[-1] + 1 for p in columns[4])])
        self.names, self.language = names, np.concatenate(columns.pop())
        piece = np.concatenate([(p + at).astype(np.int32) for p, at in zip(columns.pop(), steps, strict=False)])
        self.words, number = np.unique(np.concatenate(columns.pop()), return_inverse=True)
        self.total, number = len(number), number.astype(np.int32)
        self.seen = np.zeros(len(self.words), np.int32)
        self.seen[number] = np.arange(self.total, dtype=np.int32)
        self.last, self.first = (np.concatenate([(x + at).astype(np.int32) for x, at in zip(columns.pop(), sizes, strict=False)])[self.seen] for _ in range(2))
        self.language_of, self.data = self.language[self.seen], np.concatenate(columns.pop()).tobytes()
        follow = np.zeros((LONGEST, self.total), np.int32)  # numbers of the words from 1; 0 after the end of a piece
        for k in range(min(LONGEST, self.total)):
            follow[k, : self.total - k] = (number[k:] + 1) * (piece[k:] == piece[: self.total - k])
        leading = follow[0].astype(np.int64) << 42 | follow[1].astype(np.int64) << 21 | follow[2]
        order = np.lexsort((follow[3], leading)).astype(np.int32)
        leading, last = leading[order], follow[3][order]
        turns = np.ones(self.total, bool)
        turns[1:] = (leading[1:] != leading[:-1]) | (last[1:] != last[:-1])
        starts = np.flatnonzero(turns)
        self.suffixes, self.counts = follow[:, order[starts]], np.diff(starts, append=self.total)

    def lead(self, word: int) -> str:
        """A word's text, a tab and its language."""
        return f"{self.data[self.first[word] : self.last[word]].decode('utf-8', 'replace')}\t{self.names[self.language_of[word]]}"


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Chunk]:
    """The words of texts in chunks of about ``size``; words of different languages have different numbers."""
    held, total, known = [], 0, {}
    for batch in batches:
        language = np.array([known.setdefault(name, len(known)) for name in batch.column("lang").to_pylist()], np.int32)
        codes = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in known], np.uint64)
        for rows, data, bounds in text_slices(batch, "text"):
            breaks = _BREAKS[data]
            data = np.where(breaks, 32, fold_case(data)).astype(np.uint8)
            words = split_words(data, bounds)
            if not len(words.hash):
                continue
            piece = np.cumsum(breaks)[words.first] + words.row
            held.append((data, words.first, words.last, mix(words.hash + codes[language[rows][words.row]]), piece - piece[0], language[rows][words.row]))
            total += len(words.hash)
            if total >= size:
                yield Chunk(held, list(known))
                total = 0
    if held:
        yield Chunk(held, list(known))


def _extend(prefix: np.ndarray | int, word: np.ndarray) -> np.ndarray:
    """The hash of a prefix with one more word."""
    return mix(np.uint64(prefix) * np.uint64(31) + word + np.uint64(1))


def _survey(size: int, share: float):
    """For mapInArrow: the number of words by language, and the prefixes that begin a large share of a chunk's suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, size):
            found = [(name, None, int(n)) for name, n in zip(chunk.names, np.bincount(chunk.language, minlength=len(chunk.names)), strict=True)]
            turns, prefix = np.zeros(len(chunk.counts), bool), 0
            turns[0] = True
            for column in chunk.suffixes[: LONGEST - 1]:
                turns[1:] |= np.diff(column) != 0
                starts = np.flatnonzero(turns)
                prefix = _extend(prefix, chunk.words[column - 1])
                n = np.add.reduceat(chunk.counts, starts)
                many = np.flatnonzero((n >= share / 2 * chunk.total) & (column[starts] > 0))
                found += [("", int(p), int(c)) for p, c in zip(prefix[starts[many]].astype(np.int64), n[many], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)], ["lang", "prefix", "n"])
            del chunk, prefix, turns, column  # before the next one is built

    return run


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _deal(size: int, parts: int, hot: np.ndarray):
    """For mapInArrow: the suffixes of each chunk, dealt to parts by their leading words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, size):
            route = _extend(0, chunk.words[chunk.suffixes[0] - 1])
            split = np.flatnonzero(_among(route, hot))
            for column in chunk.suffixes[1:]:
                split = split[column[split] > 0]
                route[split] = _extend(route[split], chunk.words[column[split] - 1])
                split = split[_among(route[split], hot)]
            part = (route % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
            rows = []
            for at, to in zip(cuts, cuts[1:], strict=False):
                own = chunk.suffixes[:, order[at:to]]
                known, number = np.unique(np.append(own, 0), return_inverse=True)
                kind = "<u2" if len(known) <= 1 << 16 else "<u4"
                leads = known[np.unique(number[: to - at])]
                rows.append((int(part[order[at]]), chunk.words[known[1:] - 1].tobytes(), number[:-1].astype(kind).tobytes(), chunk.counts[order[at:to]].astype("<u4").tobytes(), [chunk.lead(w - 1) for w in leads]))
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["part", "words", "suffixes", "counts", "leads"])
            del chunk, rows, route, part, order, column, own  # before the next one is built

    return run


def equal_partitions(suffixes: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of pointers to suffixes, all partitions side by side.

    ``suffixes[k]`` has the word at depth ``k`` of each suffix, 0 after its end;
    ``counts`` says how often each occurs. Returns, for each phrase that occurs
    ``least`` times or more, a suffix that begins with it, its length and count.
    """
    pointers, sizes, depths = np.arange(len(counts)), np.array([len(counts)]), np.zeros(1, np.int64)
    found = [(np.zeros(0, np.int64),) * 3]
    while len(pointers):
        segment = np.repeat(np.arange(len(sizes)), sizes)
        keys = suffixes[depths[segment], pointers]
        if not keys.all():  # ended suffixes go
            alive = np.flatnonzero(keys)
            pointers, segment, keys = pointers[alive], segment[alive], keys[alive]
            kept, segment = np.unique(segment, return_inverse=True)
            depths, sizes = depths[kept], np.bincount(segment, minlength=len(kept))
            if not len(pointers):
                break
        starts = np.cumsum(sizes) - sizes
        pivots = keys[starts + sizes // 2][segment]
        side = (keys >= pivots).astype(np.int8) + (keys > pivots)
        sizes3 = np.bincount(segment * 3 + side, minlength=3 * len(sizes))
        places = np.cumsum(sizes3) - sizes3
        moved = np.empty_like(pointers)
        for k in range(3):  # less, equal, greater
            at, own = np.flatnonzero(side == k), sizes3[k::3]
            moved[np.arange(len(at)) + np.repeat(places[k::3] - (np.cumsum(own) - own), own)] = pointers[at]
        full = np.flatnonzero(sizes3)
        totals = np.add.reduceat(counts[moved], places[full])
        equal, depth = full % 3 == 1, depths[full // 3]
        frequent = totals >= least
        at = equal & frequent
        found.append((moved[places[full[at]]], depth[at] + 1, totals[at]))
        depth = depth + equal
        going = frequent & (depth < len(suffixes))
        pointers = moved[np.repeat(going, sizes3[full])]
        sizes, depths = sizes3[full[going]], depth[going]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _count(least: int, hot: np.ndarray):
    """For applyInArrow: the frequent phrases of a part, and its share of the phrases that are split over parts."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        dictionaries = [np.frombuffer(r["words"], np.uint64) for r in rows]
        words, number = np.unique(np.concatenate(dictionaries), return_inverse=True)
        leads, suffixes, at = np.full(len(words) + 1, None, object), [], 0
        for row, own in zip(rows, dictionaries, strict=True):
            numbers = np.append(0, number[at : at + len(own)] + 1).astype(np.int32)
            at += len(own)
            local = np.frombuffer(row["suffixes"], "<u2" if len(own) < 1 << 16 else "<u4").reshape(LONGEST, -1)
            leads[numbers[np.unique(local[0])]] = row["leads"]
            suffixes.append(numbers[local])
        suffixes, counts = np.concatenate(suffixes, axis=1), np.concatenate([np.frombuffer(r["counts"], "<u4") for r in rows]).astype(np.int64)
        del rows, dictionaries, number
        pointer, length, n = equal_partitions(suffixes, counts, least)

        padded, prefix, partial = np.append(np.uint64(0), words), np.uint64(0), []
        of_found = np.zeros(len(pointer), np.uint64)
        for k in range(LONGEST - 1 if len(hot) else 0):
            prefix = _extend(prefix, padded[suffixes[k]])
            of_found = np.where(length > k, _extend(of_found, padded[suffixes[k, pointer]]), of_found)
            at = np.flatnonzero(_among(prefix, hot) & (suffixes[k] > 0))
            _, first, inverse = np.unique(prefix[at], return_index=True, return_inverse=True)
            partial.append((at[first], np.full(len(first), k + 1), np.bincount(inverse, counts[at], len(first)).astype(np.int64)))
        whole = ~(_among(of_found, hot) & (length < LONGEST))
        pointer, length, n = (np.concatenate(x) for x in zip((pointer[whole], length[whole], n[whole]), *partial, strict=True))

        ends = np.append(0, np.cumsum(length))
        inside = np.arange(ends[-1]) - np.repeat(ends[:-1], length)
        phrases = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(padded[suffixes[inside, np.repeat(pointer, length)]].view(np.int64)))
        lead = [text.split("\t", 1) for text in leads[suffixes[0, pointer]]]
        return pa.table({"words": phrases, "lang": pa.array([x[1] for x in lead], pa.string()), "lead": pa.array([x[0] for x in lead], pa.string()), "n": pa.array(n)})

    return run


def phrase_counts(documents: DataFrame, *, least: int = 30, chunk_words: int = CHUNK_WORDS, part_words: int = PART_WORDS, hot_share: float = HOT_SHARE) -> tuple[DataFrame, DataFrame]:
    """Count all phrases of up to four words in ``documents`` (``text``, ``lang``).

    Returns two tables: the phrases that occur ``least`` times or more, as
    ``words`` (an array of 64-bit word hashes), ``lang``, ``lead`` (the text of the
    first word) and ``n``; and the number of words by ``lang``, as ``n``.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text IS NOT NULL")
    survey = texts.mapInArrow(_survey(chunk_words, hot_share), "lang string, prefix long, n long").groupBy("lang", "prefix").agg(F.sum("n").alias("n"))
    survey = saved(survey, "leading-words")
    totals = survey.filter("prefix IS NULL").select("lang", "n")
    total = totals.agg(F.sum("n")).first()[0] or 0
    many = max(hot_share / 2 * total, part_words / 16)
    hot = np.sort(np.array([r["prefix"] for r in survey.filter(F.col("prefix").isNotNull() & (F.col("n") >= many)).collect()], np.int64).view(np.uint64))
    dealt = texts.mapInArrow(_deal(chunk_words, -(-total // part_words) or 1, hot), _DEALT)
    found = dealt.groupBy("part").applyInArrow(_count(least, hot), _FOUND)
    counts = found.groupBy("words").agg(F.min("lang").alias("lang"), F.min("lead").alias("lead"), F.sum("n").alias("n"))
    return saved(counts.filter(F.col("n") >= least), "phrase-counts"), totals


def collocations(documents: DataFrame, *, least: int = 30, top: int = 2000, covered_percent: int = 80, **sizes: float) -> DataFrame:
    """The ``top`` phrases of two to four words in each language, by how much their parts keep together.

    A to Z are lower-cased. Texts are split into pieces at ``. , ; : ! ?`` and line
    ends, and pieces into words at spaces and tabs; phrases lie within a piece.
    Everything is counted by ``lang``, where null counts as ``und``; null texts are
    passed over. A phrase that occurs ``a`` times, at least ``least``, is cut in two.
    With ``l`` and ``r`` occurrences of the parts, a cut scores
    ``floor(2000000 * a / (l + r))``; the cut that scores least counts, ties to the
    shortest first part. A phrase goes if a longer one that contains it has at
    least ``covered_percent`` in a hundred of its occurrences.

    Returns ``lang``, ``rank`` from 1 (by score, then ``a``, both descending, then
    phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``. Repeated rows count as often as they occur; other columns are
    ignored. ``sizes`` goes to ``phrase_counts``.
    """
    counts, totals = phrase_counts(documents, least=least, **sizes)
    known = counts.select("words", "n")
    phrases = counts.filter(F.size("words") > 1).select("words", "lang", F.col("n").alias("a"))
    cuts = phrases.select("words", "lang", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("words", 1, F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
    cuts = cuts.join(known.toDF("left", "l"), "left").join(known.toDF("right", "r"), "right")
    score = F.expr("CAST(2000000 AS DECIMAL(38,0)) * a DIV (CAST(l AS DECIMAL(20,0)) + r)").cast("long")
    scored = cuts.groupBy("words", "lang", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("words", "lang", "a", "cut.score", "cut.l", "cut.r")

    spans = F.array(*(F.struct(F.lit(at).alias("at"), F.lit(size).alias("size")) for size in range(2, LONGEST) for at in range(1, LONGEST - size + 2)))
    inside = phrases.filter(F.size("words") > 2).select("words", "a", F.explode(spans).alias("span")).filter("span.size < size(words) AND span.at + span.size - 1 <= size(words)")
    longer = inside.groupBy(F.slice("words", F.col("span.at"), F.col("span.size")).alias("words")).agg(F.max("a").alias("longer"))
    covered = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered_percent
    kept = scored.join(longer, "words", "left").filter(~F.coalesce(covered, F.lit(False)))

    # Texts are looked up only for phrases that may be among the first, ties included.
    order = [F.desc("score"), F.desc("a")]
    first = kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= top)
    first = saved(first.select("words", "lang", "a", "l", "r", "score"), "first-phrases")
    leads = counts.filter(F.size("words") == 1).select(F.col("words")[0].alias("word"), "lead")
    spelled = first.select("words", F.posexplode("words").alias("at", "word")).join(leads, "word").groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "lead"))).alias("leads"))
    named = first.join(spelled.select("words", F.array_join("leads.lead", " ").alias("phrase")), "words").join(totals, "lang")
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 collocations of each language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
