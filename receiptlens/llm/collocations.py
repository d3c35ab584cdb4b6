"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Phrases are counted in a trie over word ids with hash tables below. A table starts with
whole phrases and, when it grows too large, bursts into a subtree for each
first word. When a task holds too many phrases, its largest subtrees leave as sorted
runs, and Spark merges the runs of all tasks by the phrases' first word. A run is one row, so it takes
little space on its way. Runs of very frequent first words are split by the second.

Most phrases are rare, and no frequent one holds a rare word or a rare
pair. So words are counted first, then pairs of frequent words, then longer phrases
of frequent pairs. Which are frequent is told by a table with one bit for each of
``CELLS`` hash values. Its size is fixed; it may let rare phrases pass, which are then counted and
left out, but it never stops a frequent one.

A null text is empty, and a null language counts as ``und``. Repeated rows count each time.
"""

from __future__ import annotations

import gc
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType

from receiptlens.llm.text import raw_texts, read_table, rolling_hashes, stored

AT_LEAST, BEST = 30, 2_000
#: A phrase is absorbed by a longer one that has this share of its occurrences, in percent.
ABSORBED = 80
#: Size of the table of frequent phrases in bits (16 MB), sent in rows of ``ROW`` bits.
CELLS, ROW = 2**27, 2**15
#: Runs of a first word that makes up more than one in ``HOT`` words are split into ``SPLITS``.
HOT, SPLITS = 1_000, 256
#: Phrases at which a hash table bursts, and at which a task sends away subtrees.
BURST, HELD = 20_000, 1_000_000
#: Single words from which sorting them first is faster than counting them one by one.
MANY = 5_000
#: Different words that a task remembers before it starts anew.
KNOWN = 1_500_000
#: Bytes of text that are split into words at once.
TOGETHER = 8_000_000

#: A-Z become lower case, and every mark that ends a piece becomes a full stop.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")


class PhraseTrie:
    """Counts of phrases, which are tuples of word ids and longer than ``levels``."""

    __slots__ = ("levels", "table", "subtrees")

    def __init__(self, levels: int) -> None:
        self.levels = levels
        self.table: Counter[tuple[int, ...]] | None = Counter()
        self.subtrees: dict[int, PhraseTrie] = {}

    def __len__(self) -> int:
        return len(self.table) if self.table is not None else sum(map(len, self.subtrees.values()))

    def add(self, phrases: np.ndarray) -> None:
        """Count phrases given as columns: the first row holds their first words, and so on."""
        if self.table is not None:
            if len(phrases) == 1 and phrases.size > MANY:
                words, counts = np.unique(phrases[0], return_counts=True)
                for word, count in zip(words.tolist(), counts.tolist()):
                    self.table[word,] += count
            else:
                self.table.update(zip(*phrases.tolist()))
            if len(self.table) > BURST and self.levels:
                self.burst()
        elif phrases.size:
            phrases = phrases[:, np.argsort(phrases[0], kind="stable")]
            starts = np.flatnonzero(np.diff(phrases[0], prepend=-1))
            ends = np.append(starts[1:], phrases.shape[1]).tolist()
            for first, start, end in zip(phrases[0, starts].tolist(), starts.tolist(), ends):
                self.subtree(first).add(phrases[1:, start:end])

    def burst(self) -> None:
        table, self.table = self.table, None
        for phrase, count in table.items():
            self.subtree(phrase[0]).table[phrase[1:]] = count

    def subtree(self, first: int) -> PhraseTrie:
        if first not in self.subtrees:
            self.subtrees[first] = PhraseTrie(self.levels - 1)
        return self.subtrees[first]

    def items(self) -> Iterator[tuple[tuple[int, ...], int]]:
        if self.table is not None:
            yield from self.table.items()
        for first, subtree in self.subtrees.items():
            for rest, count in subtree.items():
                yield (first, *rest), count

    def shed(self, keep: int = 0) -> Iterator[tuple[int, list[tuple[tuple[int, ...], int]]]]:
        """Remove the largest subtrees until at most ``keep`` phrases are left; returns first words and what follows."""
        if self.table is not None:
            self.burst()
        left = len(self)
        for first in sorted(self.subtrees, key=lambda first: len(self.subtrees[first]), reverse=True):
            if left <= keep:
                break
            rests = list(self.subtrees.pop(first).items())
            left -= len(rests)
            yield first, rests


class WordIds(dict):
    """Ids of words by order of appearance, with names and hashes. Id 0 is the full stop between pieces."""

    def __init__(self) -> None:
        self.names: list[bytes] = []
        self.hashes = np.zeros(1024, np.uint64)
        self[b"."]

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self.names)
        self.names.append(word)
        if place == len(self.hashes):
            self.hashes = np.concatenate([self.hashes, np.zeros(place, np.uint64)])
        self.hashes[place] = xxhash.xxh3_64_intdigest(word)
        return place


def cells(hashes: np.ndarray, size: int, lang: str) -> np.ndarray:
    """Place in the table of frequent phrases for every phrase of ``size`` words in a row of word hashes."""
    return rolling_hashes(hashes, size, seed=xxhash.xxh3_64_intdigest(lang)) % np.uint64(CELLS)


def joined_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, texts joined by full stops), so that short texts are handled together."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, raw in zip(batch["lang"].to_pylist(), raw_texts(batch["text"])):
            waiting[lang].append(raw)
            size += len(raw)
            if size > TOGETHER:
                yield from ((name, b".".join(texts)) for name, texts in waiting.items())
                waiting, size = defaultdict(list), 0
    yield from ((name, b".".join(texts)) for name, texts in waiting.items())


def phrases_in(ids: np.ndarray, allowed: np.ndarray, part: int, size: int) -> np.ndarray:
    """Phrases of ``size`` words, one a column, of which every run of ``part`` words is allowed."""
    count = len(ids) - size + 1
    if count <= 0:
        return np.empty((size, 0), np.int64)
    valid = allowed[:count].copy()
    for later in range(1, size - part + 1):
        valid &= allowed[later : later + count]
    starts = np.flatnonzero(valid)
    return np.stack([ids[starts + place] for place in range(size)])


def sorted_runs(
    lang: str, subtrees: Iterable[tuple[int, list[tuple[tuple[int, ...], int]]]], words: WordIds, hot: set[bytes], single: bool
) -> Iterator[tuple[str, bytes, int, bytes, str]]:
    """(language, first word, split, what follows it line by line, counts) of every subtree.

    ``single`` tells that exactly one word follows the first in all of them.
    """
    names, hashes = words.names, words.hashes
    for first, rests in subtrees:
        runs = {0: rests}
        if names[first] in hot:
            runs = defaultdict(list)
            for rest, count in rests:
                runs[int(hashes[rest[0]]) % SPLITS].append((rest, count))
        for split, run in runs.items():
            if single:
                counts = {names[word]: count for (word,), count in run}
            else:
                counts = {b" ".join(map(names.__getitem__, rest)): count for rest, count in run}
            texts = sorted(counts)
            yield lang, names[first], split, b"\n".join(texts), " ".join(map(str, map(counts.__getitem__, texts)))


def run_batches(runs: Iterator[tuple[str, bytes, int, bytes, str]]) -> Iterator[pa.RecordBatch]:
    while rows := list(itertools.islice(runs, 10_000)):
        langs, firsts, splits, rests, counts = zip(*rows)
        texts = [pa.array(column, pa.binary()).cast(pa.string()) for column in (firsts, rests)]
        columns = [pa.array(langs, pa.string()), texts[0], pa.array(splits, pa.int32()), texts[1], pa.array(counts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "first", "split", "rests", "counts"])


def frequent_phrases(
    docs: DataFrame, sizes: tuple[int, ...], part: int, table: np.ndarray | None, hot: dict[str, set[bytes]], least: int
) -> DataFrame:
    """(lang, phrase, count) of all phrases of these sizes that occur ``least`` times or more.

    Only phrases are counted whose runs of ``part`` words are in the table, if there is one.
    Without a table, an empty phrase tells the number of words. ``hot`` holds each language's most frequent words.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, int, bytes, str]]:
        # Single words are kept below a full stop, as if they followed one, and split like those after a frequent word.
        words, tries = WordIds(), defaultdict(lambda: PhraseTrie(max(1, min(sizes) - 1)))
        totals, most = Counter(), 0
        for lang, raw in joined_texts(batches):
            found = raw.translate(LETTERS).replace(b".", b" . ").split()
            ids = np.fromiter(map(words.__getitem__, found), np.int64, len(found))
            del found
            inside = ids > 0
            if table is None:
                totals[lang] += int(inside.sum())
                counted = [np.stack([np.zeros(int(inside.sum()), np.int64), ids[inside]])]
            else:
                places = cells(words.hashes[ids], part, lang)
                allowed = (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                for later in range(part):
                    allowed &= inside[later : later + len(allowed)]
                counted = [phrases_in(ids, allowed, part, size) for size in sizes]
            for phrases in counted:
                tries[lang].add(phrases)
                most += phrases.shape[1]
            full = len(words) > KNOWN
            if most > HELD:
                most = sum(map(len, tries.values()))
            if full or most > HELD:
                for name, trie in tries.items():
                    yield from sorted_runs(name, trie.shed(0 if full else len(trie) // 2), words, hot.get(name, {b"."}), max(sizes) < 3)
            if full:
                words = WordIds()
        for name, trie in tries.items():
            yield from sorted_runs(name, trie.shed(), words, hot.get(name, {b"."}), max(sizes) < 3)
        for name, total in totals.items():
            yield name, b".", 0, b"", str(total)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Millions of small tuples without cycles: looking for cycles among them takes a quarter of the time.
        gc.disable()
        try:
            yield from run_batches(runs(batches))
        finally:
            gc.enable()

    found = docs.mapInArrow(find, "lang string, first string, split int, rests string, counts string")
    # The number is given since a run takes far more room once unpacked than Spark sees.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["lang", "first", "split"]
    merged = found.repartition(partitions, *keys)
    pairs = F.arrays_zip(F.split("rests", "\n").alias("rest"), F.split("counts", " ").alias("count"))
    merged = merged.select(*keys, F.explode(pairs).alias("pair")).select(*keys, "pair.rest", F.col("pair.count").cast("long").alias("count"))
    counts = merged.groupBy(*keys, "rest").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    phrase = F.when(F.col("first") == ".", F.col("rest")).otherwise(F.concat_ws(" ", "first", "rest"))
    return stored(counts.select("lang", phrase.alias("phrase"), "count"))


def most_frequent(words: DataFrame) -> dict[str, set[bytes]]:
    """Words that make up more than one in ``HOT`` of their language's, so fewer than ``HOT`` each."""
    totals = words.where("phrase = ''").select("lang", F.col("count").alias("total"))
    found: dict[str, set[bytes]] = defaultdict(set)
    for lang, phrase in words.join(totals, "lang").where(F.col("count") > F.col("total") / HOT).select("lang", "phrase").collect():
        found[lang].add(phrase.encode())
    return dict(found)


def table_of(phrases: DataFrame, size: int) -> np.ndarray:
    """The bits that are set for these phrases, eight to a byte."""

    @arrow_udf(LongType())
    def cell(langs: pa.Array, texts: pa.Array) -> pa.Array:
        words = [[xxhash.xxh3_64_intdigest(word) for word in text.split(b" ")] for text in raw_texts(texts)]
        hashes = np.array(words, np.uint64).reshape(-1, size)
        found = [cells(row, size, lang)[0] for row, lang in zip(hashes, langs.to_pylist())]
        return pa.array(np.array(found, np.int64))

    @arrow_udf(BinaryType())
    def packed(places: pa.Array) -> pa.Array:
        rows = []
        for row in places:
            bits = np.zeros(ROW, bool)
            bits[row.values.to_numpy()] = True
            rows.append(np.packbits(bits, bitorder="little").tobytes())
        return pa.array(rows, pa.binary())

    places = phrases.select(cell("lang", "phrase").alias("cell")).distinct()
    rows = places.groupBy(F.floor(F.col("cell") / ROW).alias("row")).agg(F.collect_list(F.col("cell") % ROW).alias("places"))
    table = np.zeros((CELLS // ROW, ROW // 8), np.uint8)
    for row, bits in rows.select("row", packed("places")).toLocalIterator():
        table[row] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def cut_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates with the counts of both parts (l, r) and the score of their weakest cut."""
    size = F.size(F.split("phrase", " "))
    cuts = candidates.select("*", size.alias("size"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns(
        {"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")}
    )
    left, right = counts.toDF("lang", "left", "l"), counts.toDF("lang", "right", "r")
    score = F.expr("cast(2000000 as decimal(8,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    return weakest.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def not_absorbed(candidates: DataFrame, absorbed: int = ABSORBED) -> DataFrame:
    """Candidates without those that mostly occur as part of a longer one."""
    words = F.split("phrase", " ")
    longer = candidates.select("lang", "a", words.alias("words"), F.size(words).alias("size")).where("size > 2")
    longer = longer.select("*", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    longer = longer.select("*", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"))
    inner = longer.select("lang", F.expr("array_join(slice(words, start, length), ' ')").alias("phrase"), F.col("a").alias("longer"))
    most = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    share = F.lit(100).cast("decimal(3,0)") * F.col("longer") >= F.lit(absorbed).cast("decimal(3,0)") * F.col("a")
    return candidates.join(most, ["lang", "phrase"], "left").where(~F.coalesce(share, F.lit(False))).drop("longer")


def collocations(docs: DataFrame, least: int = AT_LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, and ``n`` all words of the language.
    The score is two million times a, divided by l + r.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = frequent_phrases(texts, (1,), 1, None, {}, least)
    hot = most_frequent(words)
    pairs = frequent_phrases(texts, (2,), 1, table_of(words.where("phrase <> ''"), 1), hot, least)
    longer = frequent_phrases(texts, (3, 4), 2, table_of(pairs, 2), hot, least)
    candidates = pairs.unionByName(longer).withColumnRenamed("count", "a")
    kept = cut_scores(not_absorbed(candidates), words.unionByName(pairs).unionByName(longer))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = words.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(read_table(spark, data_dir, "documents"))
