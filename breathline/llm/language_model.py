"""Hierarchical Pitman-Yor language model over the words of a corpus.

Each word is a context with a restaurant for the words that follow it. Their tables
are the customers of a parent they share; its new tables order their word from a
spelling model, in which each context of up to three letters is a restaurant that
shares its parent, the context without its first letter, with others. Seating is
sampled by Gibbs sweeps: given the rest, each pair's, word's and letter's number of
tables is drawn anew. A word's probability is the mean over the kept sweeps.

Counts of words and pairs grow with the corpus and never leave Spark. Documents are
coded once in parts of bounded size with a vocabulary of their own, and it is these
vocabularies, not the tokens, that are joined with the counts. Of the pairs, sorted
and packed hashes travel, and their counts come back in the same order. A pair that
occurs once always has one table, so only the others are rows that are seated anew.
Contexts differ in how predictable they are: each has a discount of its own, from how
many of its words it has seen again.
Draws depend on the pair and the sweep alone, so a part repeats them to score its
texts. The letter counts are small and bounded: contexts are made of 64 kinds of
letters.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.llm.arrow_text import BASE, mix, slices, words_of
from breathline.llm.packed_text import packed_numbers, unpacked_numbers
from breathline.session import fresh_dir

PART_TOKENS = 4_000_000
BUCKET_DOCUMENTS = 8_000  # word pairs of about so many documents are counted together
SWEEPS = 4
KEPT_SWEEPS = 2
USED = range(SWEEPS - KEPT_SWEEPS - 1, SWEEPS)  # a kept sweep's pairs were seated by the state before it
STRENGTH = 1.0  # concentration of every restaurant
ORDER = 3       # letters of context
END = 256       # the letter after a word's last one
LETTERS = 257
TEXT_END = b"\n"    # the token after a text's last word; no word can be this

END_KEY = mix(np.array([10], dtype=np.uint64))[0]

_KIND = np.empty(LETTERS, dtype=np.int64)  # of a letter in a context; 0 stands before a word
_KIND[:256] = np.arange(256) % 32 + 32
_KIND[:128] = 28
_KIND[48:58] = 27
_KIND[97:123] = np.arange(1, 27)
_KIND[END] = 0

TEXT, WORD, PAIRS, LINKS = range(4)
CODED = ("kind int, part long, doc_id long, held_out boolean, ids binary, key long, local int, n long, "
         "word binary")


def pair_keys(before: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """48-bit key of each word with the one before it."""
    return mix(before * np.uint64(BASE) + keys) >> np.uint64(16)


def linked(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Two places in a vocabulary as one number."""
    return before.astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64)


def unlinked(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked()."""
    return (links >> np.uint64(32)).astype(np.int64), (links & np.uint64(0xFFFFFFFF)).astype(np.int64)


def coded_parts(docs: DataFrame, bucket_bits: int) -> DataFrame:
    """Rows of texts, vocabularies and word pairs.

    A text has ids (places in its part's vocabulary) and n tokens; a word has its
    key, its place and its count n in training texts; n pairs whose keys start with
    the same bits have their sorted keys and, in place of a word, their counts in
    training texts. A part's links are all its n pairs as places in its vocabulary,
    in order, with the keys of its words. A text's first word follows a text end.
    docs: doc_id, held_out, text.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        held: list[tuple] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            part = uuid.uuid4().int >> 65
            keys, place, inverse, count = np.unique(
                np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True,
                return_counts=True)
            trained = np.bincount(inverse, np.repeat(
                np.concatenate([~h[3] for h in held]), np.concatenate([h[2] for h in held])))
            order = np.argsort(-count, kind="stable")  # frequent words get small, compressible ids
            local = np.empty(len(keys), dtype=np.uint32)
            local[order] = np.arange(len(keys), dtype=np.uint32)
            ids = local[inverse]
            tokens = np.concatenate([h[2] for h in held])
            ends = np.cumsum(tokens)
            n = len(tokens)
            none = lambda kind, rows: pa.nulls(rows, kind)
            schema = dict(kind=pa.int32(), part=pa.int64(), doc_id=pa.int64(), held_out=pa.bool_(), ids=pa.binary(),
                          key=pa.int64(), local=pa.int32(), n=pa.int64(), word=pa.binary())
            kind = lambda value, rows: pa.array(np.full(rows, value, dtype=np.int32))
            texts = [codec.compress(ids[a:b].tobytes(), asbytes=True) for a, b in zip(ends - tokens, ends)]
            yield pa.RecordBatch.from_arrays([
                kind(TEXT, n), pa.array(np.full(n, part)), pa.concat_arrays([h[4] for h in held]),
                pa.array(np.concatenate([h[3] for h in held])), pa.array(texts, pa.binary()),
                none(pa.int64(), n), none(pa.int32(), n), pa.array(tokens), none(pa.binary(), n),
            ], names=list(schema))
            first = np.cumsum([0, *(len(h[0]) for h in held)])
            source = np.searchsorted(first, place, side="right") - 1
            words = []
            for h, at in zip(source.tolist(), (place - first[source]).tolist()):
                data, start, end = held[h][1]
                words.append(data[start[at]:end[at]] if end[at] > start[at] else TEXT_END)
            n = len(keys)
            yield pa.RecordBatch.from_arrays([
                kind(WORD, n), pa.array(np.full(n, part)), none(pa.int64(), n), none(pa.bool_(), n),
                none(pa.binary(), n), pa.array(keys.view(np.int64)), pa.array(local.astype(np.int32)),
                pa.array(trained.astype(np.int64)), pa.array(words, pa.binary()),
            ], names=list(schema))
            before = np.empty_like(ids)
            before[1:] = ids[:-1]
            before[ends - tokens] = local[np.searchsorted(keys, END_KEY)]
            links, inverse = np.unique(linked(before, ids), return_inverse=True)
            count = np.bincount(inverse, np.repeat(
                np.concatenate([~h[3] for h in held]), tokens), minlength=len(links)).astype(np.uint32)
            by_place = keys[order]
            yield pa.RecordBatch.from_arrays([
                kind(LINKS, 1), pa.array([part]), none(pa.int64(), 1), none(pa.bool_(), 1),
                pa.array([packed_numbers(np.diff(links, prepend=np.uint64(0)))], pa.binary()), none(pa.int64(), 1),
                pa.array([len(by_place)], pa.int32()), pa.array([len(links)]),
                pa.array([packed_numbers(by_place)], pa.binary()),
            ], names=list(schema))
            pairs = pair_keys(*(by_place[at] for at in unlinked(links)))
            sort = np.argsort(pairs, kind="stable")
            pairs, count = pairs[sort], count[sort]
            cuts = np.searchsorted(pairs, np.arange((1 << bucket_bits) + 1, dtype=np.uint64)
                                   << np.uint64(48 - bucket_bits))
            n = len(cuts) - 1
            yield pa.RecordBatch.from_arrays([
                kind(PAIRS, n), pa.array(np.full(n, part)), none(pa.int64(), n), none(pa.bool_(), n),
                pa.array([packed_numbers(np.diff(pairs[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])],
                         pa.binary()), none(pa.int64(), n), pa.array(np.arange(n, dtype=np.int32)),
                pa.array(np.diff(cuts)),
                pa.array([packed_numbers(count[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
            ], names=list(schema))

        for piece in slices(batches):
            words = words_of(piece.column("text"), lower=True)
            stops = words.first[1:]  # a text end follows each text's words
            hashes = np.insert(words.hash, stops, END_KEY)
            place = words.data.tobytes(), np.insert(words.start, stops, 0), np.insert(words.end, stops, 0)
            held.append((hashes, place, np.diff(words.first) + 1,
                         piece.column("held_out").to_numpy(zero_copy_only=False).astype(bool),
                         piece.column("doc_id")))
            size += len(hashes)
            if size >= PART_TOKENS:
                yield from flush()
                held, size = [], 0
        if held:
            yield from flush()

    return docs.select("doc_id", "held_out", "text").mapInArrow(code, CODED)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """Counts over all parts, in the order of each row's pairs: part, local, n and word.

    A count is doubled, plus one in the one part that is to seat the pair.
    """

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpacked_numbers(k, n, np.uint64), dtype=np.uint64)
                for k, n in zip(rows["ids"], rows["n"])]
        counts = [unpacked_numbers(c, n, np.uint32) for c, n in zip(rows["word"], rows["n"])]
        _, first, inverse = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = 2 * np.bincount(inverse, np.concatenate(counts))[inverse].astype(np.uint32)
        total[first] += 1
        ends = np.cumsum(rows["n"].to_numpy())
        return rows[["part", "local", "n"]].assign(
            word=[packed_numbers(total[b - n:b]) for b, n in zip(ends, rows["n"])])

    return (pairs.where("n > 0").select("part", "local", "n", "ids", "word").groupBy("local")
            .applyInPandas(add, "part long, local int, n long, word binary"))


SEATED = "part long, ids binary, word binary, before long, key long, n long, once_leaders long, once_followers long, " \
         "leaders long, followers long"


def seat_pairs(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows of parts, of pairs that occur again, and of words.

    A part has its n links (ids) and their counts (word); a pair its words' keys and
    its count n. A word has the numbers of different words that it comes after and
    before, and of those among them that it does so once; each pair counts in one part.
    """

    def seat(rows: pa.Table) -> pa.Table:
        rows = sorted(rows.to_pylist(), key=lambda r: (r["ids"] is None, r["local"]))
        own, told = rows[0], rows[1:]
        keys = unpacked_numbers(own["word"], own["local"], np.uint64)
        before, after = unlinked(np.cumsum(unpacked_numbers(own["ids"], own["n"], np.uint64), dtype=np.uint64))
        count = np.empty(own["n"], dtype=np.uint32)
        count[np.argsort(pair_keys(keys[before], keys[after]), kind="stable")] = np.concatenate(
            [unpacked_numbers(r["word"], r["n"], np.uint32) for r in told])
        mine = (count & 1 == 1) & (count > 1)
        count >>= 1
        once, again = mine & (count == 1), np.flatnonzero(mine & (count > 1))
        sums = [np.bincount(x, minlength=len(keys)) for x in (after[once], before[once], after[mine], before[mine])]
        used = np.flatnonzero(sums[2] + sums[3])
        signed = keys.view(np.int64)
        schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64())
                            for c in SEATED.split(", ")])
        table = lambda **columns: pa.table(
            [pa.array(columns[f.name], f.type) if f.name in columns
             else pa.nulls(len(next(iter(columns.values()))), f.type) for f in schema], schema=schema)
        return pa.concat_tables([
            table(part=[own["part"]], ids=[own["ids"]], word=[packed_numbers(count)], n=[own["n"]]),
            table(before=signed[before[again]], key=signed[after[again]], n=count[again].astype(np.int64)),
            table(key=signed[used], **dict(zip(schema.names[-4:], (x[used] for x in sums)))),
        ])

    rows = links.select("part", "local", "n", "ids", "word").union(
        counts.select("part", "local", "n", F.lit(None).cast("binary"), "word"))
    return rows.groupBy("part").applyInArrow(seat, SEATED)


def sample_tables(customers: np.ndarray, new: np.ndarray, discount: np.ndarray | float,
                  chance: np.ndarray) -> np.ndarray:
    """Number of tables that so many customers of one dish take.

    A customer opens a table with weight `new`, or joins one with weight
    (seated - discount * tables). The first 16 are seated one by one; the tables
    opened by the rest are a Poisson number. chance: random 64-bit numbers.
    """
    customers = customers.astype(np.float64)
    tables = np.minimum(customers, 1.0)
    discount = np.broadcast_to(discount, customers.shape)
    uniform = lambda step: (mix(chance + np.uint64(step)) >> np.uint64(11)) / float(1 << 53)
    for seated in range(1, 16):
        going = customers > seated
        if not going.any():
            return tables
        opens = uniform(seated) * (new + seated - discount * tables) < new
        tables += going & opens
    rest = np.flatnonzero(customers > 16)
    low = 16 - discount[rest] * tables[rest] + new[rest]
    rate = new[rest] * np.log((low + customers[rest] - 16) / low)
    u, term = uniform(16)[rest], np.exp(-np.minimum(rate, 700))
    reached, more = term.copy(), np.zeros(len(rest))
    for k in range(1, 40):
        above = u > reached
        if not above.any():
            break
        more += above
        term *= rate / k
        reached += term
    tables[rest] += np.where(rate > 20, np.round(rate), more)
    return np.minimum(tables, customers)


def discount_of(counts: np.ndarray) -> float:
    """Discount from how many dishes were ordered once and twice."""
    return discount_from(float((counts == 1).sum()), float((counts == 2).sum()))


def discount_from(once: float, twice: float) -> float:
    """Discount from the numbers of dishes ordered once and twice."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def context_discount(followers: Column, again: Column) -> Column:
    """Discount of a context from its different followers and those among them seen again.

    The mean of its Beta distribution given the seating, before which all discounts are
    equally likely. Each table but the first was opened by discount or by strength.
    """
    rough = followers / (followers + again + 1)
    by_strength = F.log((STRENGTH + (followers - 0.5) * rough) / (STRENGTH + 0.5 * rough)) / rough
    by_discount = followers - STRENGTH * by_strength
    return F.when(followers > 0, by_discount / (by_discount + again + 1)).otherwise(0.5)


@dataclass
class Spelling:
    """Letter restaurants of each context length: sorted cells with their own weights."""

    cells: list[np.ndarray]     # context * LETTERS + letter
    own: list[np.ndarray]       # (customers - discount * tables) / total, per cell
    contexts: list[np.ndarray]
    passed: list[np.ndarray]    # share that a context passes on to its parent

    def letters(self, context: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Probability of each letter after its context."""
        p = np.full(len(letter), 1 / LETTERS)
        for order in range(len(self.cells)):
            at = context % (64 ** order)
            p = _look_up(self.contexts[order], self.passed[order], at, 1.0) * p
            p += _look_up(self.cells[order], self.own[order], at * LETTERS + letter, 0.0)
        return p


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts and letters of all words with their ends, and each word's first place."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.int64)
    ends = offsets[1:] - offsets[0]
    letter = np.insert(data, ends, END)
    first = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
    kind, context = _KIND[letter], np.zeros(len(letter), dtype=np.int64)
    place = np.arange(len(letter)) - np.repeat(first[:-1], np.diff(first))
    for back in range(1, ORDER + 1):
        before = np.zeros_like(kind)
        before[back:] = kind[:-back]
        context += np.where(place >= back, before, 0) * 64 ** (back - 1)
    return context, letter, first


def seat_letters(cells: np.ndarray, customers: np.ndarray, before: Spelling | None,
                 sweep: int) -> Spelling:
    """Sample the letter restaurants, longest contexts first: their tables are the parents' customers."""
    levels = []
    for order in range(ORDER, -1, -1):
        context, letter = cells // LETTERS, cells % LETTERS
        names, inverse = np.unique(context, return_inverse=True)
        discount = discount_of(customers)
        total = np.bincount(inverse, customers, minlength=len(names))
        kinds = np.bincount(inverse, minlength=len(names))
        if before is None or not order:
            parent = np.full(len(cells), 1 / LETTERS)
        else:
            parent = Spelling(before.cells[:order], before.own[:order], before.contexts[:order],
                              before.passed[:order]).letters(context, letter)
        chance = mix(cells.astype(np.uint64) * np.uint64(8) + np.uint64(order)) + np.uint64(sweep << 32)
        tables = sample_tables(customers, (STRENGTH + discount * kinds[inverse]) * parent, discount, chance)
        opened = np.bincount(inverse, tables, minlength=len(names))
        levels.append((cells, (customers - discount * tables) / (total[inverse] + STRENGTH),
                       names, (STRENGTH + discount * opened) / (total + STRENGTH)))
        if order:
            up, at = np.unique(context % 64 ** (order - 1) * LETTERS + letter, return_inverse=True)
            cells, customers = up, np.bincount(at, tables)
    return Spelling(*map(list, zip(*levels[::-1])))


@dataclass
class Sweep:
    """State after one sweep: what scores words, and what the next sweep starts from."""

    number: int
    discount: float
    tokens: float
    tables: float
    spelling: Spelling | None

    def of_words(self, keys: np.ndarray, counts: np.ndarray, words: pa.Array, before: "Sweep | None"
                 ) -> tuple[np.ndarray, np.ndarray]:
        """This sweep's tables and probability of each word."""
        tables = word_tables(self, keys, counts, words, before)
        fresh = (STRENGTH + self.discount * self.tables) / (self.tokens + STRENGTH)
        return tables, ((counts - self.discount * tables) / (self.tokens + STRENGTH)
                        + fresh * spelling_of(self.spelling, words))


def spelling_of(spelling: Spelling, words: pa.Array) -> np.ndarray:
    """Probability of each word's letters and end."""
    context, letter, first = spelled(words)
    return np.exp(np.add.reduceat(np.log(spelling.letters(context, letter)), first[:-1]))


def word_tables(now: Sweep, keys: np.ndarray, counts: np.ndarray, words: pa.Array,
                before: Sweep | None) -> np.ndarray:
    """Tables of each word in this sweep, given the state before; one each to begin with."""
    tables = np.minimum(counts, 1).astype(np.float64)
    many = np.flatnonzero(counts > 1)
    if before is not None and len(many):
        new = (STRENGTH + now.discount * before.tables) * spelling_of(before.spelling, words.take(pa.array(many)))
        tables[many] = sample_tables(counts[many], new, now.discount,
                                     mix(keys[many].view(np.uint64)) + np.uint64(now.number << 32))
    return tables


def pair_tables(before: np.ndarray, keys: np.ndarray, counts: np.ndarray, p: np.ndarray,
                opened: np.ndarray, discount: np.ndarray, sweep: int) -> np.ndarray:
    """Tables of each pair in a sweep, given its word's probability and its context's tables before."""
    tables = np.minimum(counts, 1).astype(np.float64)
    many = np.flatnonzero(counts > 1)
    chance = mix(pair_keys(before[many].view(np.uint64), keys[many].view(np.uint64))) + np.uint64(sweep << 32)
    discount = discount[many]
    tables[many] = sample_tables(counts[many], (STRENGTH + discount * opened[many]) * p[many], discount, chance)
    return tables


def seated_anew(pairs: DataFrame, rated: DataFrame, sweep: int) -> DataFrame:
    """Tables of all pairs that occur again, summed by word (customers) and by context (opened)."""

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, keys, n, p, opened, discount = (c.to_numpy() for c in batch.columns)
            tables = pair_tables(before, keys, n, p, opened, discount, sweep)
            found, at = np.unique(np.concatenate([keys, before]), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.bincount(at[:len(n)], tables, minlength=len(found))),
                 pa.array(np.bincount(at[len(n):], tables, minlength=len(found)))],
                names=["key", "customers", "opened"])

    return (pairs.join(rated.select("key", "p"), "key")
            .join(rated.select(F.col("key").alias("before"), "opened", "discount"), "before")
            .select("before", "key", "n", "p", "opened", "discount")
            .mapInArrow(seat, "key long, customers double, opened double")
            .groupBy("key").agg(F.sum("customers").alias("customers"), F.sum("opened").alias("opened")))


def letter_orders(words: DataFrame, now: Sweep | None, before: Sweep | None) -> tuple[np.ndarray, np.ndarray]:
    """Letters that the tables of the shared parent's words (key, word, customers) order: sorted cells
    and their customers. The cell -1 has the number of tables."""

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tables = word_tables(now, batch.column("key").to_numpy(), batch.column("customers").to_numpy(),
                                 batch.column("word"), before)
            context, letter, first = spelled(batch.column("word"))
            cells, at = np.unique(context * LETTERS + letter, return_inverse=True)
            counts = np.bincount(at, np.repeat(tables, np.diff(first)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(cells, -1)), pa.array(np.append(counts, tables.sum()))],
                names=["cell", "n"])

    found = (words.where("customers > 0").select("key", "customers", "word")
             .mapInArrow(orders, "cell long, n double")
             .groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toPandas())
    return found["cell"].to_numpy(np.int64), found["n"].to_numpy(np.float64)


def learn(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each word's total n, its discount and, for the sweeps in USED, its probability p in the
    parent and the tables opened after it, by key.

    words: key, n, word, discount, and from seat_pairs() the numbers of words before and after;
    pairs: those that occur again. To begin with, every pair has one table. Words whose pairs
    all occur once, most of a vocabulary, keep their seats: they are rated once, at the end.
    """
    spark = words.sparkSession
    before, sweeps, states = None, [], []
    rates = "key long, p double, opened double, discount double"
    reseated = (F.col("leaders") > F.col("once_leaders")) | (F.col("followers") > F.col("once_followers"))
    start = ["key", "word", "discount", F.col("leaders").cast("double").alias("customers"),
             F.col("followers").cast("double").alias("opened")]
    moving, still = words.where(reseated), words.where(~reseated).select("n", *start)
    totals = [F.coalesce(F.sum("customers"), F.lit(0.0)), F.count_if(F.col("customers") == 1),
              F.count_if(F.col("customers") == 2)]
    still_totals, still_orders = still.agg(*totals).first(), letter_orders(still.where("customers = 1"), None, None)
    seats = moving.select(*start)
    for number in range(SWEEPS):
        if sweeps:
            folder = fresh_dir(spark, "word-seats")
            again = seated_anew(pairs, sweeps[-1], number)
            (moving.join(again, "key", "left").select(
                "key", "word", "discount", (F.col("once_leaders") + F.coalesce("customers", F.lit(0.0))).alias("customers"),
                (F.col("once_followers") + F.coalesce("opened", F.lit(0.0))).alias("opened")).write.parquet(folder))
            seats = spark.read.parquet(folder)
        customers, once, twice = map(sum, zip(still_totals, seats.agg(*totals).first()))
        now = Sweep(number, discount_from(once, twice), customers, 0.0, None)
        own = letter_orders(seats.select("key", "word", "customers").union(
            still.where("customers > 1").select("key", "word", "customers")), now, before)
        cells, at = np.unique(np.concatenate([still_orders[0], own[0]]), return_inverse=True)
        n = np.bincount(at, np.concatenate([still_orders[1], own[1]]), minlength=len(cells))
        now.tables = float(n[0]) if len(n) else 0.0
        now.spelling = seat_letters(cells[1:], n[1:], before.spelling if before else None, number)

        def rate(batches: Iterator[pa.RecordBatch], now=now, before=before) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    p = now.of_words(batch.column("key").to_numpy(), batch.column("customers").to_numpy(),
                                     batch.column("word"), before)[1]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key"), pa.array(p), batch.column("opened"), batch.column("discount")],
                        names=["key", "p", "opened", "discount"])

        folder = fresh_dir(spark, "word-rates")
        seats.mapInArrow(rate, rates).write.parquet(folder)
        sweeps.append(spark.read.schema(rates).parquet(folder))
        states.append(now)
        before = now

    def rate_still(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, customers = batch.column("key").to_numpy(), batch.column("customers").to_numpy()
                # the first of these sweeps only seats pairs that occur again, of which these words have none
                p = [np.zeros(len(keys)), *(states[i].of_words(keys, customers, batch.column("word"), states[i - 1])[1]
                                            for i in USED[1:])]
                opened = batch.column("opened")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("n"), batch.column("discount"),
                     *(c for x in p for c in (pa.array(x), opened))], names=names)

    names = ["key", "total", "discount", *(f"{name}{i}" for i in USED for name in ("p", "opened"))]
    rated = moving.select("key", F.col("n").alias("total"), "discount")
    for i in USED:
        rated = rated.join(sweeps[i].select("key", F.col("p").alias(f"p{i}"), F.col("opened").alias(f"opened{i}")), "key")
    return rated.select(*names).union(still.mapInArrow(
        rate_still, "key long, total long, " + ", ".join(f"{name} double" for name in names[2:])))


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Learn from the documents that `held_out` (a boolean column) leaves in, and score all.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (unigrams
    with one added to each count) and score (this model), both log10 probabilities
    of the whole text. Letters A-Z are lower-cased; a text's end is a token, so null
    and empty texts have one. Repeated rows count and are scored each. Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "coded-texts")
    bits = max(0, (docs.count() // BUCKET_DOCUMENTS).bit_length())
    coded_parts(docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text"),
                bits).write.parquet(folder)
    texts, vocabularies, pairs, links = (spark.read.parquet(folder).where(F.col("kind") == kind)
                                         for kind in (TEXT, WORD, PAIRS, LINKS))
    folder = fresh_dir(spark, "seated-pairs")
    seat_pairs(links, pair_counts(pairs)).write.parquet(folder)
    seated = spark.read.parquet(folder)
    again = seated.where("before is not null").select("before", "key", "n")
    sums = ["once_leaders", "once_followers", "leaders", "followers"]
    folder = fresh_dir(spark, "word-counts")
    (vocabularies.select("key", "n", "word", *(F.lit(0).cast("long").alias(c) for c in sums))
     .union(seated.where("leaders is not null").select("key", F.lit(0).cast("long"), F.lit(None).cast("binary"), *sums))
     .groupBy("key").agg(F.sum("n").alias("n"), F.min("word").alias("word"), *(F.sum(c).alias(c) for c in sums))
     .withColumn("discount", context_discount(F.col("followers"), F.col("followers") - F.col("once_followers")))
     .write.parquet(folder))
    words = spark.read.parquet(folder)
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    rated = learn(words, again)
    numbers = rated.columns[2:]
    wanted = vocabularies.select("part", "local", "key").join(rated, "key").select(
        "part", "local", "key", "total", *numbers, F.lit(None).cast("binary").alias("ids"),
        F.lit(None).cast("binary").alias("word"))
    wanted = wanted.union(seated.where("part is not null").select(
        "part", F.lit(0).alias("local"), F.lit(0).cast("long"), "n", *(F.lit(0.0) for _ in numbers), "ids", "word"))

    # no nulls among the keys: pandas would turn them into floating point
    def add_up(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        words, own = known[known["ids"].isna()].sort_values("local"), known[known["ids"].notna()].iloc[0]
        keys, total = words["key"].to_numpy(np.int64), words["total"].to_numpy(np.float64)
        base = np.log10((total + 1) / (tokens + distinct + 1))
        links = np.cumsum(unpacked_numbers(own["ids"], int(own["total"]), np.uint64), dtype=np.uint64)
        count = unpacked_numbers(own["word"], int(own["total"]), np.uint32).astype(np.float64)
        before, after = unlinked(links)
        discount = words["discount"].to_numpy(np.float64)[before]
        p = np.zeros(len(links))
        for i in USED[1:]:
            last_p, last_opened, now_p, opened = (words[f"{name}{at}"].to_numpy(np.float64)
                                                  for at in (i - 1, i) for name in ("p", "opened"))
            tables = pair_tables(keys[before], keys[after], count, last_p[after], last_opened[before], discount, i)
            p += (count - discount * tables + (STRENGTH + discount * opened[before]) * now_p[after]
                  ) / (total[before] + STRENGTH) / KEPT_SWEEPS
        log_p = np.log10(p)
        end = int(np.flatnonzero(keys.view(np.uint64) == END_KEY)[0])
        out = []
        for ids, n in zip(texts["ids"], texts["n"]):
            own = np.frombuffer(pa.decompress(ids, decompressed_size=4 * n, codec="zstd", asbytes=True),
                                dtype=np.uint32)
            at = np.searchsorted(links, linked(np.insert(own[:-1], 0, end), own))
            out.append((int((total[own] > 0).sum()), base[own].sum(), log_p[at].sum()))
        n_known, base_score, score = zip(*out)
        return texts[["doc_id", "held_out"]].assign(
            n_tokens=texts["n"], n_known=n_known, train_tokens=tokens, base_score=base_score, score=score)

    return (texts.select("part", "doc_id", "held_out", "ids", "n").groupBy("part")
            .cogroup(wanted.groupBy("part"))
            .applyInPandas(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                   "train_tokens long, base_score double, score double"))


def document_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them, chosen by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out)
