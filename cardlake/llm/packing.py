"""Packing tokenized documents into sequences of a fixed length with almost no padding.

Only the number of pieces of each length matters for the plan, and there are at most
``capacity`` lengths. So the plan is made on that small table of counts, whatever the
size of the corpus, and then dealt out to the pieces in parallel:

1. Exact complements. For a piece of length L the gap is capacity - L. An index of
   available lengths, sums of two and sums of three lengths gives a combination that
   fills the gap exactly; it is used as often as its lengths are available.
2. Best fit. What has no exact complement left takes the longest length that still
   fits its gap, again and again.

Every step uses up a length, so the plan has a few thousand entries at most.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.encoding import ByteLevelEncoder
from cardlake.llm.shared import read_table, written

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Pieces ranked together in one task.
PIECES_PER_TASK = 100_000


def token_pieces(documents: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32 (and ids).

    A document is its token ids and one closing id. A longer one is cut into full
    pieces behind a first piece that takes the remainder. ``start`` counts the
    document's ids before the piece; ``ids`` are little-endian 32-bit numbers, on
    request only. A null text counts as empty: one piece of one id. Repeated rows
    give repeated pieces.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteLevelEncoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text or "", special=True), END_OF_DOCUMENT)
                ids = ids.astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    data = ids[start:end].tobytes()
                    row = (doc_id, piece, start, end - start, zlib.crc32(data))
                    out.append((*row, data) if with_ids else row)
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])
            yield frame.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, schema)


class LengthIndex:
    """Available lengths, and for any sum the one, two or three of them that make it up.

    Sums are looked up in tables keyed by the sum. An entry whose lengths have run
    out is searched for again; a sum without any combination stays without, since
    lengths are only ever taken away.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in counts.items():
            self.counts[length] = count
        self.pairs: dict[int, tuple[int, ...] | None] = {}
        self.triples: dict[int, tuple[int, ...] | None] = {}

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often the lengths can be taken together."""
        return min(int(self.counts[n]) // k for n, k in Counter(lengths).items())

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            self.counts[length] -= times

    def single(self, total: int) -> tuple[int, ...] | None:
        return (total,) if total > 0 and self.counts[total] else None

    def pair(self, total: int) -> tuple[int, ...] | None:
        held = self.pairs.get(total, ())
        if held is None or held and self.times(held):
            return held
        half = total // 2
        longer = np.arange(total - 1, total - half - 1, -1)
        fits = (self.counts[longer] > 0) & (self.counts[total - longer] > (longer * 2 == total))
        at = int(fits.argmax()) if len(fits) else 0
        self.pairs[total] = (int(longer[at]), total - int(longer[at])) if len(fits) and fits[at] else None
        return self.pairs[total]

    def triple(self, total: int) -> tuple[int, ...] | None:
        held = self.triples.get(total, ())
        if held is None or held and self.times(held):
            return held
        self.triples[total] = None
        for longest in np.flatnonzero(self.counts[:max(total - 1, 0)])[::-1]:
            rest = self.pair(total - int(longest))
            if rest and self.times((int(longest), *rest)):
                self.triples[total] = (int(longest), *rest)
                break
        return self.triples[total]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """(number of sequences, lengths in each) that use every length as often as ``counts`` says."""
    index = LengthIndex(counts, capacity)
    plan: list[tuple[int, tuple[int, ...]]] = []

    def use(lengths: tuple[int, ...]) -> None:
        times = index.times(lengths)
        index.take(lengths, times)
        plan.append((times, lengths))

    if index.counts[capacity]:
        use((capacity,))
    for length in range(capacity - 1, 0, -1):
        while index.counts[length]:
            gap = capacity - length
            rest = index.single(gap) or index.pair(gap) or index.triple(gap)
            if not rest or not index.times((length, *rest)):
                break
            use((length, *rest))
    while index.counts.any():
        lengths: tuple[int, ...] = ()
        left = index.counts.copy()
        gap = capacity
        while len(fitting := np.flatnonzero(left[:gap + 1])):
            lengths += (int(fitting[-1]),)
            left[fitting[-1]] -= 1
            gap -= int(fitting[-1])
        use(lengths)
    return plan


def slots_by_length(plan: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): pieces of the length, numbered
    from 0, fill the plan's places for it in this order, one sequence after the other."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    used: Counter = Counter()
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each, gapless from 0 in every sequence.

    Needs columns doc_id, piece and length (1 to ``capacity``); others pass through.
    Pieces of one length are numbered within hashed groups of bounded size whose
    sizes are then added up, so that a frequent length is spread over many tasks.
    """
    spark = pieces.sparkSession
    groups = max(1, -(-pieces.count() // PIECES_PER_TASK)) * 4
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written(grouped.groupBy("length", "_group").count(), "piece-counts")
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("count")).collect()}
    slots = spark.sparkContext.broadcast(slots_by_length(plan_sequences(counts, capacity)))
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", F.xxhash64(*pieces.columns))
    ranked = (grouped.withColumn("_rank", F.row_number().over(order) - 1).join(firsts, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_first")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(rows):
                table = slots.value[int(lengths[rows[0]])]
                at = np.searchsorted(table[:, 0], ranks[rows], side="right") - 1
                out[rows, 0] = table[at, 1] + ranks[rows] - table[at, 0]
                out[rows, 1] = table[at, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")],
                    "_place.sequence_id", "_place.offset"))


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize whole documents and pack them: one row per piece with its place."""
    return pack_pieces(written(token_pieces(documents, capacity, tokenizer_dir), "pieces"), capacity)


def run_packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
