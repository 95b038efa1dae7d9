"""Aligning the tokens of two vocabularies over the same text.

Both tokenizations cover the same bytes. Wherever a token of each ends at the same
byte, the text is cut, and the tokens between two cuts form a group: usually one of
each, sometimes several on one side. Tokens of a group are linked, and how many
documents hold a link tells how reliable it is.

Groups are found by skipping along the diagonal. The ends of both token lists are
compared at the current shift between the two indexes, in stretches of doubling length.
Equal stretches are groups of one token each. Where they differ, the one irregular group
is walked token by token, and its size gives the new shift.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.encoding import ByteLevelEncoder, load_ranks
from cardlake.llm.shared import read_table, written

# Links broadcast with their counts; the rest, each held by few documents, are joined by a shuffle.
FREQUENT_LINKS = 500_000
FIRST_PROBE = 4
ROWS_PER_FRAME = 500
# Token pairs of one group that are listed one by one; those of larger groups are counted by id.
LISTED_LINKS = 256
# What follows a token where groups are written out: another of its side, the other side, the next group.
SEPARATORS = 3
WITHIN, BETWEEN, AFTER = range(SEPARATORS)
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# A link in one number: the first vocabulary's id in the upper half, the second's in the lower.
ID_BITS = 32
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def aligned_stretches(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Stretches (a from, a to, b from, b to) of token ends ``a`` and ``b``.

    Both lists rise and end with the same number. A stretch whose first ends agree holds
    groups of one token each; any other is one group.
    """
    i = j = 0
    total = len(a)
    while i < total:
        p, q = i, j
        if a[i] == b[j]:
            step = FIRST_PROBE
            while p < total and a[p:p + step] == b[q:q + step]:
                p, q, step = p + step, q + step, 2 * step
            while step > 1 and p < total:
                step //= 2
                if a[p:p + step] == b[q:q + step]:
                    p, q = p + step, q + step
            if p >= total:
                p, q = total, len(b)
        else:
            end, other = a[p], b[q]
            while end != other:
                if end < other:
                    p += 1
                    end = a[p]
                else:
                    q += 1
                    other = b[q]
            p, q = p + 1, q + 1
        yield i, p, j, q
        i, j = p, q


def group_stops(starts: np.ndarray, stops: np.ndarray, single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group stops on one side, and its number of tokens there. A ``single`` stretch
    has a group for every token."""
    groups = np.where(single, stops - starts, 1)
    ahead = np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups)
    ends = np.repeat(np.where(single, starts + 1, stops), groups) + ahead
    return ends, np.diff(ends, prepend=0)


def count_links(a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, a_sizes: np.ndarray, b_stops: np.ndarray,
                b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of ids that share a group, once, and how many token pairs it stands for."""
    listed = a_sizes * b_sizes <= LISTED_LINKS
    # Every token of the first side meets each of its group's tokens on the second side.
    partners = np.repeat(np.where(listed, b_sizes, 0), a_sizes)
    ahead = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    links = np.repeat(a, partners) << ID_BITS | b[np.repeat(np.repeat(b_stops - b_sizes, a_sizes), partners) + ahead]
    links, times = np.unique(links, return_counts=True)
    if listed.all():
        return links, times
    total = Counter(dict(zip(links.tolist(), times.tolist())))
    for group in np.flatnonzero(~listed):
        own = Counter(a[a_stops[group] - a_sizes[group]:a_stops[group]].tolist())
        other = Counter(b[b_stops[group] - b_sizes[group]:b_stops[group]].tolist())
        for x, n in own.items():
            for y, m in other.items():
                total[x << ID_BITS | y] += n * m
    return np.array(list(total.keys())), np.array(list(total.values()))


class TextAligner:
    """Tokenizes a text with both vocabularies and lists its groups and links."""

    def __init__(self, folder: str):
        import sentencepiece

        ranks = load_ranks(folder)
        self.first = ByteLevelEncoder(folder, ranks)
        self.first_lengths = np.zeros(len(ranks), dtype=np.int64)
        for token, rank in ranks.items():
            self.first_lengths[rank] = len(token)
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.second_bytes = [self.piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.second_lengths = np.array([len(token) for token in self.second_bytes])
        self.names = [f"{i}{separator}" for i in range(max(len(ranks), len(self.second_bytes))) for separator in ",|;"]

    def piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        byte = BYTE_PIECE.fullmatch(piece) if self.second.is_byte(i) else None
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """(tokens of the first and second vocabulary, groups, the groups written out, links, times)."""
        data = (" " + text).encode() if text else b""
        b = self.second.encode(text) if text else []
        if not b or b"".join([self.second_bytes[i] for i in b]) != data:
            return 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        a, b = self.first.encode(" " + text).astype(np.int64), np.array(b)
        a_ends, b_ends = np.cumsum(self.first_lengths[a]), np.cumsum(self.second_lengths[b])
        stretches = np.array(list(aligned_stretches(a_ends.tolist(), b_ends.tolist())))
        single = a_ends[stretches[:, 0]] == b_ends[stretches[:, 2]]
        a_stops, a_sizes = group_stops(stretches[:, 0], stretches[:, 1], single)
        b_stops, b_sizes = group_stops(stretches[:, 2], stretches[:, 3], single)
        links, times = count_links(a, b, a_stops, a_sizes, b_stops, b_sizes)
        # Tokens and their separators in the order in which they are written out.
        written_out = np.empty(len(a) + len(b), dtype=np.int64)
        written_out[np.arange(len(a)) + np.repeat(b_stops - b_sizes, a_sizes)] = a * SEPARATORS + WITHIN
        written_out[np.arange(len(b)) + np.repeat(a_stops, b_sizes)] = b * SEPARATORS + WITHIN
        written_out[a_stops + b_stops - b_sizes - 1] += BETWEEN - WITHIN
        written_out[a_stops + b_stops - 1] += AFTER - WITHIN
        groups = "".join(map(self.names.__getitem__, written_out.tolist()))[:-1]
        return len(a), len(b), len(a_stops), groups, links, times


def align_documents(documents: DataFrame, tokenizer_dir: str | None = None, with_groups: bool = False) -> DataFrame:
    """Token groups of every document: doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links, times.

    The first vocabulary reads a space and the text, the second the text, before which it
    puts that space itself. ``links`` holds each pair of linked ids of the document once
    (see ``ID_BITS``) and ``times`` how many token pairs it stands for. ``with_groups`` adds
    the groups as text, ``a1,a2|b1;a3|b2,b3``, of which ``groups_sha256`` is the digest.

    A null or empty text has no tokens, and neither has one that the second vocabulary
    can't give back byte for byte: counts are 0, lists and the digest are empty. Repeated
    rows are aligned each for itself. Columns other than doc_id and text are ignored.
    """
    schema = ALIGNED + ", links array<long>, times array<long>" + (", groups string" if with_groups else "")
    names = [column.split()[0] for column in schema.split(", ")]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = TextAligner(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_FRAME):
                part = batch.iloc[start:start + ROWS_PER_FRAME]
                out = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    n_a, n_b, n_groups, groups, links, times = aligner.align(text)
                    digest = hashlib.sha256(groups.encode()).hexdigest() if n_groups else ""
                    out.append((doc_id, n_a, n_b, n_groups, int(times.sum()), digest, links, times, groups))
                yield pd.DataFrame([row[:len(names)] for row in out], columns=names).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(align, schema)


def frequent_from(counts: DataFrame, bound: int) -> int:
    """The smallest power of two that at most ``bound`` counts ``n`` reach."""
    sizes = counts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()
    held = 0
    for bits, size in sorted(((row[0], row[1]) for row in sizes), reverse=True):
        held += size
        if held > bound:
            return 2 ** bits
    return 1


def link_counts(aligned: DataFrame) -> DataFrame:
    """Every link with the number ``n`` of documents holding it, and whether it is ``best``:
    no other link of its first id is held by more."""
    counts = written(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")),
                     "link-counts")
    first = F.shiftright("link", ID_BITS)
    # One row per id of the first vocabulary, however large the corpus.
    highest = counts.groupBy(first.alias("_first")).agg(F.max("n").alias("_highest"))
    return (counts.join(F.broadcast(highest), first == F.col("_first"))
            .select("link", "n", (F.col("n") == F.col("_highest")).alias("best")))


def score_links(aligned: DataFrame, frequent: int = FREQUENT_LINKS) -> DataFrame:
    """``aligned`` documents with n_best and count_sum, how their links do in the whole corpus.

    ``n_best`` counts a document's links that are the best of their first id, ties
    included; ``count_sum`` adds up, over its links, the documents that hold each.

    At most ``frequent`` links are broadcast with their counts. The others are each held
    by so few documents that no task of their join gets many rows of one link.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = written(link_counts(rows), "scored-links")
    limit = frequent_from(counts, frequent)
    links = rows.select("_row", F.explode(F.arrays_zip("links", "times")).alias("_link")).select(
        "_row", F.col("_link.links").alias("link"), F.col("_link.times").alias("times"))
    common = F.broadcast(counts.where(F.col("n") >= limit))
    found = links.join(common, "link")
    if limit > 1:
        rare = links.join(common.select("link"), "link", "left_anti")
        found = found.unionByName(rare.join(counts.where(F.col("n") < limit).hint("shuffle_hash"), "link"),
                                  allowMissingColumns=False)
    scores = found.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                       F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return (rows.drop("links", "times").join(scores, "_row", "left")
            .withColumns({name: F.coalesce(name, zero) for name in ("n_best", "count_sum")}).drop("_row"))


def run_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token groups between the byte-level and the piece vocabulary."""
    scored = score_links(align_documents(read_table(spark, sf_dir, "documents")))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
