"""Near-duplicate documents: a Jaccard join on five-word shingles.

1. Texts with the same words are one text from here on, so copies cost nothing.
2. Each text gets a signature of MinHash values, cut into bands. Texts that agree in a
   band meet in a bucket; two texts with a similarity of 0.8 miss each other in all
   bands with a probability of about one in a million.
3. Within a bucket, pairs are compared value by value. After every few values the
   posterior probability that their similarity reaches the threshold is looked up, and
   pairs for which it is below the tolerance are dropped.
4. What is left forms small groups. Their texts are brought together, and the remaining
   pairs are verified exactly on their shingles.

Pairs exist only inside a task, as arrays: steps 3 and 4 return one row per text and
task. A large bucket or group is cut into blocks, and each pair of blocks is one unit of
work, so no task has to hold a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.shared import read_table, written
from cardlake.operators.components import connected_components

SHINGLE_WORDS = 5
BANDS = 35
BAND_VALUES = 5
VALUES = BANDS * BAND_VALUES
SIMILARITY = 0.8
TOLERANCE = 1e-6
# Signature values compared between two looks at the posterior.
STEP = 25
# Texts per block of a bucket or group.
BLOCK = 256
CACHED_WORDS = 500_000


class WordHashes(dict):
    """word -> 64-bit hash, filled as words are met."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """Hashes of all runs of five words; of all words together where there are fewer."""
    words = text.split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    values = np.fromiter((hashes[w] for w in words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ values[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


@lru_cache
def hash_factors() -> np.ndarray:
    """Odd multipliers, one per signature value."""
    return np.random.default_rng(5).integers(0, 2 ** 31, VALUES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest hash of the shingles under each of VALUES hash functions."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    best = np.full(VALUES, 2 ** 32 - 1, dtype=np.uint32)
    for start in range(0, len(short), 2_048):
        products = short[start:start + 2_048] * hash_factors()
        np.minimum(best, products.min(axis=1), out=best)
    return best


@lru_cache
def least_matches(compared: int, similarity: float, tolerance: float) -> int:
    """The fewest of ``compared`` equal values with which a pair stays in the race.

    With a uniform prior the similarity is distributed as Beta(m + 1, n - m + 1) after m
    of n values agree. The chance that it reaches the threshold s is that of at most m
    successes in n + 1 trials of probability s.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * similarity ** m * (1 - similarity) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared + 1


def surviving_pairs(signatures: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs (left[i], right[i]) are not ruled out, comparing STEP values at a time."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), dtype=np.int64)
    for end in range(STEP, VALUES + 1, STEP):
        part = slice(end - STEP, end)
        matches += (signatures[left[alive], part] == signatures[right[alive], part]).sum(1)
        passed = matches >= least_matches(end, SIMILARITY, TOLERANCE)
        alive, matches = alive[passed], matches[passed]
    return alive


def similar_pairs(texts: list[str], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs have a Jaccard similarity of at least SIMILARITY, exactly."""
    used = np.unique(np.concatenate([left, right]))
    hashes = WordHashes()
    sets = {i: np.unique(shingles(texts[i], hashes)) for i in used}
    codes = np.unique(np.concatenate(list(sets.values())), return_inverse=True)[1] if len(used) else []
    ends = np.cumsum([len(s) for s in sets.values()])
    sets = {i: codes[end - len(s):end] for (i, s), end in zip(sets.items(), ends)}
    inside = np.zeros(len(codes), dtype=bool)
    good = np.zeros(len(left), dtype=bool)
    order = np.argsort(left, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(left[order])) + 1):
        if len(rows):
            own = sets[left[rows[0]]]
            inside[own] = True
            for row in rows:
                other = sets[right[row]]
                common = np.count_nonzero(inside[other])
                good[row] = common >= SIMILARITY * (len(own) + len(other) - common) - 1e-9
            inside[own] = False
    return good


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the first item it is linked to, directly or by way of others."""
    roots = np.arange(size)
    while len(left):
        before = roots.copy()
        np.minimum.at(roots, roots[left], roots[right])
        np.minimum.at(roots, roots[right], roots[left])
        roots = np.minimum(roots, roots[roots])
        if (roots == before).all() and (roots[left] == roots[right]).all():
            break
    return roots


def compare_unit(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within one pair of blocks: (node, root, links) for every linked text.

    ``rows`` has node, side (the text's own block) and signature, and text where pairs
    are to be verified exactly. Between two different blocks only pairs across count.
    """
    rows = rows.sort_values("node", ignore_index=True)
    signatures = np.frombuffer(b"".join(rows["signature"]), dtype="<u4").reshape(len(rows), VALUES)
    side, nodes = rows["side"].to_numpy(), rows["node"].to_numpy()
    left, right = np.triu_indices(len(rows), 1)
    if len(np.unique(side)) > 1 or rows["i"].iloc[0] != rows["j"].iloc[0]:
        across = side[left] != side[right]
        left, right = left[across], right[across]
    alive = surviving_pairs(signatures, left, right)
    left, right = left[alive], right[alive]
    if "text" in rows:
        good = similar_pairs(rows["text"].to_list(), left, right)
        left, right = left[good], right[good]
    links = np.bincount(np.concatenate([left, right]), minlength=len(rows))
    linked = np.flatnonzero(links)
    roots = local_roots(len(rows), left, right)
    return pd.DataFrame({"node": nodes[linked], "root": nodes[roots[linked]], "links": links[linked]})


def compare_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``compare_unit`` for every unit (key, i, j) of a partition sorted by unit."""
    unit = ["key", "i", "j"]
    held: list[pd.DataFrame] = []
    for batch in batches:
        changes = np.flatnonzero((batch[unit].to_numpy()[1:] != batch[unit].to_numpy()[:-1]).any(1)) + 1
        for start, end in zip([0, *changes], [*changes, len(batch)]):
            part = batch.iloc[start:end]
            if held and (held[-1][unit].iloc[-1] != part[unit].iloc[0]).any():
                yield compare_unit(pd.concat(held))
                held = []
            held.append(part)
    if held:
        yield compare_unit(pd.concat(held))


def linked(members: DataFrame) -> DataFrame:
    """Compare all members of each ``key`` with one another; see ``compare_unit`` for the result.

    ``members`` has key, size (members of the key), node, signature and maybe text.
    A key with more than BLOCK members is dealt out in blocks.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    side = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (members.withColumn("side", side)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"i": F.least("side", "_other"), "j": F.greatest("side", "_other")})
             .drop("size", "_other"))
    return (dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInPandas(compare_units, "node long, root long, links long"))


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, words (a hash of the text's words) and signature; without a row for texts without words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                values = shingles(text, hashes)
                if len(values):
                    words = xxhash.xxh3_128_digest(" ".join(text.split()))
                    out.append((doc_id, words, signature(values).astype("<u4").tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "words", "signature"])

    known = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return known.mapInPandas(run, "doc_id long, words binary, signature binary")


def band_keys() -> Column:
    """One bucket name per band of the signature."""
    width = 4 * BAND_VALUES
    return F.array(*[F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width)) for b in range(BANDS)])


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, n_copies.

    Documents are in one class if a chain of links with a similarity of at least 0.8
    connects them; the class is named by its smallest doc_id. ``n_links`` counts the other
    texts a document's text is linked to, and ``n_copies`` the documents with the same
    words. Texts of fewer than five words link only to equal ones. Documents with a null
    id, or without words, are in no class (null) and have no links. Rows that share a
    doc_id count as one document.
    """
    signed = written(signatures(documents), "signatures")
    texts = written(signed.groupBy("words").agg(F.min(F.struct("doc_id", "signature")).alias("first"),
                                                F.count_distinct("doc_id").alias("n_copies"))
                    .select("words", "first.*", "n_copies").withColumnRenamed("doc_id", "node"), "distinct-texts")
    bands = texts.select("node", F.explode(band_keys()).alias("key"))
    # Texts that agree in several bands meet in as many buckets; one of equal buckets is enough.
    buckets = (bands.groupBy("key").agg(F.count("key").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
               .where("size > 1").groupBy("size", "members").agg(F.min("key").alias("key")).drop("members"))
    candidates = linked(bands.join(buckets, "key").join(texts.select("node", "signature"), "node"))
    groups = connected_components(candidates.select(F.col("node").alias("src"), F.col("root").alias("dst")).distinct())
    sizes = groups.groupBy("component").agg(F.count("node").alias("size"))
    members = (groups.join(sizes, "component").withColumnRenamed("component", "key")
               .join(texts.select("node", "signature"), "node")
               .join(documents.select(F.col("doc_id").cast("long").alias("node"), "text"), "node")
               .where("text is not null").dropDuplicates(["node"]))
    verified = written(linked(members), "verified-links")
    classes = connected_components(verified.select(F.col("node").alias("src"), F.col("root").alias("dst")).distinct())
    links = verified.groupBy("node").agg(F.sum("links").alias("n_links"))
    by_text = (texts.join(classes, "node", "left").join(links, "node", "left")
               .select("words", F.coalesce("component", "node").alias("class_id"),
                       F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"))
    by_document = signed.select("doc_id", "words").join(by_text, "words").drop("words")
    return documents.select(F.col("doc_id").cast("long")).join(
        by_document.dropDuplicates(["doc_id"]), "doc_id", "left").select(
            "doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id; all columns as they are.

    Documents without a class stay. Of rows that repeat this document, one stays.
    """
    others = near_duplicate_classes(documents).where("class_id != doc_id").select("doc_id").distinct()
    kept = documents.join(others, "doc_id", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
