"""Personal data, and the words around it that would give it away.

Email and IP addresses, card and phone numbers are found by pattern. Masking them isn't
enough when a word of the text appears with hardly anyone else: it still tells who is meant.
How much a term t tells about an entity e is measured over the whole corpus: e carries
-log2 p(e) bits, and seeing t reveals the share

    1 - log2 p(e | t) / log2 p(e)

of them. Few entities are met often, so log2 p(e | t) is smoothed towards log2 p(e) by how
little was seen of the pair. Terms that reveal too much are generalised or removed
throughout every text that holds the entity.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.shared import ROW_KEY, read_table, with_row_key, written

KINDS = ["email", "ip", "card", "phone", "generalised", "removed"]
PLACEHOLDERS = ["[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[TERM]", ""]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]+")
# Terms this near to an entity, on either side, are more likely to belong to it.
NEAR_WORDS = 8
NEAR_CHARS = 200
# Words on either side of a term by which copied passages are recognised.
CONTEXT_WORDS = 4
# A pair seen in n different contexts counts n / (n + SMOOTHING), and n is half of that for
# terms never near the entity. One context near it is enough to generalise a term that hardly
# occurs elsewhere, two to remove it. A far term needs two, or every rare word would go.
SMOOTHING = 0.15


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses: from each @ back over the local part, then the domain."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data, by kind, then start."""
    spans = [(0, start, end) for start, end in email_spans(text)]
    for found in IP.finditer(text):
        parts = [p.lstrip("0") for p in found.group().split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            spans.append((1, *found.span()))
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for found in pattern.finditer(text):
            if found.end() - found.start() >= least:
                digits = re.sub("[^0-9]", "", found.group())
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    spans.append((kind, *found.span()))
    return spans


def name(value: str) -> int:
    """A 64-bit hash that stands for the value."""
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def entities_and_terms(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[dict], list[dict]]:
    """The text's entities, each with the terms near it, and all terms with the places where they stand.

    Entities are named by hashes, not by value. A term's context is a hash of the words
    around its first place. Words inside personal data are no terms.
    """
    if not spans:
        return [], []
    words = [(m.group().lower(), *m.span()) for m in TERM.finditer(text)]
    starts, ends = [w[1] for w in words], [w[2] for w in words]
    free = [True] * len(words)
    places = [(bisect_right(ends, start), bisect_left(starts, end)) for _, start, end in spans]
    for first, last in places:
        free[first:last] = [False] * (last - first)
    terms: dict[str, dict] = {}
    for i, (term, start, end) in enumerate(words):
        if free[i]:
            if term not in terms:
                around = " ".join(w[0] for w in words[max(0, i - CONTEXT_WORDS):i + CONTEXT_WORDS + 1])
                terms[term] = {"term": term, "context": name(around), "places": []}
            terms[term]["places"].append({"start": start, "end": end})
    near: dict[int, set[str]] = {}
    for (kind, start, end), (first, last) in zip(spans, places):
        value = re.sub("[^0-9a-z.@]", "", text[start:end].lower())
        beside = [*range(max(0, first - NEAR_WORDS), first), *range(last, min(len(words), last + NEAR_WORDS))]
        near.setdefault(name(f"{kind}:{value}"), set()).update(
            words[i][0] for i in beside if free[i] and starts[i] >= start - NEAR_CHARS and ends[i] <= end + NEAR_CHARS)
    beside = [{"entity": e, "near": [{"term": t, "context": terms[t]["context"]} for t in sorted(n)]} for e, n in near.items()]
    return beside, list(terms.values())


DETECTED = ("_id long, _text_hash long, doc_id long, personal array<struct<kind:int,start:int,end:int>>, "
            "entities array<struct<entity:long,near:array<struct<term:string,context:long>>>>, "
            "terms array<struct<term:string,context:long,places:array<struct<start:int,end:int>>>>")


def detect(documents: DataFrame) -> DataFrame:
    """The personal data of every whole text, with its entities and terms (schema DETECTED)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch.pop("text")]
            batch["personal"] = [personal_spans(t) for t in texts]
            found = [entities_and_terms(t, s) for t, s in zip(texts, batch["personal"])]
            batch["entities"], batch["terms"] = [f[0] for f in found], [f[1] for f in found]
            yield batch.astype({"doc_id": "Int64"})

    return documents.select(*ROW_KEY, F.col("doc_id").cast("long"), "text").mapInPandas(run, DETECTED)


def entity_terms(detected: DataFrame, entities: DataFrame) -> DataFrame:
    """One row per document, entity and term in it: row key, entity, with_entity, term, context, near.

    For an entity of a single document only the terms near it are listed: no other term
    can reach two contexts with it.
    """
    held = (detected.select(*ROW_KEY, F.explode("entities").alias("e"))
            .select(*ROW_KEY, "e.entity", "e.near").join(entities, "entity"))
    beside = (held.where(F.col("with_entity") == 1)
              .select(*ROW_KEY, "entity", "with_entity", F.inline("near")).withColumn("near", F.lit(True)))
    # Joined apart, so that a page with thousands of addresses isn't copied for each of them.
    # Repeated rows share a key and their terms: each must meet them once.
    terms = detected.where(F.size("entities") > 0).select(*ROW_KEY, F.transform(
        "terms", lambda t: F.struct(t["term"].alias("term"), t["context"].alias("context"))).alias("terms")).dropDuplicates(ROW_KEY)
    throughout = (held.where(F.col("with_entity") > 1).join(terms, ROW_KEY)
                  .select(*ROW_KEY, "entity", "with_entity", F.col("near.term").alias("near_terms"), F.inline("terms"))
                  .withColumn("near", F.array_contains("near_terms", F.col("term"))).drop("near_terms"))
    return beside.unionByName(throughout)


def disclosing_terms(documents: DataFrame, detected: DataFrame, pairs: DataFrame, generalise: float,
                     remove: float) -> DataFrame:
    """entity, term, kind: the terms to generalise or remove in texts with an entity.

    Probabilities are shares of documents, copies included. For the smoothing a passage
    copied to many documents is one context: copies tie a term to an entity no more than
    the passage alone does.
    """
    total = detected.count()
    together = (pairs.groupBy("entity", "term", "context")
                .agg(F.count("*").alias("both"), F.max("near").alias("near"), F.max("with_entity").alias("with_entity"))
                .groupBy("entity", "term")
                .agg(F.sum("both").alias("both"), F.count("*").alias("contexts"), F.max("near").alias("near"),
                     F.max("with_entity").alias("with_entity")))

    def revealed(with_term: str) -> Column:
        given_term = F.least(F.lit(1.0), F.col("both") / F.col(with_term))
        seen = F.col("contexts") * F.when(F.col("near"), 1.0).otherwise(0.5)
        # An entity in every document is no secret.
        bits = F.when(F.col("with_entity") < total, F.log2(F.col("with_entity") / F.lit(float(total))))
        return (1 - F.log2(given_term) / bits) * seen / (seen + SMOOTHING)

    # A term is in at least as many documents as have it beside personal data. That alone rules
    # out common words.
    private = (detected.select(F.explode("terms.term").alias("term"))
               .groupBy("term").agg(F.count("term").alias("private")))
    together = written(together.where(revealed("both") >= generalise).join(private, "term")
                       .where(revealed("private") >= generalise), "entity-terms")
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")))
    # Counted before the join, each task passes on a word once and not once per document.
    frequency = documents.select(words.alias("term")).groupBy("term").agg(F.count("term").alias("documents"))
    return (together.join(frequency, "term", "left")
            .withColumn("documents", F.greatest("documents", "private"))
            .withColumn("revealed", revealed("documents")).where(F.col("revealed") >= generalise)
            .select("entity", "term", F.when(F.col("revealed") >= remove, 5).otherwise(4).alias("kind")))


def find_personal_data(documents: DataFrame, generalise: float = 0.8, remove: float = 0.9) -> DataFrame:
    """One row per row of ``documents``: row key, doc_id, and ``spans`` (kind, start, end) by kind, then start.

    Kinds are places in KINDS. Positions count code points; ``end`` is exclusive.
    ``documents`` needs doc_id, text and the row key (see ``with_row_key``). Null and
    empty texts have no spans.
    """
    detected = written(detect(documents), "personal-data")
    entities = written(detected.select(F.explode("entities.entity").alias("entity"))
                       .groupBy("entity").agg(F.count("entity").alias("with_entity")), "entities")
    pairs = entity_terms(detected, entities)
    flagged = written(disclosing_terms(documents, detected, pairs, generalise, remove), "disclosing-terms")
    kinds = (pairs.join(flagged, ["entity", "term"]).groupBy(*ROW_KEY, "term").agg(F.max("kind").alias("kind"))
             .groupBy(*ROW_KEY).agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("kinds")))

    def marked(t: Column) -> Column:
        """The term's places as spans of its kind."""
        return F.transform(t["places"], lambda p: F.struct(
            F.element_at("kinds", t["term"]).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))

    terms = F.flatten(F.transform(F.filter("terms", lambda t: F.map_contains_key("kinds", t["term"])), marked))
    return (detected.join(kinds, ROW_KEY, "left")
            .select(*ROW_KEY, "doc_id", F.array_sort(F.concat("personal", F.coalesce(terms, F.array()))).alias("spans")))


def sanitise(documents: DataFrame, **limits) -> DataFrame:
    """``documents`` with personal data and disclosing terms replaced in ``text`` (see PLACEHOLDERS)."""
    keyed = with_row_key(documents)
    spans = find_personal_data(keyed, **limits).select(*ROW_KEY, F.col("spans").alias("_spans")).dropDuplicates(ROW_KEY)
    marks = F.array(*map(F.lit, PLACEHOLDERS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(state: Column, span: Column) -> Column:
        """Overlapping spans are replaced once, by the first."""
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text"))).otherwise(F.struct(
                span["end"].alias("at"), F.concat(state["text"], gap, F.element_at(marks, span["kind"] + 1)).alias("text")))

    by_start = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                    s["kind"].alias("kind"))))
    rest = F.aggregate(by_start, start, replace, lambda s: F.concat(s["text"],
                                                                    F.substring("text", s["at"] + 1, F.length("text"))))
    return (keyed.join(spans, ROW_KEY, "left")
            .withColumn("text", F.when(F.size("_spans") > 0, rest).otherwise(F.col("text"))).select(*documents.columns))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order given."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind, and all spans to mask.

    ``base_sha256`` is a digest of the spans found by pattern, to compare scans.
    """
    found = find_personal_data(with_row_key(read_table(spark, sf_dir, "documents").select("doc_id", "text")))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])],
                        F.sha2(span_list(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
