"""Finding credentials in texts with column expressions only.

Four kinds of spans are reported:

* ``assign``: a value of six or more characters assigned to a name such as
  ``password`` or ``api_key``;
* ``access``: cloud access-key ids;
* ``hex``: runs of 24 or more lower-case hexadecimal digits;
* ``entropy``: other long strings without spaces in which some window of
  ``WINDOW`` characters looks random for the characters it is made of.

The window's Shannon entropy is kept up to date while it slides: the counts of the
character that leaves and the one that enters change by one, and only their two
terms of the sum are replaced. Strings that match the allow list are not reported
as ``entropy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.shared import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_MIN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
# Characters of a long string, and spans of a text, that are looked at together.
PIECE = 180
BLOCK = 128
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Character classes of a candidate, tried in order, with the entropy in bits from which
# a window counts as random: random digits, hexadecimal digits and base-64 text of 20
# characters have about 2.9, 3.4 and 4.0 bits. Letters of one case are plain words, not candidates.
CLASSES = [(r"^[0-9]+$", 2.7), (r"^[0-9a-fA-F-]+$", 3.1), (r"^(?=.*[0-9])(?=.*[A-Za-z]).*$", 3.7),
           (r"^(?=.*[a-z])(?=.*[A-Z]).*$", 3.7)]
# Placeholders, counting sequences, separators and paths of plain words. A capital followed by
# a single small letter is rare in words joined by capitals and common in random letters.
ALLOWED = (r"(?i)example|placeholder|changeme|your[_-]|dummy|sample|x{6,}|0123456789|123456789|abcdefgh"
           r"|^(?!(?-i:.*[A-Z][a-z](?![a-z])))[a-z/_=+-]*[0-9]{0,4}$")


def match_spans(text: Column, pattern: str, kind: int, min_value: int | None = None) -> Column:
    """All matches of ``pattern`` as an array of (start, kind, end, value) in code points.

    The pieces between matches (``split``) and the matches alternate, so start
    positions are running sums of their lengths. ``min_value`` drops matches whose
    second group is shorter, after matching.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if min_value else found
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), value.alias("value"))
    no_spans = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def step(state: Column, row: Column) -> Column:
        begin = state["at"] + F.length(row["gap"])
        end = begin + F.coalesce(F.length(row["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), row["value"].alias("value"))
        kept = row["hit"].isNotNull() & (F.length(row["value"]) >= (min_value or 0))
        return F.struct(end.alias("at"),
                        F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        """Spans are gathered block by block: adding to one long list would copy it each time."""
        start = F.struct(state["at"].alias("at"), no_spans.alias("spans"))
        return bind(F.aggregate(block, start, step), lambda found: F.struct(
            found["at"].alias("at"), F.concat(state["blocks"], F.array(found["spans"])).alias("blocks")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<array<struct<start:int,kind:int,end:int,value:string>>>").alias("blocks"))
    spans = F.aggregate(blocks_of(rows), nothing, add_block, lambda s: F.flatten(s["blocks"]))
    return F.when(text.rlike(pattern), spans).otherwise(no_spans)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def blocks_of(items: Column) -> Column:
    """The array cut into arrays of ``BLOCK`` items; an empty one gives one empty block."""
    return bind(items, lambda whole: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK)),
        lambda first: F.slice(whole, first, F.lit(BLOCK))))


def highest_window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    ``counts`` holds one count per character of ``ALPHABET``; ``total`` is the sum of
    count * log2(count), from which the entropy is log2(window) - total / window.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def change(state: Column, at: Column, by: int) -> Column:
        """The character at position ``at`` enters (+1) or leaves (-1) the window."""
        def replace_count(place: Column) -> Column:
            count = F.element_at(state["counts"], place)
            return F.struct(
                F.transform(state["counts"], lambda c, i: F.when(i == place - 1, c + by).otherwise(c)).alias("counts"),
                (state["total"] + weight(count + by) - weight(count)).alias("total"),
                state["least"].alias("least"))
        return bind(F.instr(F.lit(ALPHABET), F.substring(value, at, F.lit(1))), replace_count)

    def slide(state: Column, at: Column) -> Column:
        moved = F.when(at > window, change(state, at - window, -1)).otherwise(state)
        return bind(bind(moved, lambda s: change(s, at, 1)), lambda s: F.struct(
            s["counts"].alias("counts"), s["total"].alias("total"),
            F.when(at >= window, F.least(s["least"], s["total"])).otherwise(s["least"]).alias("least")))

    empty = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(1e9).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), empty, slide,
                       lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def overlapping_pieces(value: Column, window: int = WINDOW) -> Column:
    """The string cut into short pieces, each with the start of the next, so that every window lies in one."""
    cut = rf"(.{{1,{PIECE}}})(?=(.{{0,{window - 1}}}))"
    return F.zip_with(F.regexp_extract_all(value, F.lit(cut), F.lit(1)),
                      F.regexp_extract_all(value, F.lit(cut), F.lit(2)), lambda piece, rest: F.concat(piece, rest))


def looks_random(value: Column) -> Column:
    """Whether some window of the string reaches the entropy limit of the string's character class.

    Long strings are looked at piece by piece, up to the first that is random enough.
    """
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)
    return F.coalesce(~value.rlike(ALLOWED) & limit.isNotNull() & F.exists(
        overlapping_pieces(value), lambda piece: highest_window_entropy(piece) >= limit), F.lit(False))


def in_blocks(spans: Column) -> Column:
    """Sorted spans as blocks of (start, end, spans), to look up neighbours without going through all."""
    return F.transform(blocks_of(spans), lambda block: F.struct(
        F.array_min(F.transform(block, lambda s: s["start"])).alias("start"),
        F.array_max(F.transform(block, lambda s: s["end"])).alias("end"), block.alias("spans")))


def overlaps(span: Column, blocks: Column) -> Column:
    """Whether the span shares a character with any span of the blocks."""
    def meets(other: Column) -> Column:
        return (other["start"] < span["end"]) & (span["start"] < other["end"])

    return F.coalesce(F.exists(blocks, lambda block: meets(block) & F.exists(block["spans"], meets)), F.lit(False))


def find_secrets(texts: DataFrame, text: str = "text", column: str = "secrets") -> DataFrame:
    """``texts`` with an array of (start, kind, end, value) spans per row, by start, then kind.

    Positions count code points; ``end`` is exclusive; ``kind`` is a place in ``KINDS``.
    Null and empty texts have no spans. An existing column of the name is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(match_spans(whole, ASSIGN, 0, ASSIGN_MIN_VALUE), match_spans(whole, ACCESS, 1),
                     match_spans(whole, HEX, 2))
    rows = texts.withColumn("_known", F.array_sort(known)).withColumn("_long", match_spans(whole, CANDIDATE, 3))
    free = bind(in_blocks(F.col("_known")), lambda blocks: F.filter(
        "_long", lambda c: ~overlaps(c, blocks) & looks_random(c["value"])))
    return rows.withColumn(column, F.array_sort(F.concat("_known", free))).drop("_known", "_long")


def span_list(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order given."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def run_secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many credentials of each known kind, and all spans.

    ``base_sha256`` is a digest of the spans of the known kinds, to compare scans.
    """
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_list(F.filter("secrets", lambda s: s["kind"] < 3), KINDS), 256).alias("base_sha256"),
        span_list(F.col("secrets"), KINDS).alias("spans"))
