"""People, addresses and numbers in these tests are made up."""

import random
import re

from pyspark.sql import functions as F

from cardlake.llm import disclosure
from cardlake.llm.disclosure import find_personal_data, personal_spans, sanitise
from cardlake.llm.shared import with_row_key

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_scan(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                    13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_spans_equal_a_plain_scan():
    rng = random.Random(7)
    parts = ["ann", "@", ".", "mail.example", ".com", "@b.c", "_", " ", "-", "+1 ", "(555)", "4041894974608795", "4111 1111 1111 1111",
             "42.144.35.254", "256", ".1", "9", "00", "+", "é", "\U0001F600", "x@y.z"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert personal_spans(text) == plain_scan(text), text


def test_long_runs_are_scanned_in_linear_time():
    assert personal_spans("a" * 2_000_000 + "1" * 100_000) == []


def test_terms_that_give_an_entity_away(spark):
    """One name always stands next to one address, in different sentences; common words don't count."""
    rng = random.Random(1)
    common = [f"word{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(common, k=30))) for i in range(400)]
    rows += [(1000 + i, f"{rng.choice(common)} {rng.choice(common)} Zaphod writes from za@mail.example.com {rng.choice(common)}")
             for i in range(6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in find_personal_data(with_row_key(frame)).collect()}
    texts = dict(rows)
    for i in range(1000, 1006):
        marked = {texts[i][s.start:s.end] for s in spans[i]}
        assert marked == {"Zaphod", "writes", "from", "za@mail.example.com"}
    assert not any(spans[i] for i in range(400))
    clean = {r.doc_id: r.text for r in sanitise(frame).collect()}
    assert "[EMAIL]" in clean[1000] and "Zaphod" not in clean[1000] and clean[5] == texts[5]


def test_entities_seen_once_or_twice(spark):
    """A name beside a rare address is covered; common words and a one-off word far from it stay."""
    rng = random.Random(2)
    common = [f"word{i}" for i in range(40)]

    def words(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(i, words(60)) for i in range(400)]
    rows += [(1000, f"serendipity {words(30)} Quimby qu@mail.example.com {words(9)}")]
    rows += [(1001 + i, f"{words(9)} Slartibart sl@mail.example.com {words(9)}") for i in range(2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    marked = {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.spans}
              for r in find_personal_data(with_row_key(frame)).collect() if r.spans}
    assert marked == {1000: {"Quimby", "qu@mail.example.com"}, 1001: {"Slartibart", "sl@mail.example.com"},
                      1002: {"Slartibart", "sl@mail.example.com"}}


def test_copies_alone_give_nothing_away(spark):
    rows = [(i, "Contact Trillian at tr@mail.example.com today") for i in range(50)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {len(r.spans) for r in find_personal_data(with_row_key(frame)).collect()} == {1}


def test_copies_dont_hide_what_gives_an_entity_away(spark):
    """A name stands only beside one address, in four contexts, one of them copied to many documents."""
    rows = [(i, f"plain text number{i % 7}") for i in range(1000)]
    rows += [(2000 + i, f"{before} Marvin ma@mail.example.com plain text")
             for i, before in enumerate(["number1", "number2", "number3"] + ["number4"] * 200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.text for r in sanitise(frame).where("doc_id >= 2000").collect()}
    assert clean == {f"number{i}  [EMAIL] plain text" for i in range(1, 5)}


def test_terms_are_marked_throughout_the_text(spark):
    """A name far from the address is found, in all its places; elsewhere the text stays as it is."""
    rng = random.Random(3)
    common = [f"word{i}" for i in range(40)]

    def words(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(i, words(60)) for i in range(400)]
    rows += [(1000 + i, f"{words(5)} Lunkwill {words(30)} lunkwill {words(40)} lu@mail.example.com") for i in range(3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    clean = {r.doc_id: r.text for r in sanitise(frame).collect()}
    for i, text in texts.items():
        assert clean[i] == re.sub("(?i)lunkwill", "", text).replace("lu@mail.example.com", "[EMAIL]")


def test_odd_rows_and_empty_tables(odd_rows, no_documents):
    found = find_personal_data(with_row_key(odd_rows))
    assert [r.spans for r in found.collect()] == [[]] * odd_rows.count()
    assert {tuple(r) for r in sanitise(odd_rows).collect()} == {tuple(r) for r in odd_rows.collect()}
    assert find_personal_data(with_row_key(no_documents)).count() == 0


def test_repeated_rows_meet_their_terms_once_each(spark):
    """Addresses and names are made up."""
    texts = ["anna writes to a@b.org on mondays", "berta writes to a@b.org too", "c@d.org alone"]
    once = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")

    def pairs(documents):
        found = disclosure.detect(with_row_key(documents))
        entities = found.select(F.explode("entities.entity").alias("entity")).groupBy("entity").agg(
            F.lit(2).alias("with_entity"))
        return sorted((r.term, r.near) for r in disclosure.entity_terms(found, entities).collect())

    assert pairs(once.unionByName(once)) == sorted(2 * pairs(once))


def test_pages_with_thousands_of_addresses_keep_the_terms_beside_each(spark):
    """Addresses and names are made up."""
    page = " ".join(f"name{i} user{i}@mail{i}.org likes it" for i in range(3000))
    found = disclosure.detect(with_row_key(spark.createDataFrame([(1, page)], "doc_id long, text string")))
    entities = found.select(F.explode("entities.entity").alias("entity"), F.lit(1).alias("with_entity"))
    terms = disclosure.entity_terms(found, entities).groupBy("entity").agg(F.collect_set("term").alias("terms")).collect()
    assert len(terms) == 3000
    assert all(any(t.startswith("name") for t in r.terms) and len(r.terms) <= 2 * disclosure.NEAR_WORDS for r in terms)
