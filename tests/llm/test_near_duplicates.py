import random
from collections import defaultdict

from cardlake.llm import near_duplicates
from cardlake.llm.near_duplicates import drop_near_duplicates, least_matches, near_duplicate_classes


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def made_up_corpus():
    """Groups of near copies of different closeness, exact copies, and unrelated texts."""
    rng = random.Random(11)
    texts = []
    for group in range(40):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 120, 400]))]
        texts += [" ".join(edited(rng, base, rng.choice([0, 0, 1, 2, 4, 8]))) for _ in range(rng.randint(1, 8))]
    base = [f"w{rng.randrange(3000)}" for _ in range(150)]
    texts += [" ".join(edited(rng, base, rng.randint(1, 3))) for _ in range(90)]
    texts += ["only four words here", "only four words here", "only four words", "", None]
    return list(enumerate(texts))


def by_brute_force(rows):
    sets = {}
    for i, text in rows:
        words = tuple((text or "").split())
        if words:
            sets[i] = {words[k:k + 5] for k in range(max(1, len(words) - 4))}
    links, near = defaultdict(set), {i: i for i, _ in rows}

    def root(i):
        while near[i] != i:
            i = near[i]
        return i
    ids = list(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            common = len(sets[a] & sets[b])
            if common / (len(sets[a]) + len(sets[b]) - common) >= 0.8:
                ra, rb = root(a), root(b)
                near[max(ra, rb)] = min(ra, rb)
                if dict(rows)[a].split() != dict(rows)[b].split():
                    links[a].add(" ".join(dict(rows)[b].split()))
                    links[b].add(" ".join(dict(rows)[a].split()))
    return {i: (root(i) if i in sets else None, len(links[i])) for i, _ in rows}


def test_classes_and_links_equal_brute_force(spark, monkeypatch):
    rows = made_up_corpus()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want = by_brute_force(rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(frame).collect()} == want
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # large groups are dealt out in blocks
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(frame).collect()} == want
    kept = {r.doc_id for r in drop_near_duplicates(frame).collect()}
    assert kept == {i for i, (c, _) in want.items() if c in (i, None)}


def test_pairs_at_the_threshold_are_hardly_ever_dropped():
    """By the tables, a pair of similarity 0.8 survives all looks but for about one in 10,000."""
    rng = random.Random(1)
    lost = 0
    for _ in range(5_000):
        matches = 0
        for n in range(1, 176):
            matches += rng.random() < 0.8
            if n % 25 == 0 and matches < least_matches(n, 0.8, 1e-6):
                lost += 1
                break
    assert lost <= 3


def test_odd_rows_and_empty_tables(odd_rows, no_documents):
    classes = near_duplicate_classes(odd_rows)
    assert classes.count() == odd_rows.count()
    assert {(r.doc_id, r.class_id) for r in classes.collect()} == {
        (None, None), (1, None), (2, None), (3, None), (4, 4), (5, 5), (6, 6)}
    kept = drop_near_duplicates(odd_rows)
    assert kept.count() == odd_rows.count() - 1 and kept.columns == odd_rows.columns
    assert drop_near_duplicates(no_documents).count() == 0
