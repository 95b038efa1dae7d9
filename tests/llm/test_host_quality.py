import re

from cardlake.llm.host_quality import judge_documents, measure, repeated_words, run_host_quality


def repeated_by_brute_force(words):
    covered = set()
    for i in range(len(words) - 2):
        if any(words[j:j + 3] == words[i:i + 3] for j in range(len(words) - 2) if j != i):
            covered |= {i, i + 1, i + 2}
    return len(covered)


def test_metrics_equal_brute_force(spark, small_corpus):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()}
    for r in run_host_quality(spark, small_corpus).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(texts[r.doc_id].count(c) for c in "#*$%&|<>")
        if len(words) < 2_000:
            assert r.n_repeat_words == repeated_by_brute_force(words)
        assert r.base_failed == (len(words) < 50 or 100 * r.n_repeat_words > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_overlapping_repeats():
    for text in ("a a a a", "a b c a b c", "a b a b a b x", "x a b c y a b c a b c", "a b"):
        assert repeated_words(text.split()) == repeated_by_brute_force(text.split())


def test_unicode_blanks_are_part_of_words():
    assert measure("a b c d\x1ce")[0] == 2


def test_hosts_are_judged_with_a_prior(spark):
    """A host full of failures is refused with its good page; one failure on a small host isn't enough."""
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, good if i % 20 == 0 else "too short", "bad") for i in range(100)]
    rows += [(1000 + i, good, f"fine{i % 30}") for i in range(600)] + [(5000, "short", "new"), (5001, good, "new")]
    frame = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in frame.where("kept").collect()}
    assert kept == {1000 + i for i in range(600)} | {5001}


def test_odd_rows_and_empty_tables(odd_rows, no_documents):
    assert judge_documents(odd_rows).count() == odd_rows.count()
    assert judge_documents(no_documents).count() == 0
