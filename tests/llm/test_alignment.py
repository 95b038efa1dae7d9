import hashlib
import os
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.alignment import align_documents, aligned_stretches, frequent_from, run_token_alignment, score_links


def groups_by_common_ends(a, b):
    """Every group found by comparing all ends."""
    common = sorted(set(a) & set(b))
    groups, i, j = [], 0, 0
    for end in common:
        p, q = a.index(end) + 1, b.index(end) + 1
        groups.append((i, p, j, q))
        i, j = p, q
    return groups


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(61, 64))
def test_stretches_are_the_groups_between_common_ends(a, b, last):
    a, b = sorted(a | {last}), sorted(b | {last})
    found = []
    for i, p, j, q in aligned_stretches(a, b):
        if a[i] == b[j]:
            assert a[i:p] == b[j:q]
            found += [(i + k, i + k + 1, j + k, j + k + 1) for k in range(p - i)]
        else:
            found.append((i, p, j, q))
    assert found == groups_by_common_ends(a, b)


def plain_alignment(texts):
    """(groups, links) of every text by the vocabularies' own readers and all common ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level alphabet: printable bytes stand for themselves, the others for characters from 256 on.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in own)}

    def second_token(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [second_token(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            yield [], [], Counter(), ""
            continue
        ends = [[sum(map(len, side[:n + 1])) for n in range(len(side))] for side in (a_bytes, b_bytes)]
        groups = [(a[i:p], b[j:q]) for i, p, j, q in groups_by_common_ends(*ends)]
        links = Counter((x, y) for own, other in groups for x in own for y in other)
        written = ";".join(",".join(map(str, own)) + "|" + ",".join(map(str, other)) for own, other in groups)
        yield a, b, links, written


TEXTS = ["the cat sat", "the cat sat", " two  blanks\n\tand tabs ", "Überraschung für größere Wörter", None, "",
         "▁ is not a blank", "<s> and <|endoftext|> are text", "你好 \U0001F600\U0001F600 mixed ünïcode", "=" * 300,
         "the theatre, the cathedral", "a\x00b\r\n", "==" + " = " * 40 + "=" * 77]


def test_scores_equal_a_plain_count(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    expected = list(plain_alignment(TEXTS))
    documents = Counter(link for _, _, links, _ in expected for link in links)
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    aligned = align_documents(rows, with_groups=True)
    for frequent in (500_000, 3):
        got = {r.doc_id: r for r in score_links(aligned, frequent).collect()}
        assert len(got) == len(TEXTS)
        for i, (a, b, links, written) in enumerate(expected):
            row = got[i]
            assert (row.n_a, row.n_b, row.groups) == (len(a), len(b), written)
            assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if a else "")
            assert row.n_groups == (written.count(";") + 1 if a else 0)
            assert row.n_links == sum(links.values())
            assert row.n_best == sum(n for link, n in links.items() if documents[link] == highest[link[0]])
            assert row.count_sum == sum(n * documents[link] for link, n in links.items())


def test_frequent_links_stay_within_the_bound(spark):
    counts = spark.createDataFrame([(n,) for n in [1] * 50 + [2, 3, 3, 9, 17]], "n long")
    for bound in (100, 54, 10, 4, 2, 1, 0):
        limit = frequent_from(counts, bound)
        assert counts.where(counts.n >= limit).count() <= bound


def test_odd_rows_and_empty_tables(odd_rows, no_documents):
    rows = score_links(align_documents(odd_rows)).collect()
    assert len(rows) == odd_rows.count()
    assert {(r.n_a, r.n_links, r.groups_sha256) for r in rows if r.doc_id in (1, 2)} == {(0, 0, "")}
    assert score_links(align_documents(no_documents)).count() == 0


def test_whole_table(spark, small_corpus):
    rows = run_token_alignment(spark, small_corpus).collect()
    assert len(rows) == spark.read.parquet(f"{small_corpus}/documents.parquet").count()
    assert all(r.n_best <= r.n_links <= r.count_sum for r in rows)
