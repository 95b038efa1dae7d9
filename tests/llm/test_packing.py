import os
import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.packing import pack_documents, pack_pieces, plan_sequences, token_pieces


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=120))
def test_plan_uses_every_length_and_never_overfills(lengths):
    plan = plan_sequences(dict(Counter(lengths)), 64)
    used = Counter()
    for times, parts in plan:
        assert times > 0 and sum(parts) <= 64
        used.update({n: times * k for n, k in Counter(parts).items()})
    assert used == Counter(lengths)


def test_plan_is_close_to_the_fewest_sequences():
    rng = random.Random(1)
    lengths = [min(2048, max(1, int(rng.lognormvariate(6, 1)))) for _ in range(50_000)]
    sequences = sum(times for times, _ in plan_sequences(dict(Counter(lengths))))
    assert sequences <= 1.001 * -(-sum(lengths) // 2048)


def test_pieces_match_the_tokenizer_and_lie_without_gaps(spark, small_corpus):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = spark.read.parquet(f"{small_corpus}/documents.parquet")
    pieces = pack_documents(documents).collect()
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for row in documents.collect():
        ids = np.array([*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted(by_document.pop(row.doc_id), key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(len(own))) and all(p.length == 2048 for p in own[1:])
        assert sum(p.length for p in own) == len(ids)
        for p in own:
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    assert not by_document
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048


def test_odd_rows_and_empty_tables(odd_rows, no_documents):
    pieces = pack_documents(odd_rows).collect()
    assert Counter(p.doc_id for p in pieces if p.piece == 0) == Counter([1, None, 2, 3, 4, 4, 5, 6])
    assert {p.length for p in pieces if p.doc_id in (1, 2)} == {1}
    assert pack_documents(no_documents).count() == 0


def test_ids_can_be_kept_and_special_text_is_one_id(spark):
    rows = spark.createDataFrame([(1, "a<|endoftext|>b")], "doc_id long, text string")
    piece = pack_pieces(token_pieces(rows, with_ids=True)).first()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [64, 50256, 65, 0]


def test_very_long_runs_of_blanks_have_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, " \n\t\r" * 500_000 + "<|endoftext|>", " " * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {}
    for p in token_pieces(rows, with_ids=True).orderBy("doc_id", "piece").collect():
        found[p.doc_id] = found.get(p.doc_id, b"") + p.ids
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
