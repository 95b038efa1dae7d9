import hashlib
import re

import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.fill_in_middle import (
    FramedText, fill_in_middle, frame_documents, pack, rearranged_texts, run_fill_in_middle, text_of, with_digests,
)

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly_rearranged(doc_id, text):
    """(units, form, prefix length, middle length, output), all on the whole text."""
    text = text or ""
    units = UNITS.findall(text)
    draw = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draw[n:n + 8], 16) for n in (0, 8, 16, 24))
    cuts = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:cuts[0]], units[cuts[0]:cuts[1]], units[cuts[1]:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=200, deadline=None)
@given(st.text("ab \n é", min_size=1, max_size=60), st.data())
def test_cuts_lie_before_their_units(text, data):
    units = UNITS.findall(text)
    size = data.draw(st.integers(1, 5))
    frames, chars = [], 0
    for at in range(0, len(units), size):
        part = "".join(units[at:at + size])
        frames.append({"units": at, "chars": chars, "data": pack(part)})
        chars += len(part)
    framed = FramedText(frames, len(units))
    start, end = sorted((data.draw(st.integers(0, len(units))), data.draw(st.integers(0, len(units)))))
    cuts = framed.position(start), framed.position(end)
    assert text_of(framed.between(*cuts)) == "".join(units[start:end])
    assert [framed.chars(cut) for cut in cuts] == [len("".join(units[:n])) for n in (start, end)]


def test_output_equals_the_text_rearranged_as_a_whole(spark, small_corpus):
    documents = spark.read.parquet(f"{small_corpus}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    odd = ["", None, " ", "\n one", "one \t", "holds <S> itself", "é " * 5000, "x" * 100_000, " " * 300_000 + "x ", "<P"]
    texts |= {-1 - 20 * n - k: text for n, text in enumerate(odd) for k in range(20)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    forms = set()
    for size in (1024, 7):
        rearranged = fill_in_middle(frame_documents(rows.where("doc_id % 3 = 0") if size == 7 else rows, size))
        digests = {r.doc_id: r for r in with_digests(rearranged).collect()}
        for r in rearranged_texts(rearranged).collect():
            expected = plainly_rearranged(r.doc_id, texts[r.doc_id])
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected
            sums = [hashlib.sha256(text.encode()).hexdigest() for text in (r.output, texts[r.doc_id] or "")]
            assert [digests[r.doc_id].output_sha256, digests[r.doc_id].restored_sha256] == sums
            forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_frames_join_to_one_stream(spark):
    rows = spark.createDataFrame([(n, "one two three four five") for n in range(20)], "doc_id long, text string")
    rearranged = fill_in_middle(frame_documents(rows, 2))
    texts = {r.doc_id: r.output for r in rearranged_texts(rearranged).collect()}
    for r in rearranged.collect():
        stream = zstandard.ZstdDecompressor().stream_reader(b"".join(r.output), read_across_frames=True)
        assert stream.read().decode() == texts[r.doc_id]


def test_odd_rows_and_empty_tables(spark, small_corpus, odd_rows, no_documents):
    rows = with_digests(fill_in_middle(frame_documents(odd_rows))).collect()
    assert len(rows) == odd_rows.count()
    assert {(r.n, r.form) for r in rows if r.doc_id in (1, 2)} == {(0, "plain")}
    assert fill_in_middle(frame_documents(no_documents)).count() == 0
    assert run_fill_in_middle(spark, small_corpus).columns == [
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
