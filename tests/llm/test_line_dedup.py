from cardlake.llm.line_dedup import boilerplate_lines, remove_boilerplate, text_lines
from cardlake.llm.shared import with_row_key


def expected(rows, min_sites):
    sites, first = {}, {}
    for i, text, site in rows:
        for pos, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\r"):
                sites.setdefault(line.strip(" \t\r"), set()).add(site)
                first.setdefault(line.strip(" \t\r"), (i, pos))
    out = {}
    for i, text, _ in rows:
        kept = [line for pos, line in enumerate((text or "").split("\n"))
                if len(sites.get(line.strip(" \t\r"), ())) < min_sites or first[line.strip(" \t\r")] == (i, pos)]
        out[i] = "\n".join(kept)
    return out


def test_equals_exact_counting(spark):
    rows = []
    for i in range(900):
        shared = [f"seen on {n} sites" for n in (2, 4, 5, 6, 9, 60) if i % 60 < n]
        rows.append((i, "\n".join([f"own line {i}", "", *shared, f"  seen on {60} sites\t", f"end {i}"]), f"site{i % 60}"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    for min_sites in (5, 50):
        got = {r.doc_id: r.text for r in remove_boilerplate(frame, min_sites=min_sites).collect()}
        assert got == expected(rows, min_sites)


def test_many_sites_are_estimated_and_counted_near_the_limit(spark):
    """990 sites lie within the sketch's error of a limit of 1,000 and must be told apart exactly."""
    rows = [(i, "\n".join(["on 1200"] + ["on 1000"] * (i < 1000) + ["on 990"] * (i < 990)), f"s{i}") for i in range(1200)]
    lines = text_lines(with_row_key(spark.createDataFrame(rows, "doc_id long, text string, source string")), "source")
    assert boilerplate_lines(lines, 1000).count() == 2


def test_odd_rows_and_empty_tables(odd_rows, no_documents):
    cleaned = remove_boilerplate(odd_rows, min_sites=1).drop("removed_lines")
    assert cleaned.columns == odd_rows.columns
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, odd_rows.collect()))
    assert remove_boilerplate(no_documents).count() == 0
