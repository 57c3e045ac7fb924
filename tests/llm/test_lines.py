from collections import defaultdict

from tripkit.llm.lines import WHITE_SPACE, drop_shared_lines

LONG = "This line was made up and is long enough to be counted. "


def expected(rows, least, keep):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE_SPACE))
    holders = defaultdict(set)
    for number, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(number)
    out = {}
    for number, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders[key(line)]) < least or keep(holders[key(line)]) == number]
        out[number] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_shared_lines_stay_in_one_document(spark):
    texts = [f"own {n}\n{LONG}{'  ' * n}\n{LONG.upper() if n % 2 else LONG}\nshort" for n in range(6)]
    texts += [None, "", LONG + "é", "\n\n", "x" * 39, ("y" * 40 + "\n") * 9, LONG.strip() + " "]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(n, t, "old", n) for n, t in rows], "doc_id bigint, text string, n_lines string, lines bigint").repartition(4)
    for keep, name in ((min, "first"), (max, "last")):
        got = drop_shared_lines(docs, keep=name)
        assert set(got.columns) == {*docs.columns, "n_dropped"}
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected(rows, 5, keep)


def test_a_full_filter_changes_nothing(odd_documents):
    results = [sorted((r.doc_id, r.text, r.n_dropped) for r in drop_shared_lines(odd_documents, 2, filter_bits=bits).collect()) for bits in (1 << 9, 1 << 20)]
    assert results[0] == results[1] and sum(r[2] for r in results[0]) > 0


def test_repeated_ids_and_empty_tables(spark, no_documents):
    docs = spark.createDataFrame([(1, LONG), (1, LONG + "\nmore"), (None, LONG), (2, LONG), (3, LONG)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_dropped) for r in drop_shared_lines(docs).collect()) == [(0, 1), (1, 0), (1, 0), (2, 1), (3, 1)]
    assert drop_shared_lines(no_documents).count() == 0


def test_counts_without_ansi_mode(spark, odd_documents):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert {r.n_dropped for r in drop_shared_lines(odd_documents).collect()} == {0}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
