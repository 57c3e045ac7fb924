from tests.llm.conftest import sentence
from tripkit.llm.decontamination import benchmark_overlaps


def test_leaks_are_found_with_changed_words(spark):
    items = [(1, sentence(11, 30)), (2, sentence(12, 8)), (3, "of the"), (4, None), (5, ""), (6, sentence(13, 200)), (7, sentence(14, 6)), (8, sentence(12, 8))]
    words = items[0][1].split()
    swapped = " ".join("other" if k % 7 == 3 else word for k, word in enumerate(words))
    texts = {
        1: f"{sentence(20, 50)} {items[0][1]} {sentence(21, 50)}", 2: f"{sentence(22, 9)} {swapped.upper()}!", 3: sentence(23, 400),
        4: None, 5: "", 6: items[1][1], 7: " ".join(items[5][1].split()[100:115]), 8: items[6][1].replace(" ", ", "), 9: "of the of the", 10: " ".join(words[:6]),
    }
    docs = spark.createDataFrame([(n, t, "x", 0) for n, t in texts.items()], "doc_id bigint, text string, item string, shift int")
    benchmark = spark.createDataFrame([(n, t, "x") for n, t in items], "item_id int, text string, part string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(docs.union(docs.where("doc_id = 1")), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (6, 2), (6, 8), (7, 6), (8, 7)}
    whole = found[1, 1]
    assert (whole.first_word, whole.n_words, whole.matched_words, whole.item_words) == (50, 30, 30, 30)
    assert found[2, 1].matched_words >= 24 and found[2, 1].first_word == 9


def test_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, f"{sentence(20, 50)} {sentence(11, 30)}"), (2, sentence(21, 50))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(None, sentence(11, 30)), (2, sentence(12, 30))], "item_id int, text string")
    assert [(r.doc_id, r.item_id, r.matched_words) for r in benchmark_overlaps(docs, benchmark).collect()] == [(1, None, 30)]


def test_empty_tables(spark, no_documents, odd_documents):
    items = spark.createDataFrame([(1, sentence(11, 30))], "item_id int, text string")
    assert benchmark_overlaps(no_documents, items).count() == 0
    assert benchmark_overlaps(odd_documents, items.limit(0)).count() == 0
