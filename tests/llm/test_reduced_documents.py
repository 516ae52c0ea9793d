from feedpulse.llm.suffix_dedup import without_repeated_passages


def test_documents_lose_what_an_earlier_one_has_and_repeated_rows_stay(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [(1, passage, "a"), (2, "own start " + passage, "b"), (2, "own start " + passage, "b"), (3, passage, "c"), (4, None, "d")]
    left = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert left.columns == ["doc_id", "text", "source"]
    assert sorted(map(tuple, left.collect())) == [(1, passage, "a"), (2, "own start ", "b"), (2, "own start ", "b")]


def test_texts_under_one_id_are_reduced_each(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [(1, passage), (2, "own start " + passage), (2, "something else"), (None, "no id")]
    left = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert set(map(tuple, left.collect())) == {(1, passage), (2, "own start "), (2, "something else"), (None, "no id")}
