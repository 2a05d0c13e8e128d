"""The stages of the corpus pipeline on small documents made up for the tests."""

from corpus_pipeline import drop_toxic, drop_unknown_language, keep_one_of_each_group

from metafold.llm.storage import read_rows

DOC = "doc_id long, text string, lang string, source string"


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "A clean text.", None, None), (None, "Ein anderer Text.", None, "a"), (3, None, None, None), (4, "12 -- 5", None, "a")]
    kept = drop_unknown_language(spark, spark.createDataFrame(rows, DOC), "")
    assert sorted(r.text for r in kept.collect()) == ["A clean text.", "Ein anderer Text."]


def test_repeated_and_missing_ids_are_decided_row_by_row(spark, small):
    text = "one two three four five six seven eight"
    rows = [(7, text, None, None), (7, text, None, None), (None, text, None, None), (None, text, None, None),
            (7, "Another text with the same id as the others has.", None, None)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, DOC), "")
    assert sorted(r.text for r in kept.collect()) == [rows[4][1], text]

    docs = read_rows(spark, small, "documents")
    dropped = docs.join(drop_toxic(spark, docs, small), "doc_id", "left_anti").select("text").limit(1).collect()[0].text
    # Rows without an id and a clean text that shares its id with a toxic one.
    added = spark.createDataFrame([(None, dropped), (-5, dropped), (-5, "A clean text.")], "doc_id long, text string")
    left = drop_toxic(spark, docs.unionByName(added, allowMissingColumns=True), small).where("doc_id is null or doc_id = -5")
    assert [r.text for r in left.collect()] == ["A clean text."]


def test_own_column_named_like_the_row_numbers_is_left_alone(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, text, None), (2, text, None), (3, "Another text.", None)],
                                 "doc_id long, text string, row_number long")
    once = keep_one_of_each_group(spark, docs, "")
    twice = keep_one_of_each_group(spark, once, "")
    assert [r.doc_id for r in twice.orderBy("doc_id").collect()] == [1, 3] and once.columns == twice.columns
