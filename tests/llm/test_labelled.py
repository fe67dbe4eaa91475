"""Samples of labelled documents."""

from eventlens.llm import labelled


def test_other_columns_may_have_the_name_of_the_label(spark):
    documents = spark.createDataFrame(
        [(1, "one", 7, "x"), (2, None, 7, "x"), (3, "three", 7, "x")], "doc_id long, text string, label int, _id string"
    )
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, None), (4, 1)], "doc_id long, toxic int")
    found = labelled.sample(documents, labels, "toxic", 10).collect()
    assert sorted(map(tuple, found)) == [(1, "one", 0), (2, "", 1)]
