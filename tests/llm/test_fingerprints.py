"""How the fingerprints of texts and of their edited copies are made, on texts made up for the test."""

from storefront.llm import fingerprints


def test_no_task_needs_several_python_workers_at_once(spark):
    docs = spark.createDataFrame([(i, f"paragraph {i}\nof some words" * 3) for i in range(8)], "doc_id long, text string")
    found = fingerprints.compare_with_edits(docs)
    stages = found._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert max(stage.count("MapInArrow") + stage.count("ArrowEvalPython") for stage in stages) == 1
    assert found.where("near_edited between 0 and 1 and near_next between 0 and 1").count() == 8


def test_shifted_fingerprints_come_back_whole():
    found = fingerprints.fingerprints(["a few words of a text", "", "other words\n" * 400])
    assert [fingerprints.shifted(fingerprints.shifted(x, 128), -128) for x in found] == found
