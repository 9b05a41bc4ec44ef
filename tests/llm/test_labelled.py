"""Training on labelled documents. All texts are made up."""

import os

from rowtide.llm.labelled import labelled_sample, learnt


def test_training_runs_in_a_task_on_the_same_sample(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60, 3)], "doc_id long, toxic int")

    def train(texts, known):
        return os.getpid(), texts.to_pylist(), known.to_pylist()

    process, *sample = learnt(docs, labels, "toxic", 10, train)
    assert process != os.getpid()
    assert sample == [x.to_pylist() for x in labelled_sample(docs, labels, "toxic", 10)] and sample[0]
    assert learnt(docs, labels.limit(0), "toxic", 10, train)[1:] == ([], [])
