from churnscope.llm.quality_model import score_documents
from tests.llm.rows import documents, prose


def test_scores_separate_held_back_documents(spark):
    texts = [prose(i, 80) if i % 3 else prose(i, 80).upper().replace(" ", "!! ") for i in range(240)]
    docs = documents(spark, texts + [None, "", "short"], length="clash", label="clash")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(160, None), (999, 1)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in score_documents(docs, labels).collect()}
    assert len(rows) == 243 and all(0 <= r.score <= 1 for r in rows.values())
    assert sum(rows[i].kept == (i % 3 > 0) for i in range(160, 240)) >= 76


def test_too_few_labels_keep_everything(spark):
    docs = documents(spark, ["some text", None])
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert [(r.score, r.kept) for r in score_documents(docs, labels).collect()] == [(None, True)] * 2
    assert score_documents(docs.limit(0), labels).count() == 0
