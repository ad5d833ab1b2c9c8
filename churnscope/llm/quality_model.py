"""A quality classifier by co-training two views of a document.

One view sees the text (how it repeats, shouts or is full of symbols), the
other only what is known about it (source, language, length).  Each round, each
view labels the unlabelled documents it is sure of, and the other learns from
them.  In the end both are calibrated on held-back labels and combined.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.quality_rules import measure
from churnscope.llm.texts import read_texts
from churnscope.session import stored_copy

#: Most labelled and most unlabelled documents used for fitting, drawn by hash.
FIT_DOCS = 20_000

ROUNDS = 2

#: How sure a view must be to label a document for the other.
SURE = 0.95

#: Buckets that source and language are hashed into.
BUCKETS = 256


def _views(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the vectors ``text_view`` and ``page_view``."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    text = F.array(
        F.log1p("n_words"),
        F.least(per("n_symbols", "n_words"), F.lit(3.0)),
        F.least(per("word_chars", "n_words"), F.lit(30.0)),
        per("n_capitals", "word_chars"),
        per("n_dup_lines", "n_lines"),
        per("n_repeat_words", "n_words"),
        F.log(per("n_distinct_words", "n_words") + 0.01),
    )
    known = docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"))
    measured = measure(known, "source", "lang").select(
        "doc_id", array_to_vector(text.cast("array<double>")).alias("text_view"), "source", "lang", F.log1p(F.col("word_chars")).alias("length")
    )
    hasher = FeatureHasher(inputCols=["source", "lang", "length"], outputCol="page_view", numFeatures=BUCKETS)
    return hasher.transform(measured).select("doc_id", "text_view", "page_view")


def _draw(rows: DataFrame, n: int) -> DataFrame:
    """About ``n`` rows at most, chosen by a hash of the id."""
    share = min(1.0, n / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def _chance(column: str = "probability") -> Column:
    return vector_to_array(column)[1]


def _train(rows: DataFrame, view: str):
    return LogisticRegression(featuresCol=view, regParam=0.001, maxIter=50).fit(rows)


def _sure_labels(model, pool: DataFrame) -> DataFrame:
    """The pool documents that a view is sure of, with its labels."""
    scored = model.transform(pool).withColumn("label", (_chance() >= 0.5).cast("double"))
    return scored.where(F.greatest(_chance(), 1 - _chance()) >= SURE).select("doc_id", "text_view", "page_view", "label")


def co_train(labelled: DataFrame, pool: DataFrame) -> list:
    """Fits both views on ``label`` and on each other's confident labels of
    the pool, then a combination of their log-odds on held-back labels."""
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    own = labelled.where(~held)
    text, page = _train(own, "text_view"), _train(own, "page_view")
    for _ in range(ROUNDS):
        from_text, from_page = _sure_labels(text, pool), _sure_labels(page, pool)
        text, page = _train(own.unionByName(from_page), "text_view"), _train(own.unionByName(from_text), "page_view")
    both = LogisticRegression(featuresCol="log_odds", regParam=0.001).fit(_log_odds(labelled.where(held), text, page))
    return [text, page, both]


def _log_odds(rows: DataFrame, text, page) -> DataFrame:
    """``log_odds``: what each view makes of the rows."""
    seen = lambda df, name: df.withColumn(name, vector_to_array("rawPrediction")[1]).drop("rawPrediction", "probability", "prediction")
    rows = seen(page.transform(seen(text.transform(rows), "by_text")), "by_page")
    clipped = [F.greatest(F.least(F.col(name), F.lit(20.0)), F.lit(-20.0)) for name in ("by_text", "by_page")]
    return rows.withColumn("log_odds", array_to_vector(F.array(*clipped)))


def score_documents(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """``doc_id``, ``score`` (calibrated chance of good quality, 0 to 1) and
    ``kept`` (a score of one half or more).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are
    ignored.  Every document is scored on its whole text; null texts count as
    empty, repeated rows are scored each.  With fewer than ten labels of either
    kind nothing can be learned: scores are null and all documents are kept.
    """
    views = stored_copy(_views(docs), "views")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    marked = stored_copy(_draw(views.join(known, "doc_id"), fit_docs), "labelled")
    counts = marked.groupBy("label").count().collect()
    if len(counts) < 2 or min(row["count"] for row in counts) < 10:
        return views.select("doc_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"))
    pool = stored_copy(_draw(views.join(known, "doc_id", "left_anti"), fit_docs), "pool")
    text, page, both = co_train(marked, pool)
    scored = both.transform(_log_odds(views, text, page))
    return scored.select("doc_id", _chance().alias("score"), (_chance() >= 0.5).alias("kept"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return score_documents(read_texts(spark, data_dir), read_texts(spark, data_dir, "labels"))
