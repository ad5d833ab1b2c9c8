from pyspark.sql import functions as F

from churnscope.llm.decontamination import _hits, drop_contaminated, find_overlaps, tokens
from tests.llm.rows import documents, prose

ITEM, SHORT = prose(3, 40), "Seven lamps, nine ropes: eleven painted doors by morning!"


def test_copies_with_replaced_words_are_found(spark):
    words = ITEM.split()
    replaced = " ".join("changed" if i % 9 == 4 else w for i, w in enumerate(words))
    texts = [
        prose(11, 50) + " " + ITEM + " " + prose(12, 50),
        prose(13, 5000) + " " + replaced.upper() + ".",
        "x " + SHORT.lower().replace(",", ""),
        prose(14, 300),
        None,
        "",
        " ".join(words[:8]),
        " ".join(words[:20]),
    ]
    docs = documents(spark, texts, seed="clash", item_id="clash", words="clash")
    bench = spark.createDataFrame([(1, ITEM), (2, SHORT), (3, None), (4, ""), (5, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_overlaps(docs.union(docs), bench).collect()}
    assert set(found) == {(0, 1), (1, 1), (2, 2), (7, 1)}
    assert (found[0, 1].n_matches, found[0, 1].start) == (40, 50)
    assert found[1, 1].n_matches == sum(i % 9 != 4 for i in range(40))
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert drop_contaminated(docs, bench.limit(0)).count() == len(texts)
    assert find_overlaps(docs.limit(0), bench).count() == 0


def test_large_benchmarks_join_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr("churnscope.llm.decontamination.BROADCAST_TOKENS", 0)
    test_copies_with_replaced_words_are_found(spark)


def test_scattered_words_of_long_items_are_no_overlap(spark):
    """A long item and a long text share one phrase, and every twentieth word
    beyond it."""
    item = [f"i{k}" for k in range(2000)]
    text = [w if k % 20 == 0 or 1000 <= k < 1009 else f"t{k}" for k, w in enumerate(item)]
    copied = text[:505] + item[505:535] + text[535:]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = find_overlaps(documents(spark, [" ".join(text), " ".join(copied)]), bench).collect()
    assert [(r.doc_id, r.n_matches, r.start) for r in found] == [(1, 30, 0)]


def test_short_and_unspaced_items(spark):
    items = ["Who wrote Hamlet?", "What is the capital of Peru?", "Zugzwang", "水の沸点は何度ですか", "中国最长的河流是哪一条它流经多少个省份最后注入哪个海洋"]
    texts = ["then who wrote hamlet, they asked", "what is the capital of Chile", "So what is the capital of Peru", "a zugzwang!", "問題:水の沸点は何度ですか。答え", "请问中国最长的河流是哪一条它流过多少个省份最后注入哪片海洋呢", "中国最长的桥在哪里", "who wrote it"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_overlaps(documents(spark, texts), bench).collect()}
    assert found == {(0, 0), (2, 1), (3, 2), (4, 3), (5, 4)}


def test_randomly_altered_copies_are_found(spark):
    """Three of 12 words are replaced, and the best stretch has the other nine."""
    item = [f"w{k}" for k in range(12)]
    places = [(0, 4, 8), (2, 5, 8), (3, 6, 9), (3, 7, 11)]
    texts = [" ".join("changed" if k in replaced else w for k, w in enumerate(item)) for replaced in places]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in find_overlaps(documents(spark, texts), bench).collect()} == set(range(len(places)))


def test_answers_of_a_few_words_drop_nothing(spark):
    bench = spark.createDataFrame([(1, "Yes"), (2, "in Paris"), (3, "Paris, city of light")], "item_id long, text string")
    docs = documents(spark, ["yes, in Paris", "a text about Paris city of light and rain", "no"])
    assert {(r.doc_id, r.item_id) for r in find_overlaps(docs, bench).collect()} == {(0, 1), (0, 2), (1, 3)}
    assert [r.doc_id for r in drop_contaminated(docs, bench).orderBy("doc_id").collect()] == [0, 2]


def test_items_that_begin_alike(spark, monkeypatch):
    bench = spark.createDataFrame([(i, "Choose the best answer to this: " + prose(i, 12)) for i in range(1000)], "item_id long, text string")
    docs = documents(spark, ["choose the best answer to this " + prose(i, 40) for i in range(2000, 2100)] + [f"x {prose(7, 12)} y"])
    for most in (1_000_000, 0):
        monkeypatch.setattr("churnscope.llm.decontamination.BROADCAST_TOKENS", most)
        assert {(r.doc_id, r.item_id) for r in find_overlaps(docs, bench).collect()} == {(100, 7)}


def test_long_texts_full_of_copies(spark):
    """20,000 words that are one item a thousand times, so every word is a hit."""
    item = prose(3, 20)
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(spark, [" ".join([item] * 1000), "text"])
    assert [r.doc_id for r in drop_contaminated(docs, bench).collect()] == [1]


def test_copies_across_pieces(spark, monkeypatch):
    """Copies that begin or end near the borders of a text's pieces, or before the text."""
    item = prose(3, 30).split()
    starts = [0, 460, 471, 485, 499, 500, 501, 970, 999, 1000]
    texts = [" ".join([f"t{k}" for k in range(start)] + item + ["end"] * 40) for start in starts] + [" ".join(item[10:])]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for most in (1_000_000, 0):
        monkeypatch.setattr("churnscope.llm.decontamination.BROADCAST_TOKENS", most)
        found = {r.doc_id: (r.n_matches, r.start) for r in find_overlaps(documents(spark, texts), bench).collect()}
        assert found == {i: (30, start) for i, start in enumerate(starts)} | {len(starts): (20, -10)}


def test_a_copy_is_compared_once(spark, monkeypatch):
    """A copy shares over a hundred seeds with its item, all for the same place."""
    item = prose(3, 40)
    items = spark.createDataFrame([(1, item)], "item_id long, text string").select("item_id", tokens(F.col("text")).alias("item"), F.lit(40).alias("n_item"))
    for most in (1_000_000, 0):
        monkeypatch.setattr("churnscope.llm.decontamination.BROADCAST_TOKENS", most)
        hits = _hits(documents(spark, [f"one two {item} three", "text"]), items).collect()
        assert [(r.doc_id, r.item_id, r.start, r.beside) for r in hits] == [(0, 1, 2, item.split())]
