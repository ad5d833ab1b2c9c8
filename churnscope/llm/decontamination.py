"""Benchmark decontamination with spaced seeds.

A seed mask fixes some token positions of a short window and ignores the
others, so a passage with replaced words still shares seeds with the benchmark
item it was copied from.  Every seed of the training texts is looked up among
the seeds of the benchmark; around each hit the two texts are laid side by side
and the equal words of their best common stretch counted.

Texts are handled in pieces that overlap by the longest item, and a hit carries
only the words it is compared with.  Hits of one passage are merged before the
words are compared, so a text full of copies needs little more memory than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.texts import read_texts, split_words

#: Seed masks: 1 compares the token at that offset, 0 ignores it.  With words
#: replaced at random, nearly every copy that still counts as an overlap keeps a seed
#: of one of them.
MASKS = ("1111", "11011", "101011", "1100101")

#: Equal words that make an overlap, or three quarters of a shorter item.
#: Characters of scripts without spaces count half.
MIN_MATCHES = 12

#: Items with fewer tokens must stand in a text unchanged.
VERBATIM_BELOW = 8

#: Items with fewer tokens ("Yes", "in Paris") are found, but are no reason to
#: drop a text: they stand in too many that have nothing to do with them.
LEAST_DROPPED = 4

#: Most benchmark tokens whose seeds are broadcast (some 100 MB); larger
#: benchmarks are joined by a shuffle of the seeds.
BROADCAST_TOKENS = 1_000_000

#: Words whose seeds are looked up at once, or those of the longest item if it has more.
PIECE = 500

#: Between tokens: anything but letters, digits and combining marks.
BREAKS = r"[^\p{L}\p{N}\p{M}]+"

#: Letters of scripts that put no spaces between words, with their marks.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}&&\p{L}]\p{M}*"


def tokens(text: Column) -> Column:
    """Lower-case words without punctuation; single characters in scripts
    without spaces."""
    apart = F.when(F.octet_length(text) > F.char_length(text), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return split_words(F.lower(apart), BREAKS)


def _needed(item: Column) -> Column:
    """Equal tokens that make an overlap with an item."""
    size = F.size(item)
    unspaced = F.size(F.filter(item, lambda w: w.rlike(UNSPACED)))
    enough = F.when(unspaced * 2 > size, 2 * MIN_MATCHES).otherwise(MIN_MATCHES)
    return F.when(size < VERBATIM_BELOW, size).otherwise(F.least(enough, F.ceil(size * 0.75)))


def _seeds(words: Column, whole: list[int], only_whole: bool = False, most: int | None = None) -> Column:
    """Hashes of every full window under each mask, or of the first ``most``,
    one array per mask.

    Items shorter than every mask are hashed as a ``whole``: these are their
    lengths, and texts have a hash of every window of such a length."""
    masks = [*MASKS, *("1" * length for length in whole)]

    def under(number: int, mask: str) -> Column:
        offsets = [k for k, fixed in enumerate(mask) if fixed == "1"]
        full = F.greatest(F.size(words) - (len(mask) - 1), F.lit(0))
        windows = F.slice(words, 1, full if most is None else F.least(full, F.lit(most)))
        seeds = F.transform(windows, lambda w, i: F.xxhash64(F.lit(number), w, *[F.get(words, i + k) for k in offsets[1:]]))
        return F.when(F.size(words) == len(mask), seeds) if only_whole and number >= len(MASKS) else seeds

    return F.array(*[under(number, mask) for number, mask in enumerate(masks)])


def _pieces(docs: DataFrame, size: int, margin: int) -> DataFrame:
    """The texts in pieces of ``size`` words: ``doc_id``, ``place`` (the number of
    the piece's first word, from 0), ``words`` from there on, enough for every
    window that begins in the piece, and ``around``, the piece with ``margin``
    words on either side."""
    texts = docs.where("doc_id is not null").select("doc_id", tokens(F.col("text")).alias("text"))
    places = F.when(F.size("text") > 0, F.sequence(F.lit(0), F.size("text") - 1, F.lit(size)))
    before = F.least(F.col("place"), F.lit(margin))
    part = lambda start, length: F.slice("text", start + 1, length)
    return texts.select("doc_id", "text", F.explode(places).alias("place")).select(
        "doc_id",
        "place",
        part(F.col("place"), size + max(map(len, MASKS)) - 1).alias("words"),
        part(F.col("place") - before, before + size + margin).alias("around"),
    )


def _stretch(same: Column) -> Column:
    """Equal words in the best stretch of an alignment, given which words are
    equal.

    Equal words add one to a stretch's score and others take one off; a stretch
    ends where its score falls to zero.  So up to half of a passage's words may
    be replaced, but words that two long texts happen to share at scattered
    places don't add up.
    """
    zero = [F.lit(0).alias(name) for name in ("score", "equal", "peak", "best")]

    def step(acc: Column, equal: Column) -> Column:
        score = F.greatest(acc["score"] + F.when(equal, 1).otherwise(-1), F.lit(0))
        run = F.when(score > 0, acc["equal"] + F.when(equal, 1).otherwise(0)).otherwise(0)
        return F.struct(
            score.alias("score"),
            run.alias("equal"),
            F.greatest(acc["peak"], score).alias("peak"),
            F.when(score > acc["peak"], run).otherwise(acc["best"]).alias("best"),
        )

    return F.aggregate(same, F.struct(*zero), step, lambda acc: acc["best"])


def _hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where items may stand in texts: ``doc_id``, ``start``, ``beside`` (the text's
    words there) and the item's columns, once however many seeds agree."""
    short = F.when(F.col("n_item") < min(map(len, MASKS)), F.col("n_item"))
    n_tokens, longest, whole = items.agg(F.sum("n_item"), F.max("n_item"), F.sort_array(F.collect_set(short))).first()
    n_tokens, longest = n_tokens or 0, longest or 0
    exploded = lambda df, seeds, *keep: df.select(*keep, F.posexplode(seeds).alias("mask", "hashes")).select(*keep, F.posexplode("hashes").alias("at", "seed"))
    seeds = exploded(items, _seeds(F.col("item"), whole, only_whole=True), "item_id", "n_item")
    seeds = seeds.select("seed", "item_id", "n_item", F.col("at").alias("item_at")).distinct()
    size = max(PIECE, longest)
    pieces = _pieces(docs, size, longest)
    looked_up = _seeds(F.col("words"), whole, most=size)
    start = F.col("place") + F.col("at") - F.col("item_at")
    # The text's words beside the item's, from the text's first word on if the item would begin before it.
    first = F.greatest(F.col("start"), F.lit(0)) - F.greatest(F.col("place") - longest, F.lit(0))
    beside = F.slice("around", first + 1, F.col("n_item")).alias("beside")
    if n_tokens <= BROADCAST_TOKENS:
        seen = exploded(pieces, looked_up, "doc_id", "place", "around").join(F.broadcast(seeds), "seed")
        # The aggregate takes up hits as they are found and can spill them.
        hits = seen.withColumn("start", start).select("doc_id", "item_id", "start", beside).distinct().join(F.broadcast(items), "item_id")
    else:
        # Only seeds are shuffled; pieces are then joined to the places hit.
        seen = exploded(pieces, looked_up, "doc_id", "place").join(seeds, "seed")
        places = seen.select("doc_id", "place", "item_id", "n_item", start.alias("start")).distinct()
        hits = places.join(pieces, ["doc_id", "place"]).select("doc_id", "item_id", "start", beside).join(items, "item_id")
    return hits


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    Returns ``doc_id``, ``item_id``, ``n_matches`` (equal words of the best
    stretch), ``n_item`` (words of the item) and ``start`` (the word of the
    document, from 0, where the item would begin).  An alignment counts with
    :data:`MIN_MATCHES` equal words, or three quarters of an item with fewer
    than 16.  Items of fewer than :data:`VERBATIM_BELOW` words count where they
    stand unchanged, so an item of one word is in every text that has the word.
    In scripts without spaces each character is a word here, and twice as many
    make an overlap.  Null texts share nothing; repeated rows give one pair; rows without ``doc_id`` are left out.
    Columns besides ``doc_id``, ``item_id`` and ``text`` are ignored.
    """
    items = benchmark.select("item_id", tokens(F.col("text")).alias("item")).where(F.size("item") > 0)
    items = items.withColumns({"needed": _needed(F.col("item")), "n_item": F.size("item")})
    hits = _hits(docs, items)
    same = F.transform("item", lambda w, k: F.coalesce(w == F.get(F.col("beside"), k + F.least(F.col("start"), F.lit(0))), F.lit(False)))
    found = (
        hits.select("doc_id", "item_id", "start", "needed", "n_item", same.alias("same"))
        .where(F.size(F.filter("same", lambda equal: equal)) >= F.col("needed"))
        .select("doc_id", "item_id", "start", "needed", "n_item", _stretch(F.col("same")).alias("n_matches"))
        .where(F.col("n_matches") >= F.col("needed"))
    )
    best = F.max_by(F.struct("n_matches", "n_item", "start"), F.struct("n_matches", -F.col("start")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage of at least :data:`LEAST_DROPPED`
    words with the benchmark.

    Rows without ``doc_id`` can't be matched to their findings and stay.
    """
    leaked = find_overlaps(docs, benchmark).where(F.col("n_item") >= LEAST_DROPPED).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the item."""
    return find_overlaps(read_texts(spark, data_dir), read_texts(spark, data_dir, "benchmark"))
