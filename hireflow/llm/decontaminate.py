"""Finding benchmark passages inside training documents with a positional index.

The index stores, for every word that a benchmark item uses, each place where a
training document has it. It is written by the tasks that read the documents,
so building it shuffles nothing. A passage is looked up from its rarest words:
their lists of places, each moved back by the word's offset in the passage,
are intersected, and what is left is compared with the document word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.text import table, words_of
from hireflow.sinks.staging import Staged


def passages(items: DataFrame, window: int) -> DataFrame:
    """(passage, words, items): every run of `window` words of `items` (item_id, text),
    or the whole item if it is shorter, with the ids of all items that have it."""
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0))),
                       lambda i: F.slice("words", i + 1, window))
    return (items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
            .select(F.col("item_id").cast("string").alias("item_id"), F.explode(runs).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .select(F.xxhash64("words").alias("passage"), "words", "items"))


def doc_key() -> Column:
    """Joins a document's places to its text again, also where the id is NULL or repeated."""
    return F.xxhash64("doc_id").alias("doc_key")


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(term, doc_key, place) for every occurrence in `docs` of a word of `vocabulary` (word, term)."""
    places = docs.select(doc_key(), F.posexplode(words_of(F.col("text"))).alias("place", "word"))
    return places.join(vocabulary, "word").select("term", "doc_key", "place")


def _starts(index: DataFrame, lookups: DataFrame, rank: int) -> DataFrame:
    """Where passages would start, going by their word of rarity `rank` alone."""
    words = lookups.select("passage", F.col("rarest")[rank]["term"].alias("term"),
                           F.col("rarest")[rank]["offset"].alias("offset"))
    return (index.join(words, "term").where(F.col("place") >= F.col("offset"))
            .select("passage", "doc_key", (F.col("place") - F.col("offset")).alias("start")))


def find_places(index: DataFrame, lookups: DataFrame) -> DataFrame:
    """(passage, doc_key, start) where a passage's two rarest words both stand, as far apart as in the passage."""
    first = _starts(index, lookups, 0)
    second = _starts(index, lookups.where(F.size("rarest") > 1), 1)
    single = lookups.where(F.size("rarest") == 1).select("passage")
    return (first.join(second, ["passage", "doc_key", "start"], "left_semi")
            .unionByName(first.join(single, "passage", "left_semi")).distinct())


def _search(docs: DataFrame, items: DataFrame, window: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The passages of `items`, the index of `docs`, and each passage's words that `docs` has, rarest first."""
    sought = Staged(passages(items, window), "passages")
    vocabulary = Staged(sought.df.select(F.explode("words").alias("word")).distinct()
                        .withColumn("term", F.xxhash64("word")), "vocabulary")
    index = Staged(build_index(docs, vocabulary.df), "positional-index")
    counts = index.df.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    terms = (sought.df.select("passage", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
             .join(vocabulary.df, "word").join(counts, "term")
             .groupBy("passage", "length").agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("rarest")))
    return sought.df, index.df, terms


def _texts_with(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """(doc_id, words, found) of `docs`, with the `places` (doc_key, start, words, items) to look at in each."""
    found = Staged(places.groupBy("doc_key").agg(F.collect_list(F.struct("start", "words", "items")).alias("found")), "places")
    texts = docs.select("doc_id", "text", doc_key()).join(found.df, "doc_key", how)
    return texts.select("doc_id", words_of(F.col("text")).alias("words"), "found")


def reworded_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 2,
                      least_share: float = 0.8) -> DataFrame:
    """Passages of `items` (item_id, text) that stand in `docs` (doc_id, text) in other words or another order.

    A passage is near a place if the words there, as many as it has and `slack`
    more on either side, hold at least `least_share` of its different words,
    but not the passage itself. Returns one row per passage and place: doc_id,
    start (about where it begins), share, words (of the passage) and items
    (ids, as text). NULL and texts without words match nothing; repeated rows
    are each reported. So few words may be missing that one of the rarest must
    be there: only their places are looked at.
    """
    sought, index, terms = _search(docs, items, window)
    different = F.array_distinct(F.transform("rarest", lambda r: r["term"]))
    missing = F.floor(F.col("length") * (1 - least_share) + 1e-9).cast("int")
    first = (terms.withColumn("leading", F.slice(different, F.lit(1), missing + 1))
             .select("passage", F.explode(F.filter("rarest", lambda r: F.array_contains("leading", r["term"]))).alias("r"))
             .select("passage", "r.offset", "r.term"))
    places = (index.join(first, "term")
              .select("passage", "doc_key", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start")).distinct())
    texts = _texts_with(docs, places.join(sought, "passage"), "inner")

    def share(p: Column) -> Column:
        begin = F.greatest(p["start"] - slack, F.lit(0))
        near = F.slice("words", begin + 1, p["start"] - begin + F.size(p["words"]) + slack)
        holds_all = F.exists(F.sequence(F.lit(0), F.lit(2 * slack)), lambda i: F.slice(near, i + 1, F.size(p["words"])) == p["words"])
        return F.when(~holds_all, F.size(F.array_intersect(p["words"], near)) / F.size(F.array_distinct(p["words"])))

    found = F.transform("found", lambda p: F.struct(p["start"].alias("start"), share(p).alias("share"),
                                                    p["words"].alias("words"), F.array_sort(p["items"]).alias("items")))
    return texts.select("doc_id", F.inline(F.filter(found, lambda p: p["share"] >= least_share)))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """What each row of `docs` (doc_id, text) shares with `items` (item_id, text); other columns are ignored.

    A passage is a run of `window` words of an item, or the whole item if it is
    shorter. Returns one row per input row: doc_id, n_words, n_hit (words that
    lie in any passage's occurrence), items (sorted ids, as text, of the items
    with a passage in the document) and places (first word and length of every
    occurrence). Texts without words, NULL among them, hold and match nothing.
    """
    sought, index, terms = _search(docs, items, window)
    # A passage with a word that no document has can't occur: it has fewer words here.
    lookups = Staged(terms.where(F.size("rarest") == F.col("length"))
                     .select("passage", F.slice("rarest", 1, 2).alias("rarest")), "lookups")
    words = _texts_with(docs, find_places(index, lookups.df).join(sought, "passage"), "left")
    exact = F.filter("found", lambda p: F.slice("words", p["start"] + 1, F.size(p["words"])) == p["words"])
    hits = words.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        F.coalesce(exact, F.array().cast(words.schema["found"].dataType)).alias("hits"))
    covered = F.array_distinct(F.flatten(F.transform(
        "hits", lambda p: F.sequence(p["start"], p["start"] + F.size(p["words"]) - 1))))
    return hits.select(
        "doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda p: p["items"])))).alias("items"),
        F.transform("hits", lambda p: F.struct(p["start"].alias("start"), F.size(p["words"]).alias("length"))).alias("places"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how much of it stands in the benchmark."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
