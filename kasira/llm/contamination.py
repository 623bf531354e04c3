"""Benchmark passages in training documents, found through a positional inverted index.

A test item occurs in a document where ten of its words in a row do (all of its
words, if it has fewer). The search works on postings ``(term, document,
position)`` and never compares a document with an item directly:

1. Count how often each word of the items occurs in the corpus.
2. Take the two rarest words of every ten-word window as its anchors, and post
   the positions of these few words only.
3. Shift each posting by its word's place in the item. Where two anchors of an
   item agree on the shifted position, the item may begin there; where several
   nearly agree, its words stand close together in another order or with gaps.
4. Confirm the exact agreements against the whole texts of those documents.

Frequent words are thus never posted, and a passage copied into a third of all
documents adds one candidate per document. Equal texts are searched once per
row but joined as one. Only built-in functions are used. The tables made from
the items are broadcast while they are small, which is checked; otherwise the
same joins shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasira.llm.tables import small, unused
from kasira.session import shared_root

WINDOW = 10
NEAR_WORDS = 20      # how far apart shifted positions may lie for a loose match
BROADCAST_WORDS = 2_000_000   # of all items together; beyond it they are shuffled

# Separators with A-Z taken out: words are cut first and folded afterwards.
_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _folded(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _terms(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per word with its position; A-Z are lowered, other letters are left alone."""
    word = F.col("word")
    ascii_only = F.octet_length(word) == F.char_length(word)
    return texts.select(*keep, F.posexplode(F.split("text", _BREAK)).alias("pos", "word")).where("word != ''").select(
        *keep, "pos", F.when(ascii_only, F.lower(word)).otherwise(_folded(word)).alias("term"))


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(item, words, ids)``: every distinct word sequence with the ids of the items that have it."""
    words = F.array_remove(F.split(_folded(F.col(text_col)), _BREAK), "")
    return benchmark.select(F.col(id_col).cast("string").alias("id"), words.alias("words")).where(
        F.size("words") > 0).groupBy("words").agg(F.collect_set("id").alias("ids")).select(
        F.xxhash64("words").alias("item"), "words", "ids")


def _anchors(items: DataFrame, texts: DataFrame) -> DataFrame:
    """``(term, item, place)``: the two rarest words of every window of every item."""
    placed = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("place", "term"))
    vocabulary = small(placed.select("term").distinct())
    counts = _terms(texts).join(vocabulary, "term").groupBy("term").agg(F.count(F.lit(1)).alias("occurs"))
    first = F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - (WINDOW - 1)),
                                 F.least(F.col("place"), F.greatest(F.lit(0), F.col("n") - WINDOW))))
    windows = placed.join(counts, "term").select("item", "term", "place", "occurs", first.alias("window"))
    rarest = windows.groupBy("item", "window").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("occurs", "place", "term"))), 1, 2).alias("a"))
    return rarest.select("item", F.explode("a").alias("a")).select("a.term", "item", "a.place").distinct()


def item_postings(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(node, item, place, shift)``: anchors found in documents, shifted to where the item would begin."""
    anchors = small(_anchors(items, docs))
    return _terms(docs, "node").join(anchors, "term").select(
        "node", "item", "place", (F.col("pos") - F.col("place")).alias("shift"))


def _confirmed(docs: DataFrame, items: DataFrame, postings: DataFrame) -> DataFrame:
    """``(node, item, first, length)``: every window that stands in a document word for word."""
    phrases = items.select("item", "words")
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    aligned = postings.groupBy("node", "item", "shift").agg(F.count_distinct("place").alias("agree")).join(
        F.broadcast(phrases) if total <= BROADCAST_WORDS else phrases, "item").where(
        F.col("agree") >= F.least(F.lit(2), F.size("words"))).select("node", "shift", "item", "words").checkpoint()
    wanted = small(aligned.select("node").distinct())
    texts = docs.join(wanted, "node", "left_semi").dropDuplicates(["node"]).select(
        "node", F.split(_folded(F.col("text")), _BREAK).alias("found"))
    # The places of the windows that agree; the text's first element may be empty, as in the postings.
    length = f"least({WINDOW}, size(words))"
    agreeing = F.expr(f"""
        filter(sequence(0, size(words) - {length}), i -> shift + i >= 0
               and slice(found, greatest(shift + i, 0) + 1, {length}) = slice(words, i + 1, {length}))""")
    return aligned.join(texts, "node").select(
        "node", "item", "shift", F.expr(length).alias("length"), F.explode(agreeing).alias("i")).select(
        "node", "item", (F.col("shift") + F.col("i")).alias("first"), "length")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_hit, items, near_items, node)`` with one row per document row.

    ``n_hit`` counts the document's words inside any occurrence of a window and
    ``items`` lists the ids of the items concerned, as sorted text. ``near_items``
    counts items of which at least three anchors (all, if an item has fewer, but
    never a single word of several), and half of all, lie within ``NEAR_WORDS`` of
    their places, and every item that ``items`` is based on. Null and empty
    texts have no words on either side; items without an id are searched but not
    listed; ids of documents may be null or repeat. Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.md5(text)).alias("node"), text.alias("text"))
    items = _items(benchmark, item_id_col, item_text_col).checkpoint()
    postings = item_postings(keyed, items).checkpoint()
    windows = _confirmed(keyed, items, postings).checkpoint()
    hits = windows.select("node", F.explode(F.expr("sequence(first, first + length - 1)")).alias("pos")) \
        .distinct().groupBy("node").agg(F.count(F.lit(1)).alias("n_hit"))
    exact = windows.select("node", "item").distinct()
    named = exact.join(items.select("item", "ids"), "item").groupBy("node").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("items"))
    anchors = small(postings.groupBy("item").agg(F.count_distinct("place").alias("anchors")).join(
        items.select("item", F.size("words").alias("length")), "item"))
    # Two grids, half a step apart, so that no close group is cut by a border.
    steps = F.explode(F.array(F.floor(F.col("shift") / NEAR_WORDS) * 2,
                              F.floor(F.col("shift") / NEAR_WORDS + 0.5) * 2 - 1))
    near = postings.select("node", "item", "place", steps.alias("step")).groupBy("node", "item", "step").agg(
        F.count_distinct("place").alias("close")).join(anchors, "item").where(
        "close >= least(3, greatest(anchors, least(2, length))) and 2 * close >= anchors").select(
        "node", "item").union(exact).groupBy("node").agg(F.count_distinct("item").alias("near_items"))
    parts = F.split("text", _BREAK)
    return keyed.select("doc_id", "node", F.size(F.array_remove(parts, "")).cast("long").alias("n_words")).join(
        hits, "node", "left").join(named, "node", "left").join(near, "node", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("near_items", F.lit(0)).alias("near_items"), "node")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents in which no window of any item occurs, with all their columns; null and empty texts stay."""
    hit = unused(docs, "_hit")
    found = small(find_contamination(docs, benchmark, id_col, text_col).where("n_hit > 0").select(
        F.col("node").alias(hit)).distinct())
    return docs.join(found, F.unhex(F.md5(F.col(text_col))) == F.col(hit), "left_anti")


def contaminated_documents(spark, root: str) -> DataFrame:
    """Words and items of ``benchmark`` that occur in each of the ``documents``."""
    found = find_contamination(spark.read.parquet(f"{root}/documents.parquet"),
                               spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "near_items")
