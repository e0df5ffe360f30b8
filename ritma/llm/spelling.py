"""Groups of words that differ by one letter: misspellings and their usual form.

All words form a trie, stored as a table of edges: a node is the text that
leads to it.  A state (word, position, node, edits) follows the trie along a
word.  Without an edit it is on the word's own path; from each of its nodes it
may take another letter's edge, as a replaced or an added letter.  States with
an edit then follow the rest of their word, and die where the trie has no such
edge.  All states advance together, one join per level of the trie.  Those at
the end of their word and of another one are neighbours.

Near the root every state survives, so edits are only tried in the second half
of a word.  A trie of the reversed words covers the first half.

Tries have few levels only for short words.  Longer ones than ``TRIE_LETTERS``
are compared by what is left of them without each of their letters.

Null and empty words, and words without a count, take no part.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ritma.session import freeze, work_path

LETTERS = r"[A-Za-zÀ-ÿ]+"
FEWEST_LETTERS = 7
FEWEST_OCCURRENCES = 2
# The usual form is at least so many times as frequent.
FORM_FACTOR = 10
TRIE_LETTERS = 48


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: runs of letters in all texts, A-Z in lower case, that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    runs = runs.where(F.length("word") >= FEWEST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = runs.groupBy(F.translate("word", capitals, capitals.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= FEWEST_OCCURRENCES)


def _letters(word: str, position: str, skip: int, count: int) -> Column:
    """``count`` letters, or those left, after the first ``position + skip`` ones."""
    return F.substring(word, F.col(position) + skip + 1, F.lit(count))


def _edges(texts: DataFrame) -> DataFrame:
    """The trie: the letters that lead on from each ``node`` to each pair of ``following`` letters.

    Fewer than two following letters end a word.  Only nodes in a text's second
    half, or one letter before.  ``back`` tells the two tries apart.
    """
    positions = F.sequence(F.floor((F.length("text") - 1) / 2).cast("int"), F.length("text") - 1)
    steps = texts.select("back", "text", F.explode(positions).alias("depth")).select(
        "back", "depth", F.left("text", F.col("depth")).alias("node"), _letters("text", "depth", 1, 2).alias("following"),
        _letters("text", "depth", 0, 1).alias("letter"),
    )
    # No more letters than in the alphabet.
    edges = steps.groupBy("back", "depth", "node", "following").agg(F.collect_set("letter").alias("letters"))
    return edges.sortWithinPartitions("depth")


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near``, one or both orders of each pair."""
    spark = words.sparkSession
    path = work_path(spark, "spelling", uuid.uuid4().hex)
    both = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("text")),
                             F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text"))))
    words.select(both.alias("way")).select("way.*").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    _edges(texts).write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")

    length = F.length("text")
    deepest = texts.agg(F.max(length)).first()[0] or 0
    columns = "back boolean, text string, position int, node string"
    states = spark.createDataFrame([], columns)
    same = F.array(F.struct(F.lit(1).alias("move"), _letters("text", "position", 1, 2).alias("following")))
    added = F.array(F.struct(F.lit(0).alias("move"), _letters("text", "position", 0, 2).alias("following")))
    for depth in range(deepest + 1):
        # On their own path, texts reach this depth without an edit.
        own = texts.where((F.floor(length / 2) <= depth) & (length >= depth)).select(
            "back", "text", F.lit(depth).alias("position"), F.left("text", F.lit(depth)).alias("node"), F.lit(0).alias("edits")
        )
        going = states.where(F.col("position") < length).select("back", "text", "position", "node", F.lit(1).alias("edits"))
        # An edit replaces the next letter or adds one before it; later steps follow the text.
        steps = F.when(F.col("position") == length, added).when(F.col("edits") == 1, same).otherwise(F.concat(same, added))
        here = _letters("text", "position", 0, 1)

        def fits(letter: Column) -> Column:
            # Of two texts with a replaced letter, the smaller one starts.
            edit = F.when(F.col("move") == 1, letter > here).otherwise(letter != here)
            return F.when(F.col("edits") == 1, letter == here).otherwise(edit)

        (
            own.union(going)
            .withColumn("step", F.explode(steps))
            .select("back", "text", "position", "node", "edits", "step.*")
            .join(edges.where(F.col("depth") == depth), ["back", "node", "following"])
            .withColumn("letter", F.explode(F.filter("letters", fits)))
            .select("back", "text", (F.col("position") + F.col("move")).alias("position"), F.concat("node", "letter").alias("node"))
            .write.parquet(f"{path}/states/depth={depth}")
        )
        states = spark.read.schema(columns).parquet(f"{path}/states/depth={depth}")
    if not deepest:
        return words.select("word", F.col("word").alias("near")).limit(0)
    # No letters followed the last step, neither in the text nor in the trie.
    found = spark.read.schema(columns).parquet(f"{path}/states").where(F.col("position") == length)

    def forward(text: str) -> Column:
        return F.when(F.col("back"), F.reverse(text)).otherwise(F.col(text))

    return found.select(forward("text").alias("word"), forward("node").alias("near"))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for long words, by hashes of the words without each letter."""
    size = F.length("word")
    cuts = words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("position")).select(
        F.xxhash64("word").alias("id"),
        "position",
        (_letters("word", "position", 0, 1) == _letters("word", "position", 1, 1)).alias("repeats"),
        F.xxhash64(F.concat(F.left("word", F.col("position")), F.substring("word", F.col("position") + 2, size))).alias("rest"),
    )
    cuts = freeze(cuts)
    texts = words.select(F.xxhash64("word").alias("id"), "word")
    # The same rest at the same place: one letter replaced.  A rest that is a word: one letter added.
    replaced = cuts.join(cuts.withColumnRenamed("id", "near_id"), ["rest", "position"]).where("id < near_id")
    added = cuts.where("not repeats").join(texts.select(F.col("id").alias("rest")), "rest")
    pairs = replaced.select("id", "near_id").union(added.select("id", F.col("rest").alias("near_id")))
    return pairs.join(texts, "id").join(texts.toDF("near_id", "near"), "near_id").select("word", "near")


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near``: both orders of all pairs that differ by one added, missing or replaced letter."""
    words = words.select("word").where("word <> ''").distinct()
    short = words.where(F.length("word") <= TRIE_LETTERS)
    pairs = _trie_neighbours(short)
    # One of the words may still fit into the trie.
    long = freeze(words.where(F.length("word") >= TRIE_LETTERS))
    if not long.isEmpty():
        pairs = pairs.union(_long_neighbours(long))
    return pairs.union(pairs.select("near", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each pass doubles the length followed."""
    roots = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.toDF("root", "next")
        longer = freeze(roots.join(ahead, "root", "left").select("word", "root", "next"))
        if longer.where("next is not null").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` (neighbours), ``form`` with ``form_n``, and ``root``.

    ``words`` has distinct words and their counts ``n``.  The form is the most
    frequent neighbour, the first in code-point order among equals, if it is
    ``FORM_FACTOR`` times as frequent as the word; else null.  The root is where
    the forms lead to, the word itself without one.
    """
    words = freeze(words.select("word", "n").where("word <> '' and n is not null"))
    near = neighbours(words).join(words.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    usual = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    rows = freeze(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"),
            F.when(usual, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
