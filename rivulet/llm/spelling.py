"""Groups the spelling variants of a corpus: words that are one edit apart.

All words form a trie whose nodes are the prefixes where words end or part.
It is a plain table of edges (node, label, child).  A word searches it in
states of (word, position, node):

1. Two words one edit apart share their letters up to some node.  There, a
   state takes the other branch and spends its one edit, by replacing a letter
   or by inserting one (a deletion is an insertion seen from the other word).
2. Level by level, the states join the edge table and follow the edges whose
   label equals the word's next letters.
3. States that end together with a word are neighbours.

Near the root every node has many branches, so a word starts only from its
second half.  A second trie, of the words read backwards, finds the edits in
the first half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from rivulet.llm.storage import passing, saved

# What each of the first 256 code points becomes when a text is cut into words: a lower-case letter or a space.
_IN_WORDS = bytes(range(192)).lower().translate(bytes(c if 97 <= c <= 122 else 32 for c in range(256))) + bytes(range(192, 256))

# Characters of a text cut into words at a time, and distinct words counted in one task before they move on.
_STRETCH = 1 << 20
_HELD = 200_000

# Prefixes are numbered by a polynomial over their code points, modulo a prime below 2^61.
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


def split_words(text: str) -> Iterator[list[str]]:
    """The words of a text in lists of bounded size: longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""
    plain = text.encode("latin-1", "replace").translate(_IN_WORDS)
    start = 0
    while start < len(plain):
        cut = plain.find(b" ", start + _STRETCH)
        end = cut if cut >= 0 else len(plain)
        yield plain[start:end].decode("latin-1").split()
        start = end


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """How often (``n``) each ``word`` of enough letters occurs in all texts, if often enough.

    Words are as ``split_words`` finds them.  Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                for words in split_words(value.as_py() or ""):
                    seen.update(words)
                    if len(seen) > _HELD:
                        yield rows()
                        seen.clear()
        yield rows()

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    return counted.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


@F.pandas_udf(ArrayType(LongType()))
def _prefix_nodes(texts: pd.Series, ways: pd.Series) -> pd.Series:
    """The number of every prefix of each text, the empty one first."""
    number = lambda text, way: list(accumulate(map(ord, text), lambda node, c: (node * _BASE + c) % _PRIME, initial=way + 1))
    return pd.Series([number(text, way) for text, way in zip(texts, ways, strict=True)])


def _letters(start: Column | str, length: Column | int = 1) -> Column:
    """Letters of a state's text after its first ``start``."""
    return F.substring("text", (F.col(start) if isinstance(start, str) else start) + 1, F.lit(length))


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) that differ by one inserted, deleted or replaced letter.

    Returns each pair once: ``word``, ``n``, ``near`` and ``near_n``, where
    ``near`` is never the shorter one.  The number of joins follows the most
    nodes on a word's second half, not its letters.
    """
    half = lambda length: F.floor((length + F.col("way")) / 2).cast("int")
    length = F.char_length("text")
    with passing(words.sparkSession) as keep:
        # Way 0 reads words forwards, way 1 backwards.
        sides = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("way"))
        sides = keep(sides.select("n", "way", F.when(F.col("way") == 0, F.col("word")).otherwise(F.reverse("word")).alias("text"), F.monotonically_increasing_id().alias("side")), "sides")
        # A partner may be one letter longer, so it joins the trie half a letter before it starts a search.
        first = F.greatest(half(length - 1), F.lit(0))
        letters = F.concat(F.split("text", ""), F.array(F.lit("")))
        later = lambda values: F.slice(values, first + 1, length - first + 1)
        steps = sides.select("side", first.alias("first"), F.posexplode(F.arrays_zip(later(_prefix_nodes("text", "way")).alias("node"), later(letters).alias("letter"))))
        steps = keep(steps.select("side", (F.col("first") + F.col("pos")).alias("position"), "col.node", "col.letter"), "steps")
        branches = keep(steps.select("node", "letter").distinct(), "branches")
        forks = branches.groupBy("node").agg(F.count("*").alias("ways"), F.max(F.col("letter") == "").alias("ends")).where("ends or ways > 1")
        paths = steps.join(forks.select("node"), "node").groupBy("side").agg(F.sort_array(F.collect_list(F.struct("position", "node"))).alias("path"))
        paths = keep(paths.join(sides, "side").select("way", "text", "n", "path"), "paths")

        hop = lambda a, b: F.struct(a["node"].alias("node"), _letters(a["position"], b["position"] - a["position"]).alias("label"), b["node"].alias("child"))
        hops = F.zip_with(F.slice("path", F.lit(1), F.size("path") - 1), F.slice("path", F.lit(2), F.size("path") - 1), hop)
        edges = keep(paths.select(F.inline(hops)).dropDuplicates(["node", "child"]), "edges")
        size, tail = F.char_length("label"), F.expr("substring(label, 2)")
        # An edit passes over the first letter of an edge, so states look for the letter that follows it.
        short = edges.where(size == 1).join(branches.select(F.col("node").alias("child"), "letter"), "child")
        skips = edges.where(size > 1).withColumn("letter", F.substring(tail, 1, 1)).unionByName(short)

        edit = lambda replaced: F.struct(F.lit(replaced).alias("replaced"), (F.col("position") + int(replaced)).alias("after"))
        starts = paths.select("way", "text", "n", F.inline(F.filter("path", lambda s: s["position"] >= half(length))))
        starts = starts.select("way", "text", "n", "node", F.col("position").alias("edit"), _letters("position").alias("own"), F.inline(F.array(edit(True), edit(False))))
        starts = starts.where("own != '' or not replaced").withColumn("letter", _letters("after"))
        first = F.substring("label", 1, 1)
        # Of two words that differ by a replaced letter, the one with the smaller letter finds the other.
        parts = F.when(F.col("replaced"), first > F.col("own")).otherwise(first != F.col("own"))
        moved = starts.join(skips, ["node", "letter"]).where(parts & (_letters("after", size - 1) == tail))
        states = keep(moved.select("way", "text", "n", "edit", (F.col("after") + size - 1).alias("position"), F.col("child").alias("node")), "states")
        ended = [states.where(F.col("position") == length)]
        edges = edges.withColumn("letter", first)
        while not (going := states.where(F.col("position") < length)).isEmpty():
            followed = going.withColumn("letter", _letters("position")).join(edges, ["node", "letter"]).where(_letters("position", size) == F.col("label"))
            states = keep(followed.select("way", "text", "n", "edit", (F.col("position") + size).alias("position"), F.col("child").alias("node")), "states")
            ended.append(states.where(F.col("position") == length))

        ends = paths.select(F.element_at("path", -1)["node"].alias("node"), F.col("text").alias("near"), F.col("n").alias("near_n"))
        found = reduce(DataFrame.union, ended).join(ends, "node")
        # Prefixes whose numbers clash could only add pairs, which have other letters before or after the edit.
        same = F.expr("left(near, edit) = left(text, edit) and substring(near, edit + 2) = substring(text, edit + 2 + char_length(text) - char_length(near))")
        found = found.where(same)
        read = lambda c: F.when(F.col("way") == 0, F.col(c)).otherwise(F.reverse(c))
        found = found.select("way", read("text").alias("word"), "n", read("near").alias("near"), "near_n")
        # Reading backwards, an edit inside repeated letters can be met that reading forwards finds too.
        start = F.floor(F.char_length("word") / 2).cast("int")
        twice = (F.col("way") == 1) & (F.substring(F.col("word"), F.lit(1), start) == F.substring(F.col("near"), F.lit(1), start))
        return saved(found.where(~twice).drop("way"), "neighbours")


def spelling_variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """The likely spelling of every word of a table of distinct words (``word``) and their counts (``n``).

    A word's ``form`` is its most frequent neighbour (ties: the first in
    code-point order) if that is at least ``ratio`` (above 1) times as
    frequent, else null.  ``root`` follows the forms to the last one and is
    the word itself where there is none.  Also returns ``n_near``, the number
    of neighbours, and ``form_n``.  Null words are dropped; other columns are
    ignored.  An empty table gives an empty one.
    """
    words = saved(words.select("word", F.col("n").cast("long").alias("n")).where("word is not null"), "words")
    pairs = neighbours(words)
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    forms = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    likely = -F.col("best.less") >= ratio * F.col("n")
    forms = saved(forms.select("word", "n_near", F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n")), "forms")
    # Counts rise along the forms, so each chain ends; every turn doubles the length that is followed.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved, roots = not joined.where("moved").isEmpty(), joined.drop("moved")
    result = words.join(forms, "word", "left").join(roots, "word", "left")
    return result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
