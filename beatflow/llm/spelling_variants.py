"""Spelling variants: words that differ by one letter, grouped under their usual form.

Words are marked at their end and turned to start at every letter, as in a permuterm index.
If a replaced letter comes last in such a rotation, the words around it agree in all that
goes before. If a word lacks that letter, its whole rotation is just that prefix. So in sorted
order the neighbours of a word stand together, as all rotations with a common prefix that
skips the edited letter, and Spark gathers them by sorting on that prefix. A group has one member for
each letter of the alphabet and one without, so it stays small however many words there are.

The rotations of a word take space in the square of its length. Words of over ``LONG``
letters are compared by halves instead: one edit leaves one of them as it is.
"""

from __future__ import annotations

from beatflow.session import shared_dir
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = "$"
LONG = 200


def words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of letters in every text, A to Z in lower case."""
    lower = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(found: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: how often each word occurs, without short and rare ones."""
    return found.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """The rotations of a word, whole and without their last letter. In a run of equal
    letters, skipping any gives the same word, so only the last counts as missing."""
    letter = lambda at: F.substring(word, at, F.lit(1))
    turned = lambda at, start: F.concat(F.substring(word, start, F.length(word)), F.lit(END), F.substring(word, F.lit(1), at - 1))
    whole = F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda at: F.struct(turned(at, at).alias("prefix"), F.lit("whole").alias("kind")))
    kind = lambda at: F.when(letter(at) == letter(at + 1), "replaced").otherwise("either")
    skipping = F.transform(F.sequence(F.lit(1), F.length(word)), lambda at: F.struct(turned(at, at + 1).alias("prefix"), kind(at).alias("kind")))
    return F.concat(whole, skipping)


def _short_neighbours(known: DataFrame) -> DataFrame:
    """``(word, n_near, near)`` once for each group of rotations: how many neighbours the
    word has there, and the most frequent."""
    rotated = known.select("word", "n", F.inline(_rotations(F.col("word"))))
    groups = rotated.groupBy("prefix").agg(F.collect_list(F.struct("word", "n", "kind")).alias("members")).where(F.size("members") > 1)
    me, whole = F.col("me"), F.lit("whole")

    def near(other: Column) -> Column:
        replaced = (me["kind"] != whole) & (other["kind"] != whole)
        missing = ((me["kind"] == whole) & (other["kind"] == "either")) | ((me["kind"] == "either") & (other["kind"] == whole))
        return (other["word"] != me["word"]) & (replaced | missing)

    others = groups.select("members", F.explode("members").alias("me")).select("me.word", F.filter("members", near).alias("others"))
    ranked = F.transform("others", lambda other: F.struct((-other["n"]).alias("rank"), other["word"].alias("word")))
    return others.where(F.size("others") > 0).select("word", F.size("others").cast("long").alias("n_near"), F.array_min(ranked).alias("near"))


def _long_neighbours(known: DataFrame) -> DataFrame:
    """As above, for words of over ``LONG`` letters. Halves are measured by the shorter of
    two words, so each word has them for its own length and for one letter less."""
    size = F.length("word")
    half = lambda n: F.array(
        F.struct(n.alias("n_half"), F.lit("first").alias("side"), F.xxhash64(F.substring("word", F.lit(1), n)).alias("half")),
        F.struct(n.alias("n_half"), F.lit("last").alias("side"), F.xxhash64(F.substring("word", size - n + 1, n)).alias("half")),
    )
    halves = known.where(size >= LONG).select("word", "n", F.inline(F.array_distinct(F.concat(half(F.floor(size / 2).cast("int")), half(F.floor((size - 1) / 2).cast("int"))))))
    other = halves.toDF("other", "other_n", "n_half", "side", "half")
    pairs = halves.join(other, ["n_half", "side", "half"]).where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.where((size > LONG) | (F.length("other") > LONG)).select("word", "other", "other_n").distinct()
    return pairs.select("word", F.lit(1).cast("long").alias("n_near"), F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word")).alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last of the forms that follow from each word. A form is at
    least twice as frequent as its word, so chains are short and never close; each round
    doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.toDF("root", "further")
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if not links.where("moved").limit(1).count():
            return links.drop("moved")
        links = links.drop("moved")


def group_variants(known: DataFrame) -> DataFrame:
    """Every word of the vocabulary ``(word, n)`` with its usual ``form`` and ``root``.

    Two words are near if one inserted, deleted or replaced letter tells them apart; ``n_near``
    counts them. The form of a word is its most frequent near word (of equals, the
    first in code-point order) if that is at least twice as frequent, else null. The root is the
    last of the forms that follow from the word, or the word itself."""
    shared_dir(known.sparkSession)
    known = known.select("word", "n").checkpoint()
    near = _short_neighbours(known.where(F.length("word") <= LONG)).unionByName(_long_neighbours(known))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    usual = -F.col("near.rank") >= 2 * F.col("n")
    found = known.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near.word")).alias("form"),
        F.when(usual, -F.col("near.rank")).alias("form_n"),
    )
    found = found.checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
