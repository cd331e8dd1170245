"""Spelling variants: words one edit apart, and the frequent form that each leads to.

The words stand in a tree of letters, kept as a table of edges. A search state is a word,
the part of it still to match, the node reached and the edits made so far; all states
move down together, one join with the edges a level. A state that reaches the end of
another word with one edit has found a neighbour.

Edges run from fork to fork, so a long word costs no more levels than the tree has forks
along it. The words also stand in the tree backwards. One edit leaves either the first or
the second half of a word whole, so each search starts below the middle, where few edges
leave a node, and only one of the two has to find it.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivals_engine.llm.tables import saved

MIN_CHARS = 5
MIN_COUNT = 3
#: A form has to be this many times as frequent as the word that it replaces.
TIMES_AS_FREQUENT = 2
#: Ends every word in the tree; no word holds it.
END = "$"


def document_words(documents: DataFrame) -> DataFrame:
    """Every occurrence of a word: doc_id, word.

    Words are runs of Latin letters up to U+00FF, with A-Z in lower case. Null and
    wordless texts have none.
    """
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return documents.select("doc_id", F.explode(words).alias("word"))


def vocabulary(
    occurrences: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT
) -> DataFrame:
    """The words that are long and frequent enough, with their occurrences: word, n."""
    return (
        occurrences.where(F.length("word") >= min_chars)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _node(way: Column | str, text: Column, letters: Column) -> Column:
    return F.xxhash64(way, F.substr(text, F.lit(1), letters))


def _paths(words: DataFrame) -> DataFrame:
    """Both spellings of every word with the forks along it: word_id, way, text, stops."""
    ways = F.array(
        F.struct(F.lit(0).alias("way"), F.col("word").alias("text")),
        F.struct(F.lit(1).alias("way"), F.reverse("word").alias("text")),
    )
    texts = words.select("word_id", F.inline(ways)).withColumn("text", F.concat("text", F.lit(END)))
    text = F.col("text")
    prefixes = texts.select(
        "*", F.explode(F.sequence(F.lit(1), F.length("text") - 1)).alias("at")
    ).select(
        "word_id",
        "way",
        "at",
        _node("way", text, F.col("at")).alias("node"),
        F.substr(text, F.col("at") + 1, F.lit(1)).alias("next"),
    )
    forks = (
        prefixes.groupBy("node")
        .agg(F.min("next").alias("least"), F.max("next").alias("most"))
        .where("least != most")
        .select("node")
    )
    stops = (
        prefixes.join(forks, "node")
        .groupBy("word_id", "way")
        .agg(F.array_sort(F.collect_list(F.struct("at", "node"))).alias("forks"))
    )
    root = F.array(F.struct(F.lit(0).alias("at"), _node("way", text, F.lit(0)).alias("node")))
    return texts.join(stops, ["word_id", "way"], "left").select(
        "word_id",
        "way",
        "text",
        F.when(F.col("forks").isNull(), root).otherwise(F.concat(root, "forks")).alias("stops"),
    )


def _edges(paths: DataFrame) -> DataFrame:
    """The tree's edges: node, label, to, found, onward.

    ``found`` is the word that ends with the edge, null where the edge leads to a fork.
    ``onward`` holds the first letters of the edges that leave this fork.
    """

    def edge(stop: Column, k: Column) -> Column:
        onward = F.get("stops", k + 1)
        length = F.coalesce(onward["at"], F.length("text")) - stop["at"]
        return F.struct(
            stop["node"].alias("node"),
            F.substr("text", stop["at"] + 1, length).alias("label"),
            onward["node"].alias("to"),
            F.when(onward.isNull(), F.col("word_id")).alias("found"),
        )

    edges = paths.select("word_id", "text", "stops").select(F.inline(F.transform("stops", edge))).distinct()
    letters = F.array_join(F.collect_list(F.left("label", F.lit(1))), "")
    onward = edges.groupBy(F.col("node").alias("to")).agg(letters.alias("onward"))
    # edges that end a word lead to no fork; a join would bring all of them to one task
    ends = edges.where("to is null").withColumn("onward", F.lit(None).cast("string"))
    return edges.join(onward, "to").select(*ends.columns).union(ends)


def _first_states(paths: DataFrame) -> DataFrame:
    """Every word at the last fork before its middle, without edits."""
    middle = F.floor((F.length("text") - 1 + F.col("way")) / 2)
    start = F.element_at(F.filter("stops", lambda stop: stop["at"] <= middle), -1)
    return paths.select(
        "word_id",
        F.substr("text", start["at"] + 1, F.length("text")).alias("rest"),
        start["node"].alias("node"),
        F.lit(0).alias("edits"),
    )


def _next_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All ways to go one edge down with at most one edit in all."""
    rest, label, edits = F.col("rest"), F.col("label"), F.col("edits")

    def taken(difference: int) -> Column:
        """The label, with one letter replaced, missing or added in the word."""
        letters = F.length("label") + difference
        near = F.levenshtein(F.substr(rest, F.lit(1), letters), label, 1) == 1
        return F.when((edits == 0) & near, F.struct(letters.alias("letters"), F.lit(1).alias("edits")))

    same = F.when(
        rest.startswith(label), F.struct(F.length("label").alias("letters"), edits.alias("edits"))
    )
    ways = F.array_compact(F.array(same, taken(0), taken(-1), taken(1)))
    return (
        states.join(edges, "node")
        .where((edits == 0) | rest.startswith(label))
        .select("word_id", "rest", "to", "found", "onward", F.explode(ways).alias("way"))
        .select(
            "word_id",
            F.substr("rest", F.col("way.letters") + 1, F.length("rest")).alias("rest"),
            F.col("to").alias("node"),
            F.col("way.edits").alias("edits"),
            "found",
            "onward",
        )
        .where(
            # at a fork without edits left, the next letter has to lead on
            """if(found is null, rest != '' and (edits = 0 or contains(onward, left(rest, 1))),
                  rest = '' and edits = 1)"""
        )
        .drop("onward")
    )


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, both ways round.

    ``words`` has word_id and word, each word once, and is read several times. Returns
    word_id and near_id.
    """
    paths = saved(_paths(words), "word-paths")
    edges = saved(_edges(paths), "word-tree")
    states, levels = _first_states(paths), []
    while True:
        level = saved(_next_states(states, edges), "word-states")
        levels.append(level.where("found is not null").select("word_id", F.col("found").alias("near_id")))
        states = level.where("found is null").drop("found")
        if states.isEmpty():
            break
    pairs = reduce(DataFrame.union, levels).distinct()
    own = words.select("word_id", "word")
    near = words.select(F.col("word_id").alias("near_id"), F.col("word").alias("near"))
    # nodes are hashes, so what the search found is compared once more
    checked = pairs.join(own, "word_id").join(near, "near_id").where(F.levenshtein("word", "near", 1) == 1)
    return checked.select("word_id", "near_id")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Where a word gets by following forms: word, root. Each round doubles the steps."""
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(roots.join(onward, "root"), "word-roots")
        roots = moved.select("word", F.col("further").alias("root"))
        if moved.where("root != further").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times_as_frequent: float = TIMES_AS_FREQUENT) -> DataFrame:
    """For each word its neighbours, its form and where its forms lead.

    ``words`` has word and n, each word once. Returns word, form, root, n, n_near, form_n.
    The form is the most frequent neighbour, the first in code point order among equals,
    if it occurs ``times_as_frequent`` times as often as the word; otherwise null. The
    root is the word itself if it has no form. No words give no rows.
    """
    numbered = saved(
        words.select("word", "n", F.monotonically_increasing_id().alias("word_id")), "vocabulary"
    )
    near = numbered.select(F.col("word_id").alias("near_id"), F.struct(-F.col("n"), "word").alias("near"))
    best = (
        neighbours(numbered)
        .join(near, "near_id")
        .groupBy("word_id")
        .agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
        .select("word_id", "n_near", F.col("near.word").alias("near"), (-F.col("near.col1")).alias("near_n"))
    )
    frequent = F.col("near_n") >= times_as_frequent * F.col("n")
    forms = saved(
        numbered.join(best, "word_id", "left").select(
            "word",
            F.when(frequent, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    return forms.join(_last_forms(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
