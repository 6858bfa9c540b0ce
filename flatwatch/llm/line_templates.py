"""Drop lines that many documents share, also when numbers or other fields in them vary.

Lines pass a log-template tree of fixed depth: first by token count, then by
their leading tokens, with tokens that hold a digit as a wildcard.  Inside a
leaf that enough texts reach, a token is constant if enough texts have it at
its place; the rest are variable fields.  A line's constants and fields make
its template, and a template that recurs over many texts is boilerplate.

Lines that are equal word for word need no template: from two different texts
on they are repeats, in any script and however many digits they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatwatch.llm.scratch import Scratch

FIELD = "<*>"
#: Leading tokens that choose a leaf.
DEPTH = 4
#: Characters of an equal line; shorter ones recur in ordinary text.
LEAST_CHARS = 10
#: Tokens of a template; shorter ones say too little.
LEAST_TOKENS = 3
#: Different texts that must share a template before it counts as boilerplate.
LEAST_TEXTS = 10
#: Share of a template that must be constant if only tokens with digits vary.
LEAST_CONSTANT = 0.5
#: Share of the tokens behind the leading ones that must be constant if words vary too.  The leading
#: ones are equal in a leaf by construction, so they do not tell fixed text from sentences that start alike.
LEAST_FIXED = 0.8


def _masked(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\S)[^\s\d]*+\d\S*", FIELD)


def repeated_lines(docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """(text_key, line_no) of every line to drop: all equal lines and all lines of a recurring template but the first.

    ``docs`` has doc_id and text; text_key is xxhash64(doc_id, text).  Exact
    copies of a text count once, so a document is not boilerplate for being
    copied.  The first line is the one with the smallest doc_id and line number.
    """
    scratch = Scratch(docs.sparkSession, "line-templates")
    lines = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("text_key"), F.xxhash64("text").alias("copy"),
        F.posexplode(F.split(F.translate("text", "\t\r", "  "), "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line")).withColumn(
        "n_tokens", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    equal = _equal_lines(lines, scratch)
    lines = lines.filter(F.col("n_tokens") >= LEAST_TOKENS).withColumn(
        "leaf", F.xxhash64("n_tokens", _masked(F.substring_index("line", " ", DEPTH))))

    full = scratch.write(lines.select("leaf", "copy").distinct().groupBy("leaf").count()
                         .filter(F.col("count") >= least_texts).select("leaf"), "leaves")
    held = scratch.write(lines.join(full, "leaf").withColumn("line", _masked("line")).select(
        "doc_id", "text_key", "copy", "line_no", F.xxhash64("leaf", "line").alias("kind"), "leaf", "line"), "lines")

    # Equal lines are parsed once; their rows only carry numbers from here on.
    texts = held.select("kind", "copy").distinct().groupBy("kind").agg(F.count("*").alias("texts"))
    kinds = held.groupBy("kind").agg(F.min("leaf").alias("leaf"), F.min("line").alias("line")).join(texts, "kind")
    tokens = kinds.select("kind", "leaf", "texts", F.posexplode(F.split("line", " ")).alias("place", "token"))
    constant = tokens.groupBy("leaf", "place", "token").agg(F.sum("texts").alias("texts")).filter(
        (F.col("texts") >= least_texts) & (F.col("token") != FIELD)).select(
        "leaf", "place", "token", F.lit(1).alias("fixed"))
    place = F.struct("place", F.when(F.col("fixed") == 1, F.col("token")).otherwise(FIELD).alias("token"))
    behind, word = F.col("place") >= DEPTH, F.col("token") != FIELD
    clear = F.when(F.count_if(word & F.col("fixed").isNull()) == 0, F.count("fixed") >= LEAST_CONSTANT * F.count("*")).otherwise(
        F.count_if(behind & F.col("fixed").isNotNull()) >= LEAST_FIXED * F.count_if(behind))
    templates = scratch.write(tokens.join(constant, ["leaf", "place", "token"], "left").groupBy("kind", "leaf").agg(
        F.array_join(F.array_sort(F.collect_list(place)).getField("token"), " ").alias("template"),
        clear.alias("clear")).filter("clear").select(
        "kind", F.xxhash64("leaf", "template").alias("template")), "kinds")
    parsed = scratch.write(held.select("kind", "copy", "doc_id", "text_key", "line_no").join(templates, "kind"), "templates")
    spread = parsed.select("template", "copy").distinct().groupBy("template").count().filter(
        F.col("count") >= least_texts).select("template")
    first = parsed.groupBy("template").agg(_first().alias("first"))
    return equal.union(_all_but_first(parsed, spread.join(first, "template"), "template", scratch))


def _first() -> Column:
    return F.min(F.struct("doc_id", "text_key", "line_no"))


def _equal_lines(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """(text_key, line_no) of lines that another text holds word for word, but for the first of each."""
    long = scratch.write(lines.filter(F.length("line") >= LEAST_CHARS).select(
        F.xxhash64("line").alias("equal"), "copy", "doc_id", "text_key", "line_no"), "long")
    shared = long.groupBy("equal").agg(
        F.min("copy").alias("low"), F.max("copy").alias("high"), _first().alias("first")).filter(
        F.col("low") != F.col("high")).select("equal", "first")
    return _all_but_first(long, shared, "equal", scratch)


def _all_but_first(lines: DataFrame, groups: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """(text_key, line_no) of the lines in ``groups``, which has each group's key and first line, without the first."""
    # Written before the join, so that Spark can split the lines of a frequent group.
    recurring = scratch.write(groups, f"recurring-{key}")
    again = lines.join(recurring.hint("merge"), key).filter(
        (F.col("text_key") != F.col("first.text_key")) | (F.col("line_no") != F.col("first.line_no")))
    return again.select("text_key", "line_no")


def drop_repeated_lines(docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; rows and other columns stay.

    The first of equal or alike lines stays where it is, so no content is lost
    altogether.  A null text stays null, and a text made up of repeats becomes
    empty.  Equal rows are treated alike.
    """
    scratch = Scratch(docs.sparkSession, "line-drops")
    drops = scratch.write(repeated_lines(docs, least_texts).distinct().groupBy("text_key").agg(
        F.collect_list("line_no").alias("drops")), "drops")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("text_key"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("drops", i)), "\n")
    text = F.when(F.col("drops").isNull(), F.col("row.text")).otherwise(kept)
    # The drops grow with the corpus: the same join at every size, not a broadcast until they outgrow it.
    return rows.join(drops.hint("merge"), "text_key", "left").select(
        *[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
