"""Removal of repeated runs of lines with a suffix array built by prefix doubling.

Every document is a sequence of lines. The suffixes (document, position) are ranked by
their first line, then by pairs of ranks that stand for twice as many lines, and so on while
longer runs are in question. A run is worth deleting from a certain number of words on, as
shorter ones, such as a bracket and a blank line, repeat by chance. For each place the
shortest such runs that start and end there are looked up in the ranks: runs with equal
ranks at both ends are equal. Together they cover every longer run that repeats. The first
occurrence stays and later ones go.

All steps are joins, aggregates and windows. A line that many documents share is counted
before it is shuffled and is joined with a single row, which adaptive execution may split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewrank.session import materialize

_DOC = ["_id", "_print"]
#: A run of letters and digits, or one character of a script without spaces.
_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{M}\p{N}]+"


def _ranks(suffixes: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """An ordered number for each distinct ``keys`` that several suffixes share, with further aggregates."""
    shared = suffixes.groupBy(*keys).agg(F.count("*").alias("_count"), *more).where("_count > 1").orderBy(*keys)
    return materialize(shared.drop("_count").withColumn("_rank", F.monotonically_increasing_id()))


def shared_symbols(symbols: DataFrame) -> DataFrame:
    """Rank suffixes by their first symbol, given by its two hashes ``_a`` and ``_b``.

    Suffixes whose symbol occurs only once are left out.
    """
    return symbols.join(_ranks(symbols, ["_a", "_b"]), ["_a", "_b"]).drop("_a", "_b")


def deeper_ranks(suffixes: DataFrame, sequence: list[str], step: int) -> DataFrame:
    """Rank suffixes (``sequence``, ``_pos`` and ``_rank``) by ``step`` symbols more, at most twice as many as before.

    Suffixes with one rank share that many symbols. Those that share them with no other, and
    those that are shorter, are left out.
    """
    ahead = Window.partitionBy(*sequence).orderBy("_pos").rangeBetween(step, step)
    pairs = suffixes.select(*sequence, "_pos", F.col("_rank").alias("_a"), F.max("_rank").over(ahead).alias("_b"))
    pairs = materialize(pairs.where("_b is not null"))
    return pairs.join(_ranks(pairs, ["_a", "_b"]), ["_a", "_b"]).drop("_a", "_b")


def _shortest_runs(lines: DataFrame, min_lines: int, min_words: int, passage_words: int) -> DataFrame:
    """Runs that are just long enough, from each line on and up to each line: ``_pos`` and ``_size``.

    ``lines`` holds the lines that occur several times, with their ``_words``. Others lie in
    no repeated run, so runs do not cross them.
    """
    place = F.col("_pos") - F.row_number().over(Window.partitionBy(*_DOC).orderBy("_pos"))
    run = [*_DOC, "_run"]
    ordered = Window.partitionBy(*run).orderBy("_pos")
    summed = lines.withColumn("_run", place).withColumn("_sum", F.sum("_words").over(ordered))
    summed = summed.withColumn("_stop", F.max("_pos").over(Window.partitionBy(*run)) + 1)
    # Each line asks for the first end at which the sum has grown by ``min_words``.
    asked = summed.select("*", (F.col("_sum") - F.col("_words") + min_words).alias("_key"), F.lit(None).cast("int").alias("_end"))
    ends = summed.select("*", F.col("_sum").alias("_key"), (F.col("_pos") + 1).alias("_end"))
    falling = Window.partitionBy(*run).orderBy(F.desc("_key"), F.desc_nulls_last("_end")).rowsBetween(Window.unboundedPreceding, 0)
    found = asked.unionByName(ends).withColumn("_enough", F.last("_end", ignorenulls=True).over(falling)).where("_end is null")
    end = F.when(F.col("_words") >= passage_words, F.col("_pos") + 1).otherwise(F.greatest(F.col("_pos") + min_lines, "_enough"))
    found = found.withColumn("_end", F.when(F.col("_enough").isNotNull() & (end <= F.col("_stop")), end))
    # Later ends, as far as no run from the next line on reaches them.
    last = F.greatest("_end", F.coalesce(F.lead("_end").over(ordered) - 1, "_stop"))
    runs = found.withColumn("_last", last).where("_end is not null")
    return runs.select(*_DOC, "_pos", F.explode(F.sequence("_end", "_last")).alias("_to")).select(
        *_DOC, "_pos", (F.col("_to") - F.col("_pos")).alias("_size")
    )


def repeated_lines(docs: DataFrame, min_lines: int, min_words: int, passage_words: int) -> DataFrame:
    """Lines in runs that occur earlier: ``_id``, ``_print`` and ``_drop`` (their positions from 0)."""
    lines = docs.where("doc_id is not null").select(
        F.col("doc_id").alias("_id"),
        F.xxhash64("text").alias("_print"),
        F.posexplode(F.split("text", "\n")).alias("_pos", "_line"),
    )
    # Two independent hashes name a line; the text itself is not shuffled.
    symbols = lines.select(
        *_DOC, "_pos", F.regexp_count("_line", F.lit(_WORD)).alias("_words"),
        F.xxhash64("_line").alias("_a"), F.hash("_line").cast("long").alias("_b"),
    )
    # Repeated rows are one document, so each place counts once.
    suffixes = materialize(shared_symbols(symbols).repartition(*_DOC).dropDuplicates([*_DOC, "_pos"]))
    runs = materialize(_shortest_runs(suffixes, min_lines, min_words, passage_words))
    longest = runs.agg(F.max("_size")).first()[0] or 0
    suffixes, depth, covered = suffixes.drop("_words"), 1, []
    while True:
        # Two prefixes of ``depth`` lines, one from each end, name a run of up to twice as many.
        ends = suffixes.select(*_DOC, F.col("_pos").alias("_tail"), F.col("_rank").alias("_b"))
        named = (
            runs.where((F.col("_size") >= depth) & (F.col("_size") < 2 * depth))
            .withColumn("_tail", F.col("_pos") + F.col("_size") - depth)
            .join(suffixes.withColumnRenamed("_rank", "_a"), [*_DOC, "_pos"])
            .join(ends, [*_DOC, "_tail"])
        )
        key, place = ["_a", "_b", "_size"], F.struct(*_DOC, "_pos")
        first = named.groupBy(*key).agg(F.min(place).alias("_first"), F.count("*").alias("_count")).where("_count > 1")
        later = named.join(first, key).where(place > F.col("_first"))
        covered.append(later.select(*_DOC, F.explode(F.sequence("_pos", F.col("_pos") + F.col("_size") - 1)).alias("_pos")))
        if longest < 2 * depth:
            break
        suffixes, depth = deeper_ranks(suffixes, _DOC, depth), 2 * depth
    return reduce(DataFrame.unionByName, covered).groupBy(*_DOC).agg(F.collect_set("_pos").alias("_drop"))


def dedup_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 1, passage_words: int = 50) -> DataFrame:
    """Delete runs of lines that occur earlier in the corpus.

    A run counts if it has ``min_lines`` or more lines and ``min_words`` or more words, or
    ``passage_words`` or more words on any number of lines. Letters and digits in a row are a
    word, as is each character of a script without spaces.

    Returns the columns of ``docs`` with the shortened ``text``, then ``n_lines`` and
    ``n_removed``. Earlier means a smaller ``doc_id``, or the same document further up; a
    run may repeat inside one document. Every row stays: a document whose lines all occur
    earlier keeps an empty text. A null text stays null with no lines, a row with a null
    ``doc_id`` stays as it is, and repeated rows with one id and text are one document.
    Columns of ``docs`` named ``n_lines`` or ``n_removed`` are replaced.
    """
    drop = repeated_lines(docs.select("doc_id", "text"), min_lines, min_words, passage_words)
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    # The other columns travel in one struct, so that none can clash with a helper column.
    split = docs.select(
        F.struct(*others).alias("_rest"),
        F.split("text", "\n").alias("_lines"),
        F.col("doc_id").alias("_id"),
        F.xxhash64("text").alias("_print"),
    )
    joined = split.join(drop, _DOC, "left")
    kept = F.array_except(F.sequence(F.lit(0), F.array_size("_lines") - 1), "_drop")
    texts = F.transform(kept, lambda i: F.element_at("_lines", i + 1))
    text = F.array_join(F.when(F.col("_drop").isNull(), F.col("_lines")).otherwise(texts), "\n")
    columns = {c: F.col("_rest")[c] for c in others} | {"text": text}
    return joined.select(
        *[columns[c].alias(c) for c in docs.columns if c in columns],
        F.coalesce(F.array_size("_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("_drop"), F.lit(0)).alias("n_removed"),
    )
