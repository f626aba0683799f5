"""Word counting and text statistics over a DataFrame of lines.

Lines are rows with a string column ``value``.  Counting explodes the words
of each line and aggregates them; Spark combines counts map-side before the
shuffle, so very frequent words never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import (
    WORD_DELIMITERS,
    lowercase,
    tokenize,
    trim_control,
    word_count_line,
    word_tokens,
)


def lowercase_lines(df: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Each line with its text case-folded."""
    return df.select(*keep, lowercase(F.col("value")).alias("value"))


def tokenize_lines(df: DataFrame, keep: tuple[str, ...] = ("line_id",), delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """Each line with ``tokens``, its lower-cased pieces between delimiter runs."""
    return df.select(*keep, tokenize(F.col("value"), delimiters).alias("tokens"))


def explode_tokens(df: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per piece of ``tokens``, empty pieces included, with its 0-based ``pos``."""
    return df.select(*keep, F.posexplode("tokens").alias("pos", "word"))


def drop_empty_tokens(df: DataFrame) -> DataFrame:
    """Drop the empty pieces left by delimiters at the start or end of a line."""
    return df.where(F.col("word") != "")


def words(df: DataFrame, keep: tuple[str, ...] = (), delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """One ``word`` row per word occurrence of every line."""
    return df.select(*keep, F.explode(word_tokens(F.col("value"), delimiters)).alias("word"))


def count_by_word(word_rows: DataFrame) -> DataFrame:
    """``word, count``: occurrences of every distinct word, in no particular order."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sort_by_word(counts: DataFrame) -> DataFrame:
    """Word counts in ascending code-point order of the word (a range-partitioned sort)."""
    return counts.orderBy("word")


def word_count(lines: DataFrame, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """Sorted word frequencies of a DataFrame of lines."""
    return sort_by_word(count_by_word(words(lines, delimiters=delimiters)))


def format_word_count(counts: DataFrame) -> DataFrame:
    """Each count rendered as the text line ``word,count``."""
    return counts.select(word_count_line(F.col("word"), F.col("count")).alias("line"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word, ranked from 1.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def trim_lines(df: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Each line with control characters and spaces stripped from both ends."""
    return df.select(*keep, trim_control(F.col("value")).alias("value"))


def distinct_lines(*dfs: DataFrame) -> DataFrame:
    """Distinct non-blank trimmed lines over all inputs (a set union)."""
    trimmed = [trim_control(F.col("value")).alias("value") for _ in dfs]
    union = dfs[0].select(trimmed[0])
    for df, col in zip(dfs[1:], trimmed[1:]):
        union = union.unionByName(df.select(col))
    return union.where(F.col("value") != "").distinct()


def line_token_stats(df: DataFrame, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """Per line: ``chars`` (code points) and ``tokens`` (words)."""
    return df.select(
        "line_id",
        "file_name",
        "line_no",
        F.char_length("value").cast("int").alias("chars"),
        F.size(word_tokens(F.col("value"), delimiters)).cast("int").alias("tokens"),
    )


def file_text_stats(df: DataFrame, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """Per ``file_name``: lines, blank lines, words and the longest line in code points."""
    per_line = df.select(
        "file_name",
        F.size(word_tokens(F.col("value"), delimiters)).alias("tokens"),
        F.char_length("value").alias("chars"),
    )
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("tokens") == 0, F.lit(1))).alias("blank_lines"),
        F.sum("tokens").cast("long").alias("tokens"),
        F.max("chars").cast("int").alias("max_chars"),
    )


def token_totals(df: DataFrame, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """One row: lines, blank lines, word occurrences and distinct words.

    Line totals and the distinct-word count are two aggregations; each yields
    one row, and they are combined by a union and a second tiny aggregation
    rather than a join.
    """
    per_line = df.select(F.size(word_tokens(F.col("value"), delimiters)).alias("tokens"))
    line_totals = per_line.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("tokens") == 0, F.lit(1))).alias("blank_lines"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("tokens"),
        F.lit(None).cast("long").alias("words"),
    )
    vocabulary = count_by_word(words(df, delimiters=delimiters)).agg(
        F.lit(None).cast("long").alias("lines"),
        F.lit(None).cast("long").alias("blank_lines"),
        F.lit(None).cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("words"),
    )
    both = line_totals.unionByName(vocabulary)
    return both.agg(*[F.max(c).alias(c) for c in ("lines", "blank_lines", "tokens", "words")])


def word_count_per_file(df: DataFrame, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """``file_name, word, count``: occurrences of each word within each file."""
    return words(df, keep=("file_name",), delimiters=delimiters).groupBy("file_name", "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def word_document_frequency(df: DataFrame, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """``word, files, count``: files holding the word and its total occurrences."""
    return word_count_per_file(df, delimiters).groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("count").alias("count"),
    )


def word_index(df: DataFrame, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """``word, file_name, lines``: the numbers of a file's lines that hold the word, ascending, each once."""
    held = df.select("file_name", "line_no", F.explode(F.array_distinct(word_tokens(F.col("value"), delimiters))).alias("word"))
    return held.groupBy("word", "file_name").agg(F.sort_array(F.collect_set("line_no")).alias("lines"))


def _with_totals(rows: DataFrame, totals: DataFrame, word: str, spread: int = 16) -> DataFrame:
    """Join ``totals``, one row per ``word``, to rows of which very many may share a word.

    Rows of a word are dealt out to ``spread`` tasks, and its total goes to each of them.
    """
    slot = F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int")
    everywhere = totals.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return rows.withColumn("_slot", slot).join(everywhere, [word, "_slot"]).drop("_slot")


def file_keywords(df: DataFrame, top: int = 10, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """For every file, the ``top`` words that set it apart: ``file_name, rank, word, count, score``.

    A word scores its count times the log of how rare files with it are (TF-IDF),
    rounded to six decimals; a word of every file scores 0.  Ties go to the first
    word in code-point order.
    """
    counts = word_count_per_file(df, delimiters)
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    total = df.where(F.size(word_tokens(F.col("value"), delimiters)) > 0).agg(F.count_distinct("file_name")).scalar()
    score = F.round(F.col("count") * F.log(total / F.col("files")), 6)
    best = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "word")
    scored = _with_totals(counts, files, "word").withColumn("score", score)
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= top)
    return ranked.select("file_name", "rank", "word", "count", "score")


def word_phrases(df: DataFrame, least: int = 5, significant: float = 10.83, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """Pairs of words that follow each other in a line far more often than chance explains.

    Returns ``word, next_word, count, expected, score``, where the score is Dunning's
    log-likelihood ratio; 10.83 is reached by chance once in a thousand pairs.
    Pairs found fewer than ``least`` times or no more often than expected are left out.
    """
    tokens = df.select(word_tokens(F.col("value"), delimiters).alias("t")).where(F.size("t") > 1)
    follow = F.zip_with(
        F.slice("t", F.lit(1), F.size("t") - 1), F.slice("t", F.lit(2), F.size("t") - 1), lambda a, b: F.struct(a.alias("word"), b.alias("next_word"))
    )
    pairs = tokens.select(F.inline(follow)).groupBy("word", "next_word").agg(F.count("*").alias("count"))
    total = tokens.agg(F.coalesce(F.sum(F.size("t") - 1), F.lit(0))).scalar()
    starts = pairs.groupBy("word").agg(F.sum("count").alias("starts"))
    ends = pairs.groupBy("next_word").agg(F.sum("count").alias("ends"))
    found = _with_totals(_with_totals(pairs.where(F.col("count") >= least), starts, "word"), ends, "next_word")
    found = found.withColumn("total", total)

    def cell(pairs: Column, row: Column, column: Column) -> Column:
        return F.when(pairs > 0, pairs * F.log(pairs / (row * column / F.col("total")))).otherwise(0.0)

    n, a, b, both = F.col("total"), F.col("starts"), F.col("ends"), F.col("count")
    score = 2 * (cell(both, a, b) + cell(a - both, a, n - b) + cell(b - both, n - a, b) + cell(n - a - b + both, n - a, n - b))
    scored = found.select("word", "next_word", "count", (a * b / n).alias("expected"), score.alias("score"))
    return scored.where((F.col("count") > F.col("expected")) & (F.col("score") >= significant))


def vocabulary_size_approx(df: DataFrame, relative_error: float = 0.005, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """One row ``words``: a HyperLogLog++ estimate of the distinct words.

    Each task folds its words into a fixed-size sketch; only sketches are
    shuffled, never the words.
    """
    return words(df, delimiters=delimiters).agg(
        F.approx_count_distinct("word", rsd=relative_error).cast("double").alias("words")
    )


def frequent_words(df: DataFrame, share: float = 0.001, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences, with their counts.

    Counts are exact (map-side combined), which meets any error bound; the
    total is a scalar subquery, a pass over the lines that shuffles one number a task.
    """
    total = df.agg(F.coalesce(F.sum(F.size(word_tokens(F.col("value"), delimiters))), F.lit(0))).scalar()
    counts = count_by_word(words(df, delimiters=delimiters))
    return counts.where(F.col("count") >= F.lit(share) * total)
