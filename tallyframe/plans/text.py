"""Text jobs and reports over ``text_lines`` (``line_id, file_name, line_no, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import WORD_DELIMITERS, trim_control
from tallyframe.operators import words as W
from tallyframe.operators.ids import dense_ids
from tallyframe.plans import table
from tallyframe.session import new_work_dir
from tallyframe.sources.files import csv_parts_scan, csv_sink, line_projection, text_scan

WORD_COUNT_SCHEMA = "word STRING, count BIGINT"
WORD_INDEX_SCHEMA = "word STRING, file_name STRING, lines ARRAY<INT>"

# Word-count CSV keeps words byte for byte: no whitespace trimming on write or read.
_VERBATIM = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "comment": "\0"}


def _lines(spark: SparkSession, input_path: str, input_format: str) -> DataFrame:
    if input_format == "text":
        return text_scan(spark, input_path)
    return line_projection(spark.read.format(input_format).load(input_path))


# ---------------------------------------------------------------- jobs


def text_to_csv_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "text") -> None:
    """Copy every line into headerless one-column CSV parts quoted with a space.

    Fails if ``output_path`` exists.
    """
    write_lines_csv(_lines(spark, input_path, input_format), output_path)


def write_lines_csv(lines: DataFrame, output_path: str) -> None:
    """Write lines, trimmed of characters up to U+0020, quoted with a space.

    The CSV writer trims a field's start before it quotes and its end after that,
    so a line that ends in spaces keeps them, escaped.
    """
    csv_sink(line_projection(lines), output_path, quote=" ")


def word_count_job(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "text", delimiters: str = WORD_DELIMITERS
) -> None:
    """Write sorted ``word,count`` lines as headerless CSV parts.  Fails if ``output_path`` exists.

    ``delimiters`` is the Java regex of one delimiter run; ``LETTER_DELIMITERS``
    keeps only letters, digits and apostrophes inside words, for noisy text.
    """
    write_word_counts(W.word_count(_lines(spark, input_path, input_format), delimiters), output_path)


def write_word_counts(sorted_counts: DataFrame, output_path: str) -> None:
    """Write already sorted counts; part names follow the sort's range partitions."""
    sorted_counts.write.options(**_VERBATIM).csv(output_path, mode="errorifexists", header=False)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Word counts written by ``write_word_counts``, read back as ``word, count``."""
    return spark.read.options(**_VERBATIM).schema(WORD_COUNT_SCHEMA).csv(path)


def ordered_readback(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV parts below ``path`` in file-name and file order, numbered from 1.

    Each line is trimmed as a line reader does and parsed as a CSV record
    into ``word`` and ``count`` (the writer quotes words such as ``#tag``).
    """
    lines = csv_parts_scan(spark, path, ordered=True)
    numbered = dense_ids(
        lines, [F.col("file_path"), F.col("block_start"), F.col("line_in_block")], 1, id_col="position"
    )
    parsed = F.from_csv(trim_control(F.col("value")), WORD_COUNT_SCHEMA, _VERBATIM)
    return numbered.select("position", parsed.word.alias("word"), parsed["count"].alias("count"))


def write_word_index(index: DataFrame, path: str) -> None:
    """Write a word index as a new folder sorted by word, so that looking one up reads a small part of one file."""
    index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name").write.parquet(path)


def find_word(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """The files and lines of a written index that hold ``word``, in any case."""
    return spark.read.schema(WORD_INDEX_SCHEMA).parquet(index_path).where(F.col("word") == F.lower(F.lit(word)))


# ---------------------------------------------------------------- reports


def _text(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "text_lines")


def text_to_csv(spark: SparkSession, base: str) -> DataFrame:
    """Copy the lines to a new CSV folder, then return the ``line`` of text written for each."""
    out = new_work_dir(spark, "text-to-csv")
    write_lines_csv(_text(spark, base), out)
    return spark.read.text(out, pathGlobFilter="*.csv").select(F.col("value").alias("line"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Write sorted word counts to a new CSV folder and return them as read back."""
    out = new_work_dir(spark, "word-count")
    write_word_counts(W.word_count(_text(spark, base)), out)
    return read_word_counts(spark, out).orderBy("word")


def word_count_ordered_readback(spark: SparkSession, base: str) -> DataFrame:
    """Write sorted counts, then read the parts back in file-name order with positions."""
    out = new_work_dir(spark, "word-count")
    write_word_counts(W.word_count(_text(spark, base)), out)
    return ordered_readback(spark, out)


def line_projection_report(spark: SparkSession, base: str) -> DataFrame:
    """Every line as ``line_id, value``, text unchanged."""
    return line_projection(_text(spark, base), keep=("line_id",))


def lowercase_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line case-folded, so words differing only in case become equal."""
    return W.lowercase_lines(_text(spark, base))


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line's pieces between delimiter runs, empty edge pieces kept."""
    return W.tokenize_lines(_text(spark, base))


def explode_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per piece of every line, with its 0-based position."""
    return W.explode_tokens(W.tokenize_lines(_text(spark, base)))


def drop_empty_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The non-empty pieces of every line, with their positions in the full list."""
    return W.drop_empty_tokens(W.explode_tokens(W.tokenize_lines(_text(spark, base))))


def count_by_word(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every word over all lines, in no particular order."""
    return W.count_by_word(W.words(_text(spark, base)))


def sort_by_word(spark: SparkSession, base: str) -> DataFrame:
    """Counts in word order with their 1-based position."""
    counts = W.count_by_word(W.words(_text(spark, base)))
    return dense_ids(counts, [F.col("word")], 1, id_col="position")


def format_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Every word count as one ``word,count`` text line."""
    return W.format_word_count(W.count_by_word(W.words(_text(spark, base))))


def trim_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line with control characters and spaces stripped from both ends."""
    return W.trim_lines(_text(spark, base))


def distinct_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-blank trimmed lines over all files."""
    return W.distinct_lines(_text(spark, base))


def word_count_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every word within each source file."""
    return W.word_count_per_file(_text(spark, base))


def word_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """For every word: the files it appears in and its total occurrences."""
    return W.word_document_frequency(_text(spark, base))


def word_index(spark: SparkSession, base: str) -> DataFrame:
    """Write an index from every word to its files and lines to a new folder, and return it."""
    out = new_work_dir(spark, "word-index")
    write_word_index(W.word_index(_text(spark, base)), out)
    return spark.read.schema(WORD_INDEX_SCHEMA).parquet(out)


def file_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The ten words that set each source file apart from the others, with their scores."""
    return W.file_keywords(_text(spark, base), 10)


def word_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of words that follow each other far more often than chance explains."""
    return W.word_phrases(_text(spark, base))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent words, ties broken by word."""
    return W.top_words(W.count_by_word(W.words(_text(spark, base))), 100)


def token_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row: lines, blank lines, word occurrences and distinct words."""
    return W.token_totals(_text(spark, base))


def line_token_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per line: length in code points and number of words."""
    return W.line_token_stats(_text(spark, base))


def file_text_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lines, blank lines, words and the longest line."""
    return W.file_text_stats(_text(spark, base))


def vocabulary_size_approx(spark: SparkSession, base: str) -> DataFrame:
    """A HyperLogLog estimate of the number of distinct words."""
    return W.vocabulary_size_approx(_text(spark, base))


def frequent_words_approx(spark: SparkSession, base: str) -> DataFrame:
    """Words making up at least 0.1% of all word occurrences, with their counts."""
    return W.frequent_words(_text(spark, base), share=0.001)
