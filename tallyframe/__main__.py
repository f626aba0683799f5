"""Command-line entry for the file-to-file jobs.

    spark-submit -m tallyframe word-count IN OUT
    python -m tallyframe text-to-csv IN OUT
    python -m tallyframe orders-load EXPORT_ROWS ORDERS_TABLE REJECTS_OUT

EXPORT_ROWS is a Parquet table of export lines with the seven text columns
source_file, line_no, orderId, itemId, quantity, price, timestamp.
"""

from __future__ import annotations

import argparse

from tallyframe.functions.text import LETTER_DELIMITERS, WORD_DELIMITERS
from tallyframe.plans.orders import orders_load_job
from tallyframe.plans.text import text_to_csv_job, word_count_job
from tallyframe.session import build_session

def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyframe")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("word-count", "text-to-csv"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--format", default="text", help="input format: text, or a format with a 'value' column")
        if name == "word-count":
            p.add_argument("--letters-only", action="store_true", help="split at anything but letters, digits and apostrophes")
    p = sub.add_parser("orders-load")
    p.add_argument("exports", help="Parquet table of export lines")
    p.add_argument("table", help="orders table folder to append to")
    p.add_argument("rejects", help="new folder for rejected lines")
    args = parser.parse_args(argv)

    spark = build_session(f"tallyframe-{args.job}")
    if args.job == "word-count":
        delimiters = LETTER_DELIMITERS if args.letters_only else WORD_DELIMITERS
        word_count_job(spark, args.input, args.output, args.format, delimiters)
    elif args.job == "text-to-csv":
        text_to_csv_job(spark, args.input, args.output, args.format)
    else:
        rows = spark.read.parquet(args.exports)
        orders_load_job(spark, rows, args.table, args.rejects)


if __name__ == "__main__":
    main()
