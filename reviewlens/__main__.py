"""Command-line runner: ``spark-submit -m reviewlens`` or ``python -m reviewlens``.

    python -m reviewlens commands   <tables> <out>   # one text report per command file
    python -m reviewlens pagerank   <tables> <out>   # top 100 reviewers as report lines
    python -m reviewlens recommend  <tables> <out>   # recommendation blocks per request file
    python -m reviewlens map        <tables>         # prints MAP Value is<value>
    python -m reviewlens ingest     <tables> <store> # parse delivered files into a store
    python -m reviewlens query      <tables> <name>  # show any job of reviewlens.plans.jobs

``<tables>`` is a folder of the parquet tables; outputs are folders of text
files. The session comes from ``SparkSession.builder``, so cluster settings
given to spark-submit apply.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reviewlens.plans import command_report, ingest, jobs, reports
from reviewlens.sources.tables import read_reviews, read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reviewlens")
    parser.add_argument("mode", choices=["commands", "pagerank", "recommend", "map", "ingest", "query"])
    parser.add_argument("tables")
    parser.add_argument("target", nargs="?")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reviewlens-{args.mode}").getOrCreate()
    if args.mode == "commands":
        command_report.write_command_reports(
            read_reviews(spark, args.tables), read_table(spark, args.tables, "command_lines"), args.target)
    elif args.mode == "pagerank":
        reports.write_lines(jobs.reviewer_pagerank_report(spark, args.tables), args.target)
    elif args.mode == "recommend":
        reports.write_recommendation_files(jobs.recommendation_report(spark, args.tables),
                                           read_table(spark, args.tables, "review_requests"), args.target)
    elif args.mode == "map":
        jobs.als_map_evaluation(spark, args.tables)
    elif args.mode == "ingest":
        ingest.load_lines(read_table(spark, args.tables, "review_lines"), args.target)
        base = read_reviews(spark, args.tables)
        print(ingest.review_table_after_load(base, args.target).count(), "reviews after the load")
    else:
        getattr(jobs, args.target)(spark, args.tables).show(50, truncate=False)


if __name__ == "__main__":
    main()
