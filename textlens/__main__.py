"""Command line: ``python -m textlens <command> --tables DIR [--out DIR]``.

Commands:

* ``run``      train and evaluate both classifiers and write every report
* ``profile``  write the corpus quality, duplicate and per-author reports
* ``explain``  write every held-out tweet's explanation as JSON lines

The session comes from ``SparkSession.builder.getOrCreate()`` (with the web
UI off), so master, memory and ``spark.checkpoint.dir`` are set the usual way
(``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="textlens", description="Explainable tweet sentiment jobs on Spark.")
    parser.add_argument("command", choices=("run", "profile", "explain"))
    parser.add_argument("--tables", required=True, help="folder holding tweets.parquet (and tweet_feed.parquet)")
    parser.add_argument("--out", help="output folder (default: below spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"textlens-{args.command}")
        .config("spark.ui.enabled", "false")  # batch jobs; no web UI port is opened
        .getOrCreate()
    )
    if args.command == "run":
        from textlens.plans.jobs import sentiment_model_run

        sentiment_model_run(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "profile":
        from textlens.plans.corpus import job_dir
        from textlens.plans.profiling import corpus_quality_profile, duplicate_tweet_report, user_polarity_counts

        out = job_dir(spark, "profile", args.out)
        for name, query in (
            ("corpus_quality_profile", corpus_quality_profile),
            ("duplicate_tweet_report", duplicate_tweet_report),
            ("user_polarity_counts", user_polarity_counts),
        ):
            query(spark, args.tables).write.mode("overwrite").parquet(os.path.join(out, name))
        print(out)
    else:
        from textlens.plans.corpus import job_dir
        from textlens.plans.models import explain_predictions
        from textlens.sources.reports import write_json_lines

        out = os.path.join(job_dir(spark, "explain", args.out), "explanations")
        write_json_lines(explain_predictions(spark, args.tables), out, limit=None)
        print(out)


if __name__ == "__main__":
    main()
