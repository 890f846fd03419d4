"""The command line writes its reports."""

import os
import tempfile

from textlens.__main__ import main


def test_profile_and_explain_commands(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-cli-")
    main(["profile", "--tables", small_dir, "--out", out])
    assert {"corpus_quality_profile", "duplicate_tweet_report", "user_polarity_counts"} <= set(os.listdir(out))
    assert spark.read.parquet(os.path.join(out, "corpus_quality_profile")).count() > 0
    main(["explain", "--tables", small_dir, "--out", out])
    assert spark.read.json(os.path.join(out, "explanations")).count() > 0
