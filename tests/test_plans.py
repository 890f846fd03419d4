"""Physical plans: explanations and scoring stay in the JVM and shuffle nothing by key."""

from pyspark.sql import functions as F

from textlens.functions.text import clean_tokens
from textlens.operators.prepare import clean_corpus, train_test_split
from textlens.plans import stand_in
from textlens.sources.tables import read_raw_tweets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_explanations_have_no_python_and_no_key_shuffle(spark, small_dir):
    plan = _plan(stand_in.signed_top_tokens(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "hashpartitioning" not in plan.lower()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = _plan(stand_in.fixed_weight_predictions(spark, small_dir))
    assert "ReadSchema: struct<target:string,id:string,text:string>" in plan
    assert "PushedFilters: [IsNotNull(text), In(target, [0,4])]" in plan


def test_tokens_are_found_not_split_off(spark, small_dir):
    # Splitting at what lies between tokens takes about five times as long.
    plan = _plan(read_raw_tweets(spark, small_dir).select(clean_tokens("text")))
    assert "regexp_extract_all(" in plan and "split(" not in plan


def test_random_split_option_covers_all_rows(spark, small_dir):
    clean = clean_corpus(read_raw_tweets(spark, small_dir))
    train, test = train_test_split(clean, key=None)
    assert train.count() + test.count() == clean.count()
    train_k, test_k = train_test_split(clean)
    assert train_k.join(test_k, "doc_id").count() == 0
    assert train_k.where(F.col("split") != "train").count() == 0


def test_vocabulary_fit_is_one_keyed_shuffle(spark, small_dir):
    from textlens.operators import features
    from textlens.plans.corpus import labelled_rows

    train = labelled_rows(spark, small_dir).where(F.col("split") == "train")
    cls = type(train)
    original = cls.collect
    seen = []

    def spy(self):
        seen.append(_plan(self))
        return original(self)

    cls.collect = spy
    try:
        features.fit_text_features(train)
    finally:
        cls.collect = original
    # The persisted counts print their plan as run and as first planned.
    plan = seen[-1].lower().split("initial plan")[0]
    assert plan.count("hashpartitioning(token") == 1
    assert "union" not in plan and "takeorderedandproject" in plan
