"""The published model's codes against the dictionary of all training rows."""

from txnguard.operators import features


def test_model_inputs_use_the_dictionary_of_all_training_rows(spark, odd_dir):
    codes = {(r.column_name, r.value): r.code for r in features.label_encode(spark, odd_dir).collect()}
    rows = features.distinct_transactions(spark, odd_dir).select("record_index", "merchant", "category", "gender")
    stored = {r.record_index: r for r in rows.collect()}
    got = features.features_enhanced(spark, odd_dir).collect()
    assert got
    for row in got:
        for column in ("merchant", "category", "gender"):
            assert row[column] == codes.get((column, stored[row.record_index][column]), -1)


def test_dictionaries_are_broadcast(spark, sf_dir):
    plan = features.features_original(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 3 and "SortMergeJoin" not in plan
