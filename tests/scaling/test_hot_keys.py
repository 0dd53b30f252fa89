from playtally.operators.joins import lookup_join
from playtally.operators.skew import with_salt_count
from tests.scaling.plans import executed_plan
from tests.support import sorted_rows


def test_lookup_with_hot_key_uses_single_salted_join(spark, no_broadcast):
    facts = spark.range(1000).selectExpr("id AS seq", "if(id < 500, 0, id) AS key")
    joined = lookup_join(facts, spark.range(1000).toDF("key"), "key")
    assert "_salt" in executed_plan(joined) and executed_plan(joined).count("Join") == 1
    assert joined.count() == 1000


def test_only_hot_keys_get_multiple_salts(spark):
    (key_hash,) = spark.sql("SELECT xxhash64(1L)").first()
    salt_counts = {key_hash: 5, -(2**63): 2, 2**63 - 1: 9}
    assert sorted_rows(with_salt_count(spark.range(3), ["id"], salt_counts)) == [
        (0, 1),
        (1, 5),
        (2, 1),
    ]
    assert sorted_rows(with_salt_count(spark.range(1), ["id"], {})) == [(0, 1)]
