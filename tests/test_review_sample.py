import pytest
from pyspark.sql import functions as F

from casebook.plans.review_sample import case_review_sample, priority_sample, review_sample


def test_shares_follow_the_weights_and_sums_are_right_on_average(spark):
    rows = spark.range(300).select(F.col("id").cast("string").alias("k"), F.when(F.col("id") < 3, 500).otherwise(1 + F.col("id") % 4).alias("w")).cache()
    drawn, total, odd = {}, 0.0, 0.0
    seeds = 120
    for seed in range(seeds):
        found = priority_sample(rows, "k", "w", 60, seed).collect()
        assert len(found) == 60 == len({r.k for r in found})
        for r in found:
            drawn[r.w] = drawn.get(r.w, 0) + 1
        total += sum(r.stands_for for r in found)
        odd += sum(r.stands_for for r in found if int(r.k) % 2)
    assert drawn[500] == 3 * seeds  # too heavy ones always
    each = {w: drawn[w] / sum(i % 4 == w - 1 for i in range(3, 300)) for w in (1, 2, 3, 4)}
    assert all(abs(each[w] / each[1] / w - 1) < 0.15 for w in (2, 3, 4))
    assert abs(total / seeds / 300 - 1) < 0.04 and abs(odd / seeds / 150 - 1) < 0.06


def test_order_repeats_and_partitions_do_not_matter(spark):
    cases = spark.range(500).select(F.concat(F.lit("MP"), "id").alias("missing_per_rec"))
    updates = spark.range(900).select(F.col("id").alias("update_id"), F.concat(F.lit("MP"), (F.col("id") * 7 % 600).cast("string")).alias("missing_per_rec"))
    once = review_sample(cases, updates, 50, 3).collect()
    again = review_sample(cases.union(cases).repartition(5), updates.union(updates).orderBy(F.desc("update_id")), 50, 3).collect()
    assert sorted(once) == sorted(again) and sorted(once) != sorted(review_sample(cases, updates, 50, 4).collect())
    everything = review_sample(cases, updates, 1000).collect()
    assert len(everything) == 500 and {r.stands_for for r in everything} == {1.0}
    assert sum(r.amendments for r in everything) == sum(i * 7 % 600 < 500 for i in range(900))
    assert review_sample(cases.limit(0), updates).count() == 0


@pytest.mark.parametrize("folder", ["sf01"])
def test_stored_cases(spark, folder, request):
    path = request.getfixturevalue(folder)
    found = case_review_sample(spark, path).collect()
    records = spark.read.parquet(f"{path}/missing_persons.parquet").select("missing_per_rec").distinct().count()
    assert len(found) == 1000 and abs(sum(r.stands_for for r in found) / records - 1) < 0.2
