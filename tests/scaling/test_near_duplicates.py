from playtally.llm.jaccard import jaccard_components
from tests.llm.corpus import make_documents, random_words
from tests.support import sorted_rows


def test_duplicate_text_yields_one_row_per_shard_across_input_partitions(
    spark, written_plans
):
    text = " ".join(random_words(1, 204))
    duplicates = make_documents(spark, [(n, text) for n in range(12)]).repartition(12)
    assert sorted_rows(jaccard_components(duplicates)) == [
        (n, 200, 0) for n in range(12)
    ]
    (path,) = (path for path in written_plans if "/shingles-" in path)
    assert spark.read.parquet(path).filter("bundle IS NOT NULL").count() == 8
