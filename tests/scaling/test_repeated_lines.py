from corpus_pipeline import deduplicate_lines
from tests.llm.corpus import make_documents


def test_line_shared_by_all_documents_is_salted_without_extra_join(
    spark, no_broadcast, written_plans
):
    # Synthetic documents that all share one line.
    docs = make_documents(
        spark, [(n, f"story number {n}\nshare this page") for n in range(200)]
    )
    texts = dict(deduplicate_lines(spark, docs, "").select("doc_id", "text").collect())
    assert texts.pop(0) == "story number 0\nshare this page"
    assert texts == {n: f"story number {n}" for n in range(1, 200)}
    (plan,) = (plan for path, plan in written_plans.items() if "/extensions-" in path)
    assert "_salt" in plan and plan.count("Join") == 1
