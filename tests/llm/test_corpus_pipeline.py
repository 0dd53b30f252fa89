import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from playtally.llm.bpe import Tokenizer, read_ranks
from playtally.scratch import materialize
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    random_words,
    with_clashing_columns,
)


def line(seed, n_words=120):
    return " ".join(random_words(seed, n_words))


@pytest.fixture
def docs(spark):
    rows = [
        (1, line(1), "en", "a"),
        (1, line(1), "en", "a"),
        (2, f"{line(2)}\n{line(1)}", None, None),
        (3, line(1), "en", "a"),
        (4, line(1) + " more", "en", "a"),
        (5, line(5).upper(), "en", "a"),
        (6, None, "en", "a"),
        (7, "", "en", "a"),
        (None, line(8, 60_000), "en", "b"),
    ]
    return with_clashing_columns(
        make_documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    )


def test_each_stage_produces_expected_documents(spark, docs):
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""), name)
        ids_by_stage[name] = sorted(
            row.doc_id or 0 for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage == {
        "quality_rules": [0, 1, 1, 2, 3, 4],
        "line_dedup": [0, 1, 1, 2, 4],
        "jaccard_join": [0, 1, 2],
        "source_mixing": [0, 1, 1, 1, 2, 2, 2],
        "bpe_encoding": [0, 1, 1, 1, 2, 2, 2],
    }
    decoded = Tokenizer(spark, read_ranks()).decode(docs).filter("doc_id = 2").first()
    assert (decoded.text, decoded.n_chars) == (line(2), len(line(2)))
    assert decoded.n_tokens == len(decoded.token_ids) and preserves_clashing_columns(
        docs
    )


def test_empty_corpus_returns_no_rows(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
