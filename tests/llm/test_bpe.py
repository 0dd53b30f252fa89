import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from playtally.llm import jobs
from playtally.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_stream,
    read_ranks,
    build_decode_table,
)
from playtally.llm.transducer import MergeTransducer
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    sample_rows,
    with_clashing_columns,
)
from tests.support import sample_dir, make_table

BYTE_RANKS = {bytes((byte,)): byte for byte in range(256)}


def tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_digests_match_tiktoken(spark):
    expected = set()
    encoding = tiktoken_encoding(read_ranks())
    for doc in sample_rows("documents"):
        ids = encoding.encode_ordinary(doc["text"])
        digests = map(
            hashlib.sha256, (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        )
        expected.add(
            (doc["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert set(jobs.token_round_trip(spark, sample_dir("sf0.01")).collect()) == expected


@settings(max_examples=300, deadline=None)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    texts=st.lists(st.text("abc", min_size=1, max_size=40), max_size=8),
    max_states=st.sampled_from([3, 1000]),
)
def test_transducer_matches_tiktoken_for_any_merge_order(tokens, texts, max_states):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    transducer = MergeTransducer(ranks, max_states)
    encoding = tiktoken_encoding(ranks, ".+")
    for text in texts:
        assert transducer.encode(text.encode()) == encoding.encode_ordinary(text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    texts = [
        None,
        "",
        "  it's \n\n\t we'LL <|endoftext|> \x00\x1c\x85   ",
        "日本語 Привет 👩‍👩‍👧 ½٣ é",
        "=" * 5_001 + " " * 3_001 + "0" * 999,
        "ab" * 20_000,
        "long text " * 600_000,
    ]
    ranks = read_ranks(name)
    tokenizer = Tokenizer(spark, ranks)
    encoding = tiktoken_encoding(ranks)
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts + texts[:3]])
    )
    result = tokenizer.decode(
        tokenizer.encode(docs.withColumn("token_ids", lit(0))), text_col="back"
    )
    rows = result.collect()
    assert len(rows) == len(texts) + 3 and preserves_clashing_columns(result.limit(2))
    for row in rows:
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")
    assert tokenizer.encode(docs.limit(0)).count() == 0


def test_decode_stream_buffers_incomplete_utf8_sequences():
    decode_table = build_decode_table(BYTE_RANKS)
    chunks = [[byte] for byte in "a€".encode()] + [[0xF0, 0x9F]]
    assert list(decode_stream(chunks, decode_table)) == ["a", "", "", "€", "", "�"]


def test_invalid_ids_and_bytes_become_replacement_characters(spark):
    tokenizer = Tokenizer(spark, BYTE_RANKS)
    encoded = make_table(
        spark, "token_ids array<int>", [(None,), ([97, None, 999, 0xFF],)]
    )
    assert [row.text for row in tokenizer.decode(encoded).collect()] == [
        "",
        "a" + "�" * 3,
    ]
    # Deliberately invalid UTF-8.
    malformed = spark.sql("SELECT string(x'61ff') AS text")
    assert tokenizer.encode(malformed).select("token_ids").first()[0] == list(
        "a�".encode()
    )
