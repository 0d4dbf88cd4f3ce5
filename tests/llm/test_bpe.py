import os
import random

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm import queries
from hireloom.llm.bpe import SPLIT_PATTERN, PrefixEncoder, read_ranks
from tests.llm.corpus import edited, records

EDGE_CASE_CHARS = "aaabeht s'lv  \n\r\t\x0b\x1c\x85\xa0\u2003\u200b0123=-!é日本😀\0"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks)


@settings(max_examples=300)
@given(texts=st.lists(st.text() | st.text(EDGE_CASE_CHARS)))
def test_token_ids_match_tiktoken(encoder, expected, texts):
    assert [ids.tolist() for ids in encoder.encode(texts)] == [
        expected(text) for text in texts
    ]


def test_concatenated_tokens_match_tiktoken(ranks, encoder, expected):
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore").strip() for token in ranks]
    texts = ["".join(rng.choices(tokens, k=4)) for _ in range(5_000)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [
        expected(text) for text in texts
    ]


@pytest.mark.parametrize("alphabet", [EDGE_CASE_CHARS, "aehnrst", "a", "= "])
def test_incremental_reencode_matches_full_encode(encoder, expected, alphabet):
    rng, text, prefix_table = random.Random(2), "", []
    for _ in range(150):
        text = "".join(edited(rng, text, rng.randrange(3), alphabet))
        text += "".join(rng.choices(alphabet, k=rng.choice([0, 0, 7])))
        ids, prefix_table = encoder.reencode(text, prefix_table)
        assert ids == expected(text) and prefix_table == encoder.reencode(text, [])[1]


def test_reencode_recomputes_only_entries_near_edit(ranks, expected):
    encoder = PrefixEncoder(ranks)
    word = "".join(random.Random(3).choices("aehnrst", k=20_000))
    _, prefix_table = encoder.reencode(f"one {word} three", [])
    calls = []
    original_last_token = encoder._last_token
    encoder._last_token = lambda *args: calls.append(None) or original_last_token(*args)
    edited_text = f"one {word[:9_000]}xyz{word[9_001:]} three"
    assert encoder.reencode(edited_text, prefix_table)[0] == expected(edited_text)
    assert len(calls) < 300
