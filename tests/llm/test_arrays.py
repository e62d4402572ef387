import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from fundmill.llm.tokens import Encoder, tokenizer_path
from fundmill.llm.words import NON_ALPHANUMERIC, split_words

FRAGMENTS = [
    *"aZs1 \n\t\r.,!#'éÿ÷× \u0085 　́\x00\x1cΣİ中😀",
    "'s",
    "the",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_and_hashes_match_regex_reference(texts):
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    words = split_words(pa.array(["skipped", *texts])[1:], NON_ALPHANUMERIC)
    flat_words = sum(expected, [])
    hashes = words.hashes()
    assert words.to_arrow().to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, hashes.values)))
        == len(set(flat_words))
        == len(set(hashes.values))
    )
    distinct, counts = hashes.tally()
    assert distinct.sizes.tolist() == [len(set(doc_words)) for doc_words in expected]
    assert sorted(counts) == sorted(
        count for doc_words in expected for count in Counter(doc_words).values()
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    return Encoder(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    assert encoder.by_word
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = Encoder(str(tmp_path / "prefixed.json"), end_id=7)
    text = "One, two.\nThree"
    assert not encoder.by_word
    assert encoder.encode(pa.array([text])).values.tolist() == [
        *tokenizer.encode(text).ids,
        7,
    ]
