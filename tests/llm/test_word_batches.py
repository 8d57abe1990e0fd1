"""Test batch tokenization against a regular expression applied to each text."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from kithrank.llm.corpus import WORD_PATTERN
from kithrank.llm.word_batches import distinct_hashes, hash_words, split_words


def assert_split_matches_regex(texts: pa.Array):
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts.to_pylist()]
    expected_words = [word for text in expected for word in text]
    words = split_words(texts)
    assert words.lengths.tolist() == list(map(len, expected))
    assert words.spellings.take(words.codes).to_pylist() == expected_words
    assert len(words.spellings) == len(set(expected_words))
    assert words.hashes().view(np.uint64).tolist() == [
        xxhash.xxh3_64_intdigest(word.encode()) for word in expected_words
    ]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_split_words_handles_sliced_batches(kind):
    rng = random.Random(1)
    # Synthetic texts mixing whitespace, adjacent ASCII code points, and UTF-8 characters of up to four bytes.
    texts = [
        "".join(rng.choices("ab!\0\x08\t\n\v\f\r\x0e\x1f \xa0ж𝒳", k=rng.randrange(30)))
        for _ in range(400)
    ]
    for start, size in ((0, 400), (1, 399), (137, 50), (399, 1)):
        assert_split_matches_regex(pa.array(texts, kind).slice(start, size))


@pytest.mark.parametrize(
    "texts", [[], [""], [None, " \n"], ["a"], [None, "a", "", "a"]]
)
def test_split_words_handles_empty_and_small_batches(texts):
    assert_split_matches_regex(pa.array(texts, pa.string()))


def test_words_differing_by_one_byte_do_not_collide():
    words = [
        padding * prefix_len + "b" + padding * suffix_len
        for padding in "a\0"
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    assert_split_matches_regex(pa.array([" ".join(words), "\t".join(reversed(words))]))


def test_typical_length_words_avoid_per_word_python_calls(monkeypatch):
    calls = []
    original_digest = xxhash.xxh3_64_intdigest
    texts = pa.array(
        [" ".join(f"{number:0{4 + number % 13}}" for number in range(5000))]
    )
    assert_split_matches_regex(texts)
    monkeypatch.setattr(
        xxhash,
        "xxh3_64_intdigest",
        lambda word: calls.append(word) or original_digest(word),
    )
    assert len(split_words(texts).spellings) == 5000 and not calls


@pytest.mark.parametrize("count", [0, 1, 4000])
def test_hash_words_matches_dictionary_encoded_hashes(count):
    rng = random.Random(2)
    texts = pa.array(
        ["".join(rng.choices("abc\0ж𝒳  ", k=rng.randrange(150))) for _ in range(count)],
        pa.string(),
    )
    assert_split_matches_regex(texts)
    words, (hashes, lengths) = split_words(texts), hash_words(texts)
    assert np.array_equal(hashes, words.hashes()) and np.array_equal(
        lengths, words.lengths
    )


@pytest.mark.parametrize("bits", [3, 14, 63])
def test_distinct_hashes_are_exact_when_leading_bits_collide(bits):
    rng = np.random.default_rng(bits)
    hashes = rng.choice(rng.integers(-(2**bits), 2**bits, 700), 3000)
    (indices, codes), (unique_hashes, inverse) = distinct_hashes(hashes), np.unique(
        hashes, return_inverse=True
    )
    assert np.array_equal(hashes[indices], unique_hashes) and np.array_equal(
        codes, inverse
    )
