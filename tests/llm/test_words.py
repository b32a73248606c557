"""Names of words: equal words get equal names, different ones different names."""

from __future__ import annotations

from patchwise.llm.words import LONG_WORD, word_names


def test_long_regular_words_have_names_of_their_own():
    # Made-up words of the kind that makes sums of powers modulo 2**64 meet.
    one, other = "a", "b"
    for _ in range(12):
        one, other = one + other, other + one
        for lane in (0, 1):
            names = word_names(f"{one} {other} {one.upper()}".encode(), lane, lower=True)
            assert names[0] == names[2] != names[1]
            assert len(set(word_names(f"{one} {other} {one.upper()}".encode(), lane).tolist())) == 3


def test_a_word_keeps_its_name_wherever_it_stands():
    for length in (1, LONG_WORD, LONG_WORD + 1):
        word = "é" * (length // 2) + "x" * (length % 2)
        names = word_names(f"  {word}\n some words before it {word}".encode())
        assert names[0] == names[-1]
