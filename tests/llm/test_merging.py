import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import merging
from orderlake.llm.arrays import sizes_to_offsets

SYMBOL = st.integers(0, 4)
RULES = st.dictionaries(
    st.tuples(SYMBOL, SYMBOL),
    st.tuples(st.integers(0, 3), st.integers(5, 6)),
    max_size=12,
)


def brute_force(word, rules):
    while candidates := [
        (rules[pair][0], index)
        for index, pair in enumerate(zip(word, word[1:]))
        if pair in rules
    ]:
        _, index = min(candidates)
        word = [
            *word[:index],
            rules[word[index], word[index + 1]][1],
            *word[index + 2 :],
        ]
    return word


@settings(deadline=None, max_examples=60)
@given(RULES, st.lists(st.lists(SYMBOL, max_size=9), max_size=6))
def test_merge_matches_brute_force_for_short_and_long_words(rules, words):
    rules |= {(5, 5): (1, 7), (6, 0): (0, 8), (1, 7): (2, 9)}
    words = [*words, *(word * 20 for word in words)]
    merger = merging.PairMerger(
        (*pair, *rank_and_id) for pair, rank_and_id in rules.items()
    )
    ids, offsets = merger.merge(
        np.array(sum(words, []), np.int32), sizes_to_offsets(list(map(len, words)))
    )
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [brute_force(word, rules) for word in words]


def test_rejects_out_of_range_token_ids():
    with pytest.raises(ValueError, match="token ids"):
        merging.PairMerger([(0, 1, 0, 1 << merging.ID_BITS)])
