import itertools
import random
import re
from collections import Counter

import pytest

from stationlake.llm import spelling
from stationlake.operators.frames import create_local_dataframe
from tests.llm.corpus import documents, in_order, edge_case_rows, rows_of


def is_within_one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[a-z\xC0-\xFF]+", (text or "").encode().lower().decode())


def reference_groups(counts: dict[str, int]) -> list[tuple]:
    """Group spelling variants by brute-force comparison of all word pairs."""
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = (
            best if best is not None and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word: str) -> str:
        return word if parents[word] is None else find_root(parents[word])

    return in_order(
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    )


def run_group_variants(spark, counts: dict[str, int], **settings) -> list[tuple]:
    vocabulary_df = create_local_dataframe(
        spark, counts.items(), "word string, n bigint"
    )
    return rows_of(
        spelling.group_variants(vocabulary_df.selectExpr("*", "1 hash"), **settings)
    )


@pytest.mark.parametrize("settings", [{}, {"alphabets": (2, 3), "max_class": 4}])
def test_groups_match_brute_force_reference(spark, settings):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("abié\U0001f600", k=rng.randint(0, 6))) for _ in range(900)
    ]
    # These letters map to one symbol in the first alphabet, so the words share a reduced form.
    words += map("".join, itertools.product("aiq", repeat=5))
    counts = {word: rng.choice([3, 3, 5, 6, 12, 24, 100]) for word in words}
    assert run_group_variants(spark, counts, **settings) == reference_groups(counts)


def test_handles_long_variant_chains_and_very_long_words(spark):
    counts = {"chain" + "x" * step: 3 * 2**step for step in range(20)}
    long_word = "".join(random.Random(1).choices("abcdefgh", k=200_000))
    counts |= {
        long_word: 9,
        long_word[:777] + long_word[778:]: 3,
        long_word + "z": 4,
        long_word[::-1]: 3,
        "y" * 100_000: 3,
    }
    actual = run_group_variants(spark, counts)
    assert actual == reference_groups(counts)
    assert ("chain", "chainx", "chain" + "x" * 19, 3, 1, 6) in actual


def test_groups_words_from_edge_case_rows_and_empty_input(spark):
    rows = [
        *edge_case_rows()[:10],
        (None, "Colour COLOR colour1colour ÉCOLE École a×b÷c Āāāāā"),
    ] * 3
    counts = Counter(word for _, text in rows for word in reference_words(text))
    expected_counts = {
        word: n for word, n in counts.items() if len(word) >= 5 and n >= 3
    }
    assert {"colour", "color", "École", "école", "a×b÷c"} < expected_counts.keys()
    for docs, expected_groups in ((rows, reference_groups(expected_counts)), ([], [])):
        vocabulary_df = spelling.count_words(
            spelling.tokenize_words(documents(spark, docs))
        )
        assert rows_of(spelling.group_variants(vocabulary_df)) == expected_groups
