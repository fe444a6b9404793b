from collections import Counter

import pytest

from stationlake.llm import frames, heavy_hitters
from stationlake.operators.frames import create_local_dataframe
from tests.llm.corpus import prose

WORD_DISTRIBUTIONS = {
    "steep": prose(1, 5000).split(),
    # The top words' hash buckets have counts no higher than buckets where rarer words collide.
    "flat": [f"w{n}" for n in range(3000)] + ["x", "y", "z"] * 2,
    "few": ["b", "a", "b", "é"],
    "too small": ["a"],
}


@pytest.mark.parametrize(
    "n_buckets, max_broadcast_bytes, share", [(4096, 1 << 20, 0.01), (64, 0, 1.0)]
)
def test_top_words_match_exact_counts(
    spark, monkeypatch, n_buckets, max_broadcast_bytes, share
):
    monkeypatch.setattr(heavy_hitters, "_BUCKETS", n_buckets)
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rows = [
        (lang, word) for lang, words in WORD_DISTRIBUTIONS.items() for word in words
    ]
    occurrences = create_local_dataframe(spark, rows, "lang string, word string")
    sample = occurrences.sample(share, seed=1)
    actual = {
        row.lang: (row.size, [(entry.word, entry.n) for entry in row.commonest])
        for row in heavy_hitters.find_top_words(
            occurrences, sample, 5, min_size=2
        ).collect()
    }
    assert actual == {
        lang: (len(words), Counter(sorted(words)).most_common(5))
        for lang, words in WORD_DISTRIBUTIONS.items()
        if lang != "too small"
    }
