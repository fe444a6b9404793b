import re

import pytest

from stationlake.llm import decontamination
from stationlake.operators.frames import create_local_dataframe
from tests.llm.corpus import documents, in_order, edge_case_rows, prose, rows_of

LONG_TEXT = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mü"
BENCHMARK_ITEMS = [(9, LONG_TEXT), (10, LONG_TEXT), (2, "Two, words!"), (2, "a a a")]
BENCHMARK_ITEMS += [(3, None), (4, "..."), (None, "line")]
ROWS = [
    (20, f"Intro: {LONG_TEXT.upper().replace(' ', ', ')}. Outro"),
    (21, "alpha beta gamma delta epsilon zeta eta theta iota"),
    (22, "kappa lambda mü two"),
    (23, f"words é {LONG_TEXT} two_words and two words"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def reference_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_overlap(doc_id, text) -> tuple:
    words = reference_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = reference_words(item)
        n = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + n]) for start in range(len(item) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 80])
def test_overlaps_match_brute_force_reference(spark, max_broadcast_bytes):
    rows = edge_case_rows() + ROWS
    overlaps_df = decontamination.find_overlaps(
        documents(spark, rows),
        benchmark(spark),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = in_order(reference_overlap(*row) for row in rows)
    assert rows_of(overlaps_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_passes_materialize_only_distinct_matching_texts(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = decontamination.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    docs_df = documents(spark, [ROWS[0]] * 30 + [(n, prose(n)) for n in range(50)])
    overlaps_df = decontamination.find_overlaps(
        docs_df, benchmark(spark, BENCHMARK_ITEMS[:2]), max_broadcast_bytes=1
    )
    assert rows_of(overlaps_df.filter("n_hit > 0"), "item_ids") == [(["10", "9"],)] * 30
    assert [(df.columns, df.count()) for df in materialized_dfs] == [
        (["digest", "overlap"], 1)
    ]


def test_distinguishes_ngrams_with_colliding_hashes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", decontamination._MULTIPLIER * 0)
    overlaps_df = decontamination.find_overlaps(
        documents(spark, ROWS), benchmark(spark)
    )
    expected = in_order(reference_overlap(*row) for row in ROWS)
    assert rows_of(overlaps_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = documents(spark, [*ROWS, (1, None), (2, prose(1))])
    cleaned_df = decontamination.remove_overlaps(docs_df, benchmark(spark))
    uncontaminated_df = decontamination.drop_contaminated(docs_df, benchmark(spark))
    assert cleaned_df.dtypes == uncontaminated_df.dtypes == docs_df.dtypes
    uncontaminated_rows = [ROWS[1], ROWS[2], (1, None), (2, prose(1))]
    expected = [(20, "Intro: , MÜ. Outro"), (23, "words é  and "), *uncontaminated_rows]
    assert rows_of(cleaned_df, "doc_id", "text") == in_order(expected)
    assert rows_of(uncontaminated_df, "doc_id", "text") == in_order(uncontaminated_rows)


def test_handles_empty_inputs(spark):
    overlaps_df = decontamination.find_overlaps(
        documents(spark, ROWS), benchmark(spark, [])
    )
    assert rows_of(overlaps_df, "n_hit", "item_ids") == [(0, [])] * len(ROWS)
    assert decontamination.find_overlaps(
        documents(spark, []), benchmark(spark)
    ).isEmpty()
