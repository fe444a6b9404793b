import itertools
import random
import re

import numpy as np
import pytest

from stationlake.llm import licenses
from stationlake.llm.license_texts import LICENSE_CUES, LICENSE_NAMES, LICENSE_PASSAGES
from tests.llm.corpus import (
    documents,
    in_order,
    edge_case_rows,
    get_executed_plan,
    prose,
    rows_of,
)

# Synthetic notices that are not in the classifier's training data.
UNSEEN_NOTICES = {
    "The code here falls under the MIT licence, see the file.": "MIT",
    "Use is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
    "You may copy this manual under the GNU General Public License, version 2 or later.": "GPL",
    "The library is covered by the GNU Lesser General Public License.": "LGPL",
    "Server code: GNU Affero General Public License v3": "AGPL",
    "Photos by a friend (CC BY-SA 3.0).": "CC-BY-SA",
    "Shared as CC BY-NC 2.0": "CC-BY-NC",
    "This chart is published under CC BY 4.0.": "CC-BY",
    "Offered under the Apache License 2.0": "Apache",
    "© 2019 Some Press. ALL RIGHTS RESERVED.": "proprietary",
    "This font is licensed under the Moonbeam License.": "unknown",
    "He lost his fishing license last spring.": "none",
    "The MIT team ran an Apache server, version 2.0.": "none",
    "All seats are reserved, and the public has rights.": "none",
}

WRAPPED_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
WRAPPED_BSD = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer."""


@pytest.fixture(scope="module")
def model(spark):
    rows = edge_case_rows() + [(n, prose(n)) for n in range(80)]
    return licenses.train_classifier(documents(spark, rows))


def plain_tokens(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def reference_bigrams(tokens: list[str]) -> set[str]:
    return set(map(" ".join, itertools.pairwise(tokens)))


def get_family_templates(family: str) -> list[list[str]]:
    cues = LICENSE_CUES if family == "unknown" else []
    return [
        plain_tokens(t)
        for t in [
            *LICENSE_NAMES.get(family, []),
            *LICENSE_PASSAGES.get(family, []),
            *cues,
        ]
    ]


def matches_family_template(ngrams: set[str], family: str) -> bool:
    templates = (
        reference_bigrams(tokens) or set(tokens)
        for tokens in get_family_templates(family)
    )
    return any(len(template & ngrams) >= 0.75 * len(template) for template in templates)


def reference_predictions(model, tokens: list[str]) -> dict[str, float]:
    ngrams, predictions = {*tokens, *reference_bigrams(tokens)}, {}
    while True:
        feature_vector = np.array([feature in ngrams for feature in model.features])
        exp_logits = np.exp(
            (feature_vector @ np.array(model.weights) + model.intercepts)
            / model.temperature
        )
        probability, family = max(zip(exp_logits / exp_logits.sum(), model.classes))
        if (
            family in ("none", "unknown")
            or probability < 0.5
            or not matches_family_template(ngrams, family)
        ):
            is_unknown = (
                not predictions
                and family != "none"
                and matches_family_template(ngrams, "unknown")
            )
            return {"unknown": probability} if is_unknown else predictions
        predictions[family] = probability
        for template in get_family_templates(family):
            ngrams -= {*template, *reference_bigrams(template)}


def reference_findings(model, text: str) -> dict[tuple[int, str], float]:
    """Return the probability of each finding, keyed by (paragraph index, license family)."""
    findings = {}
    paragraphs = enumerate(map(plain_tokens, text.split("\n")))
    for _, block in itertools.groupby(
        paragraphs, key=lambda paragraph: bool(paragraph[1])
    ):
        block, seen_families = list(block), set()
        for index, tokens in block:
            predictions = reference_predictions(model, tokens)
            findings |= {(index, family): p for family, p in predictions.items()}
            seen_families |= {"unknown", *predictions} if predictions else set()
        block_predictions = reference_predictions(
            model, [token for _, tokens in block for token in tokens]
        )
        findings |= {
            (block[0][0], family): p
            for family, p in block_predictions.items()
            if family not in seen_families
        }
    return findings


def test_findings_match_reference_implementation(spark, model):
    rng = random.Random(1)
    parts = [
        *UNSEEN_NOTICES,
        WRAPPED_MIT,
        WRAPPED_BSD,
        *(prose(n, 20) for n in range(8)),
    ]
    rows = [
        (
            n,
            "".join(
                part + rng.choice([" ", "\n", "\n\n"])
                for part in rng.sample(parts, n % 5)
            ),
        )
        for n in range(80)
    ]
    scanned = sorted(licenses.scan_licenses(documents(spark, rows), model).collect())
    actual = [
        {(f.paragraph, f.family): f.probability for f in row.findings}
        for row in scanned
    ]
    assert actual == [
        pytest.approx(reference_findings(model, text)) for _, text in rows
    ]


def test_classifies_unseen_notices(spark, model):
    rows = [
        (n, f"{prose(n, 30)}\n{text}\n{prose(n + 50, 30)}")
        for n, text in enumerate(UNSEEN_NOTICES)
    ]
    scanned = licenses.scan_licenses(documents(spark, rows), model)
    assert [row.license for row in scanned.orderBy("doc_id").collect()] == list(
        UNSEEN_NOTICES.values()
    )
    assert not re.search("Python|ArrowEval|MapIn", get_executed_plan(scanned))


def test_scans_every_paragraph_of_long_document(spark, model):
    text = f"All rights reserved.\n{prose(1, 30_000)} Released under the MIT License.\n\nGPLv3"
    row = licenses.scan_licenses(documents(spark, [(1, text)]), model).first()
    assert row.licenses == ["GPL", "MIT", "proprietary"]
    locations = [(finding.paragraph, finding.family) for finding in row.findings]
    assert locations == [(0, "proprietary"), (1, "MIT"), (3, "GPL")]
    assert all(
        0.5 < finding.probability <= 1 and finding.similarity == 1
        for finding in row.findings
    )


def test_detects_line_wrapped_notices(spark, model):
    # The copyright line is made up for the test.
    header = (
        f" * Copyright (c) 2001 Some Press.\n * All rights reserved.\n *\n{WRAPPED_BSD}"
    )
    texts = [
        f"{prose(1, 30)}\n\n{WRAPPED_MIT}",
        WRAPPED_BSD,
        header,
        "All rights\n\nreserved",
    ]
    scanned = licenses.scan_licenses(documents(spark, list(enumerate(texts))), model)
    rows = scanned.orderBy("doc_id").collect()
    locations = [
        [(finding.paragraph, finding.family) for finding in row.findings]
        for row in rows
    ]
    assert locations == [
        [(2, "MIT")],
        [(0, "BSD")],
        [(1, "proprietary"), (3, "BSD")],
        [],
    ]
    assert [row.license for row in rows] == ["MIT", "BSD", "BSD", "none"]


def test_detects_all_licenses_in_passage_without_matching_related_families(
    spark, model
):
    expected = {
        "Dual licensed under the MIT License or the Apache License, Version 2.0": [
            "Apache",
            "MIT",
        ],
        f"{WRAPPED_MIT}\n{WRAPPED_BSD}": ["BSD", "MIT"],
        **{
            text: [family]
            for text, family in UNSEEN_NOTICES.items()
            if family != "none"
        },
        **{
            text: [family]
            for family in LICENSE_PASSAGES
            for text in LICENSE_PASSAGES[family]
        },
    }
    scanned = licenses.scan_licenses(documents(spark, list(enumerate(expected))), model)
    assert [row.licenses for row in sorted(scanned.collect())] == list(
        expected.values()
    )


def test_low_confidence_prediction_is_unknown(spark, model):
    docs = documents(spark, [(1, "Released under the MIT License.")])
    assert (
        licenses.scan_licenses(docs, model, min_probability=1.0).first().license
        == "unknown"
    )


def test_edge_case_rows_have_no_license(spark, model):
    expected = [(doc_id, "none", [], []) for doc_id, _ in edge_case_rows()]
    scanned = licenses.scan_licenses(documents(spark, edge_case_rows()), model)
    assert rows_of(scanned) == in_order(expected)


def test_trains_on_empty_corpus(spark):
    docs = documents(spark, [])
    assert licenses.scan_licenses(docs, licenses.train_classifier(docs)).isEmpty()
