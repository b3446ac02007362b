import math
import random
import re

import pytest

from filinglake.llm import queries
from filinglake.llm.license_templates import TEMPLATES
from filinglake.llm.licenses import (
    classify_paragraphs,
    scan_licenses,
    train_license_classifier,
)
from tests.llm.made_up import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

# Synthetic notices, worded differently from every template.
LICENSE_NOTICES = {
    "Widget 2 is licensed under the MIT license; see the COPYING file.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise.': "Apache",
    "You can redistribute it under the GNU General Public License, either version 3 or later.": "GPL",
    "This library is distributed under the GNU Lesser General Public License.": "LGPL",
    "The server is available under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Photo by Someone, licensed under CC BY-NC 4.0": "CC-BY-NC",
    "This article is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY",
    "© 2031 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    " * This tool is released under the\n * MIT License": "MIT",
    "The MIT License (MIT)": "MIT",
    "Licence: MIT": "MIT",
    "Licensed under CC BY-SA 3.0": "CC-BY-SA",
    "# Covered by version 2 of the GNU Library\r\n# General Public License.": "LGPL",
    "The contents of this file are subject to the Mozilla Public License Version 1.1": "MPL",
    "It is no longer offered under the GPL, but under the Apache-2.0 licence.": "Apache",
}
NEGATIVE_EXAMPLES = [
    "Licensed under the Imaginary Community License, Version 9.",
    "She studied at MIT and later got a pilot's license.",
    "The rights of the general public were reserved for another day.",
    "Apache is a web server.",
    "This file is not licensed under the MIT License",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [f"{prose(rng, 20)}\n{prose(rng, 8)}" for _ in range(300)] + [
        "All rights reserved."
    ] * 200
    return train_license_classifier(
        with_conflicting_columns(
            make_documents(spark, [*enumerate(texts), *make_edge_case_rows()])
        )
    )


def detect_license_families(spark, model, texts):
    rows = sorted(
        classify_paragraphs(make_numbered_documents(spark, texts), model).collect()
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    return [row.family if row.confirmed else None for row in rows]


def test_classifies_every_template(spark, model):
    expected = {text: family for family, texts in TEMPLATES.items() for text in texts}
    assert (
        dict(zip(expected, detect_license_families(spark, model, list(expected))))
        == expected
    )


def test_classifies_unseen_notices_and_rejects_negative_examples(spark, model):
    assert (
        dict(
            zip(
                LICENSE_NOTICES,
                detect_license_families(spark, model, list(LICENSE_NOTICES)),
            )
        )
        == LICENSE_NOTICES
    )
    assert detect_license_families(spark, model, NEGATIVE_EXAMPLES) == [None] * len(
        NEGATIVE_EXAMPLES
    )


def test_classifies_plain_prose_as_unknown_with_high_confidence(spark, model):
    row = classify_paragraphs(
        make_numbered_documents(spark, [prose(random.Random(1), 30)]), model
    ).first()
    assert (row.family, row.similarity, row.confirmed) == (
        "unknown",
        None,
        False,
    ) and row.probability > 0.9


def test_classifies_unsupported_licenses_as_unknown(spark, model):
    unsupported_licenses = [
        "GNU Free Documentation",
        "Imaginary Public",
        "Academic Free",
        "Vim",
    ]
    texts = [
        f"This manual is distributed under the {name} License, Version 1.3."
        for name in unsupported_licenses
    ]
    assert {
        row.family
        for row in classify_paragraphs(
            make_numbered_documents(spark, texts), model
        ).collect()
    } == {"unknown"}


def test_probabilities_match_reference_scorer(spark, model):
    texts = [
        "the gnu lesser general public license",
        "apache is a web server",
        "mit or bsd license",
        "plain words",
    ]
    for row in classify_paragraphs(
        make_numbered_documents(spark, texts), model
    ).collect():
        words = row.text.split()
        ngrams = {*words, *map(" ".join, zip(words, words[1:]))} & model.weights.keys()
        unknown_margin, *margins = map(
            sum, zip(model.intercepts, *(model.weights[ngram] for ngram in ngrams))
        )
        odds = [math.exp(margin - unknown_margin) for margin in margins]
        known_prob = 1 - 1 / (1 + sum(odds) ** model.slope * math.exp(-model.shift))
        assert row.probability == pytest.approx(
            known_prob * max(odds) / sum(odds) if known_prob > 0.5 else 1 - known_prob
        )


def test_handles_edge_case_rows(spark, model):
    long_text = (
        "word\n" * 20_000
        + "Released under the MIT License.\r\nAll rights reserved.\nAll rights reserved."
    )
    docs = with_conflicting_columns(
        make_documents(
            spark, [*make_edge_case_rows(), (50, long_text), (3, "CC0 1.0 Universal")]
        )
    )
    rows_by_id = {row.doc_id: row for row in scan_licenses(docs, model).collect()}
    assert set(rows_by_id) == {row[0] for row in make_edge_case_rows()} | {50}
    assert {
        doc_id: row.licenses for doc_id, row in rows_by_id.items() if row.has_license
    } == {
        3: ["public-domain"],
        50: ["MIT"],
    }
    assert tuple(rows_by_id[0]) == (0, False, [], [], 1)


def test_handles_empty_input(spark):
    template_only_model = train_license_classifier(make_documents(spark, []))
    assert scan_licenses(make_documents(spark, []), template_only_model).collect() == []
    assert detect_license_families(
        spark, template_only_model, ["Released under the MIT License.", "Hello"]
    ) == ["MIT", None]


def test_query_detects_licenses_without_python_udfs(spark, corpus):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT Lic",
        "proprietary": "rights reserved",
    }
    docs = queries.read_table(spark, corpus, "documents").collect()
    expected = {
        row.doc_id: [
            family
            for family, keyword in keywords.items()
            if keyword in (row.text or "")
        ]
        for row in docs
    }
    expected = {
        doc_id: [name for name in families if name != "proprietary"] or families
        for doc_id, families in expected.items()
    }
    report = queries.license_report(spark, corpus)
    assert {row.doc_id: row.licenses for row in report.collect()} == expected
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(report))
