import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import license_notices
from kerbflow.llm.license_scan import (
    UNKNOWN,
    LicenseModel,
    fit_license_model,
    scan_licenses,
)
from kerbflow.llm.queries import document_licenses
from tests.llm.corpus import collect_by_doc_id, documents, prose, read_table_rows

MIT = "Released under the MIT License."
HELD_OUT_GRANTS = (
    "Our photos are shared under {} unless noted.",
    "(c) 2024 the authors, offered under the terms of {}",
    "THE SOURCE CODE IS LICENSED UNDER {}!",
)
HELD_OUT_PROSE = (
    "Their fishing license was under the seat.",
    "General opinion in public was against the new version.",
    "The film was released under another title.",
    "Workers have rights, and all tables are reserved.",
    "A lecture on free software was given at MIT.",
)


@pytest.fixture(scope="module")
def model():
    # Include some license notices in the unlabelled background data, as a real corpus would.
    background = [prose(n, 30) for n in range(500)] + [MIT] * 40
    return LicenseModel(license_notices.build_templates(), background)


def test_model_is_accurate_and_calibrated_on_held_out_texts(model):
    cases = [
        (text, UNKNOWN)
        for text in (*HELD_OUT_PROSE, *(prose(-n) for n in range(1, 50)))
    ]
    for family, names in license_notices.LICENSE_NAMES.items():
        cases += [
            (grant.format(name), family) for name in names for grant in HELD_OUT_GRANTS
        ]
    probabilities = model.probabilities(pa.array([text for text, _ in cases]))
    is_correct = np.array(model.classes)[probabilities.argmax(axis=0)] == [
        family for _, family in cases
    ]
    assert is_correct.mean() >= 0.95
    assert abs(probabilities.max(axis=0).mean() - is_correct.mean()) < 0.1


def test_prediction_requires_template_confirmation(spark, model):
    licensed_text = f"é\U0001f6f4\n{MIT}\n{prose(1)}\nAll rights reserved"
    texts = [licensed_text, "License: MIT, under licensed", *HELD_OUT_PROSE]
    actual = collect_by_doc_id(scan_licenses(documents(spark, texts), model))
    assert actual[0].licenses == ["MIT", "proprietary"]
    notice_texts = [
        licensed_text[notice.start : notice.end] for notice in actual[0].notices
    ]
    assert notice_texts == [MIT, "All rights reserved"]
    assert [(notice.family, notice.is_confirmed) for notice in actual[1].notices] == [
        ("MIT", False)
    ]
    assert not any(actual[n].licenses for n in range(1, len(texts)))


def test_confirms_only_licenses_granted_by_name(spark, model):
    wrapped_notice = (
        "It is licensed under a Creative Commons Attribution-\nNonCommercial-ShareAlike"
    )
    expected = {
        # The first license is made up for the test.
        "Distributed under the terms of the Acme Commercial License.": [],
        license_notices.GRANTS[6].format("the Eclipse Public License"): [],
        "This work is licensed under the zlib License.": [],
        "This project is not licensed under the MIT License.": [],
        "SPDX-License-Identifier: EPL-2.0": [],
        f"{wrapped_notice} 4.0 International License.": ["CC-BY-NC"],
        "Licensed under the Apache License. Released under the GNU GPL.": [
            "Apache",
            "GPL",
        ],
        "Available under the MIT License or under the Apache License.": [
            "Apache",
            "MIT",
        ],
        f"It isn't published under the GPLv3. {MIT}": ["MIT"],
    }
    actual = collect_by_doc_id(scan_licenses(documents(spark, expected), model))
    assert {row.text: row.licenses for row in actual.values()} == expected
    assert [(notice.start, notice.end) for notice in actual[5].notices] == [
        (0, len(actual[5].text))
    ]
    assert [notice.family for notice in actual[7].notices] == ["MIT", "Apache"]


def test_confirmed_grants_match_license_name_lookup(spark, model):
    # Some of these names are made up for the test, and none appear in the training data.
    unseen_names = "Eclipse Public,zlib,Acme Commercial,Academic Free,PHP,Sleepycat,Business Source"
    unseen_names += ",Server Side Public,Free Art,GNU Harbour,MITRE,Apache Helicopter,Mozilla Trademark"
    names = [(f"the {name} License", []) for name in unseen_names.split(",")]
    for family, known_names in license_notices.LICENSE_NAMES.items():
        names += [
            (name.replace("[", "").replace("]", ""), [family]) for name in known_names
        ]
    cases = [
        (template.format(name), expected)
        for name, expected in names
        for template in license_notices.GRANTS
    ]
    texts = [
        f"{prose(n, 20)}\n{grant}\n{prose(-n, 20)}"
        for n, (grant, _) in enumerate(cases)
    ]
    actual = collect_by_doc_id(scan_licenses(documents(spark, texts), model))
    assert [(grant, actual[n].licenses) for n, (grant, _) in enumerate(cases)] == cases


def test_detects_all_corpus_notices_without_false_positives(spark, medium_data):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    actual = collect_by_doc_id(document_licenses(spark, medium_data))
    assert {family for row in actual.values() for family in row.licenses} == set(
        markers
    )
    for doc in read_table_rows(medium_data, "documents"):
        expected = [
            family for family, marker in markers.items() if marker in doc["text"]
        ]
        assert actual[doc["doc_id"]].licenses == expected


def test_preserves_edge_case_rows(spark):
    rows = [
        (None, MIT),
        (1, MIT),
        (1, MIT),
        (2, f"{prose(1, 100_000)} {MIT}"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows, "notices", "licenses", "lines")
    actual = scan_licenses(docs, fit_license_model(docs)).orderBy("doc_id").collect()
    assert [row.licenses for row in actual] == [["MIT"]] * 4 + [[], []]
    assert (
        scan_licenses(docs.limit(0), fit_license_model(docs.limit(0))).collect() == []
    )
