import textwrap

import pytest

from battedball.llm import queries
from battedball.llm.license_templates import CUE_PATTERN, TEMPLATES, LicenseTemplate
from battedball.llm.licenses import LicenseMatcher, align, scan_licenses, tokenize_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)

MIT_GRANT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)
STORED_NOTICES = {
    "All-Rights-Reserved": "All rights reserved",
    "Apache-2.0": "Apache License",
    "CC-BY-NC-4.0": "CC BY-NC",
    "GPL-3.0": "General Public License",
    "MIT": "MIT License",
}


@pytest.fixture(scope="module")
def matcher():
    return LicenseMatcher(TEMPLATES, CUE_PATTERN)


def match_licenses(matcher, text):
    return [
        (notice.license, notice.confirmed, notice.differences)
        for notice in matcher.notices_in(text)
    ]


def test_detects_every_template_inside_wrapped_comment(matcher):
    for seed, template in enumerate(TEMPLATES):
        comment = textwrap.indent(textwrap.fill(template.text.upper(), 40), "# ")
        text = f"{generate_prose(60, seed)}\n{comment}\n{generate_prose(seed)}"
        assert match_licenses(matcher, text) == [(template.license, True, [])]


def test_template_with_best_compression_ranks_first(matcher):
    (template_index, compression_gain), *_ = matcher.rank(
        [word.text for word in tokenize_words(MIT_GRANT)]
    )

    assert (
        TEMPLATES[template_index].text == MIT_GRANT
        and compression_gain > len(MIT_GRANT) / 2
    )
    assert matcher.rank(generate_prose(50).split()) == []


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (MIT_GRANT.replace("merge, ", ""), [("MIT", True, ["-merge"])]),
        (
            MIT_GRANT.replace("hereby granted", "hereby not granted"),
            [("MIT", False, ["+not"])],
        ),
        ("This is not released under the MIT licence.", [("MIT", False, ["+not"])]),
        ("Paid? No. Released under an MIT licence.", [("MIT", True, [])]),
        ("under the Apache License v1.1", [("Apache-2.0", False, ["-2", "+1.1"])]),
        ("Shared under CC BY-NC-SA 4.0", [("CC-BY-NC-SA-4.0", True, [])]),
        (
            "Copy it under the terms of this License or under the terms of your choice.",
            [],
        ),
        ("A driving license is a permission; seats are reserved.", []),
    ],
)
def test_match_and_confirmation_depend_on_exact_wording(matcher, text, wanted):
    assert match_licenses(matcher, text) == wanted


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", ["LGPL-3.0"]),
        (
            "Offered under the GNU Library General Public License, version 2.",
            ["LGPL-2.0"],
        ),
        ("License: Apache License 2.0", ["Apache-2.0"]),
        (
            "We compared it with the GNU Affero General Public License, Version 3.0, too.",
            [],
        ),
        ("without being bound by section 3 of the GNU GPL.\n\n2. Conveying", []),
    ],
)
def test_confirms_headings_and_labels_but_not_mentions(matcher, text, wanted):
    assert [
        notice.license for notice in matcher.notices_in(text) if notice.confirmed
    ] == wanted


def test_detects_short_notice_among_unrelated_legal_terms(matcher):
    legal_text = (
        "What is an SPDX license identifier? Work under the terms of your employer, ask Creative "
        "Commons about attribution, or read any GNU General Public License or free documentation."
    )
    confirmed = [
        name
        for name, is_confirmed, _ in match_licenses(
            matcher, f"{legal_text} All rights reserved"
        )
        if is_confirmed
    ]
    assert confirmed == ["All-Rights-Reserved"]


def test_template_is_ranked_when_block_repeats_its_phrases(matcher):
    for index, template in enumerate(TEMPLATES):
        tokens = [word.text for word in tokenize_words(template.text)]
        filler = generate_prose(30, index).split()
        block = [*tokens[:-1], *filler, *tokens[1:], *filler, *tokens, *filler]
        assert index in dict(matcher.rank(block)), template.text


def test_reports_offsets_of_all_notices_in_long_text(matcher):
    notice_text = " All rights reserved. Code under the ISC License."
    text = generate_prose(50_000, language="east") + notice_text * 100
    matched_texts = [
        text[notice.start : notice.end] for notice in matcher.notices_in(text)
    ]
    assert matched_texts == ["All rights reserved", "under the ISC License"] * 100


def test_alignment_finds_closest_matching_span():
    assert align(list("abcde"), list("xxabyydex")) == (2, 8, 2, ["+y", "-c", "+y"])


def test_uses_custom_templates_and_finds_no_notices_in_edge_case_texts(spark):
    custom_templates = (
        LicenseTemplate("House", "restricted", "for use within the house only"),
    )
    docs = make_documents_df(
        spark, ["For use within the house only!", *EDGE_CASE_TEXTS]
    )
    notices_by_id = collect_by_doc_id(
        scan_licenses(docs, custom_templates, cues="house"), "notices"
    )

    assert [notice[:4] for notice in notices_by_id.pop(0)] == [
        ("House", "restricted", 0, 29)
    ]
    assert list(notices_by_id.values()) == [[]] * len(EDGE_CASE_TEXTS)


def test_detects_exactly_the_expected_licenses_in_corpus(spark, data_dir, corpus):
    expected = {
        doc_id: ",".join(
            name for name, phrase in STORED_NOTICES.items() if phrase in text
        )
        for doc_id, text in corpus.text.items()
    }
    assert (
        collect_by_doc_id(queries.license_notices(spark, data_dir), "licenses")
        == expected
    )
