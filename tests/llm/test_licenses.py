"""Test license detection against a brute-force comparison of every template and document."""

import re
from collections import Counter
from functools import cache
from itertools import pairwise

import pytest

from deckspark.llm import jobs, licenses
from deckspark.llm.corpus import row_keys
from deckspark.llm.license_notices import (
    get_notice_texts,
    read_templates,
    load_standard_templates,
    load_full_texts,
)
from deckspark.plans import staging
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_rows,
    generate_prose,
    read_test_table,
    parametrize_scales,
    with_conflicting_columns,
)
from tests.support import make_df, collect_row_counts

TEMPLATE_SCHEMA = "license string, text string"


@cache
def plain_shingles(text):
    words = re.findall(
        r"[^\W_]+(?:(?<=\d)\.[1-9]\d*)?", re.sub(r"(?<=\d)\.0(?!\d)", " ", text)
    )
    return dict.fromkeys(pairwise(word.lower() for word in words))


def reference_best_match(text, templates):
    doc_shingles = plain_shingles(text or "")
    candidates = []
    for name, template in templates:
        template_shingles, (family, _, version) = plain_shingles(
            template
        ), name.rpartition("-")
        overlap = len(doc_shingles.keys() & template_shingles.keys())
        if overlap >= 0.8 * len(template_shingles):
            version_shingles = [
                pair
                for pair in template_shingles
                if f"{pair[1]}.0" in (version, f"{version}.0")
            ]
            version_unknown = (
                version[0].isdigit()
                and bool(version_shingles)
                and version_shingles[0] not in doc_shingles
            )
            name = f"LicenseRef-{family}-unknown-version" if version_unknown else name
            candidates.append(
                (
                    len(template_shingles) - 2 * overlap,
                    version_unknown,
                    name,
                    overlap / len(template_shingles),
                )
            )
    return min(candidates)[2:] if candidates else (None, None)


def detect_license_names(spark, texts):
    result_df = licenses.scan_licenses(
        make_documents_df(spark, enumerate(texts)), load_standard_templates(spark)
    )
    return [row.license for row in result_df.sort("doc_id").collect()]


def test_identifies_verbatim_embedded_and_edited_full_licenses(spark):
    prefix = "All rights reserved. " + generate_prose(1, 700)
    suffix = generate_prose(2, 9000)
    cases = []
    for name, text in load_full_texts():
        edited = (
            "other" if pos % 40 == 30 else word for pos, word in enumerate(text.split())
        )
        cases += [
            (name, text),
            (name, f"{prefix}\n{text}\n{suffix}"),
            (name, " ".join(edited)),
        ]
    names, texts = zip(*cases)
    assert len(set(names)) == 17 and detect_license_names(spark, texts) == list(names)


def test_unknown_version_is_not_labeled_as_a_known_version(spark):
    # The version numbers are fictitious.
    full_texts = dict(load_full_texts())
    cases = [
        (
            "GPL",
            "This work is licensed under the GNU General Public License, version 4.",
        ),
        (
            "GPL",
            "This work is licensed under the GNU General Public License, version 2.5.",
        ),
        ("GPL", "This work is licensed under the GNU General Public License."),
        ("GPL", re.sub(r"(?i)version\s+3", "version 4", full_texts["GPL-3.0"])),
        ("LGPL", full_texts["LGPL-2.1"].replace("2.1", "2.2")),
        ("GFDL", full_texts["GFDL-1.3"].replace("1.3", "1.4")),
        ("Apache", "Licensed under the Apache License, Version 2.1."),
        ("CC-BY-NC", "Licensed under CC BY-NC 3.0."),
    ]
    families, texts = zip(*cases)
    assert detect_license_names(spark, texts) == [
        f"LicenseRef-{name}-unknown-version" for name in families
    ]


def test_scattered_phrases_retrieve_no_full_license_candidates(spark):
    words = dict(load_full_texts())["GPL-3.0"].split()
    phrases = (" ".join(words[start : start + 6]) for start in range(100, 4100, 200))
    text = " ".join(
        f"{generate_prose(n, 300)} {phrase}" for n, phrase in enumerate(phrases)
    )
    prepared_templates = licenses._prepare_templates(
        make_df(spark, TEMPLATE_SCHEMA, [("GPL-3.0", " ".join(words))])
    )
    texts_df = make_documents_df(spark, [(1, text)]).select(*row_keys(), "text")
    assert licenses._retrieve_candidates(
        texts_df, prepared_templates, licenses.MIN_CONTAINMENT
    ).isEmpty()


def test_reads_custom_templates_from_directory(spark, tmp_path):
    for filename in "Own-1.0.txt", "Own-1.0@short.txt", "Mine é+.txt", "notes.md":
        (tmp_path / filename).write_text(f"terms of\n{filename}")
    license_counts = collect_row_counts(read_templates(spark, str(tmp_path)), "license")
    assert license_counts == {("Own-1.0",): 2, ("Mine é+",): 1}


def test_detects_every_notice_at_every_alignment(spark):
    paddings = [(before, after) for before in range(4) for after in (0, 1, 5)]
    cases = [
        (name, text, *padding)
        for name, text in get_notice_texts()
        for padding in paddings
    ]
    rows = [
        (
            n,
            " ".join(
                [
                    *generate_random_words(n, before),
                    text.upper(),
                    *generate_random_words(-n, after),
                ]
            ),
        )
        for n, (_, text, before, after) in enumerate(cases)
    ]
    result_df = licenses.scan_licenses(
        make_documents_df(spark, rows), load_standard_templates(spark)
    )
    expected = {(n, case[0], 1.0): 1 for n, case in enumerate(cases)}
    assert collect_row_counts(result_df, "doc_id", "license", "containment") == expected


@pytest.mark.parametrize("broadcast_bytes", [0, staging.LARGEST_BROADCAST_BYTES])
def test_containment_is_exact_and_must_meet_threshold_in_one_window(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(staging, "LARGEST_BROADCAST_BYTES", broadcast_bytes)
    terms = generate_random_words("terms", 101)
    filler = generate_random_words("gap", 1000)
    edited = ["other" if pos % 20 == 10 else word for pos, word in enumerate(terms)]
    texts = [
        filler + edited + filler,
        terms[:81],
        terms[:80],
        terms[:50] + filler + terms[49:],
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    result_df = licenses.scan_licenses(
        docs_df, make_df(spark, TEMPLATE_SCHEMA, [("Own", " ".join(terms))])
    )
    assert [row.containment for row in result_df.sort("doc_id").collect()] == [
        0.9,
        0.8,
        None,
        None,
    ]


@pytest.mark.parametrize("shingles", [1, 2, 3, 50])
def test_band_count_meets_target_collision_probability(shingles):
    similarity = licenses.similarity_lower_bound(shingles)
    miss_probability = (
        1 - similarity**licenses.ROWS_PER_BAND
    ) ** licenses.required_band_count(similarity)
    assert miss_probability <= licenses.MISS_PROBABILITY


def test_edge_case_rows_are_scanned_independently(spark):
    licensed_rows = [
        (None, "No copying " * 50_000),
        (9007, "filler " * 50_000 + "no, copying!"),
    ]
    templates = [("Own", "No copying")] * 2 + [
        (None, "w1 w1"),
        ("Word", "w1"),
        ("None", None),
    ]
    result_df = licenses.scan_licenses(
        make_documents_df(
            spark, make_edge_case_rows() + licensed_rows * 2, clashing=True
        ),
        with_conflicting_columns(make_df(spark, TEMPLATE_SCHEMA, templates)),
    )
    assert collect_row_counts(result_df, "license") == {
        ("Own",): 4,
        (None,): len(make_edge_case_rows()),
    }


def test_empty_inputs_produce_no_matches(spark):
    assert (
        licenses.scan_licenses(
            make_documents_df(spark, []), load_standard_templates(spark)
        ).count()
        == 0
    )
    result_df = licenses.scan_licenses(
        make_documents_df(spark, [(1, "a b c")]), make_df(spark, TEMPLATE_SCHEMA, [])
    )
    assert result_df.collect() == [(1, None, None, [])]


@parametrize_scales
def test_licenses_match_reference_on_sample_data(spark, data_folders, scale):
    data_dir = data_folders[scale]
    templates = get_notice_texts() + load_full_texts()
    rows = read_test_table(data_dir, "documents")
    expected = Counter(
        (row["doc_id"], *reference_best_match(row["text"], templates)) for row in rows
    )
    result_df = jobs.document_licenses(spark, data_dir)
    assert collect_row_counts(result_df, "doc_id", "license", "containment") == expected
