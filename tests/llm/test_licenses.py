"""Test the license scan against a brute-force comparison of every block with every template."""

import random
from collections import Counter

import pytest

from stageledger.llm import queries
from stageledger.llm.licenses import scan_licenses
from tests.llm.support import to_multiset, run_reference_sql, make_documents_df
from tests.support import assert_same_rows


@pytest.mark.parametrize("containment", [0.6, 0.8, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, like_a_cluster, containment):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(24)]
    templates = {
        f"t{i}": rng.sample(vocabulary[:16], rng.randint(2, 8)) for i in range(9)
    }
    texts = [
        rng.choices(vocabulary, range(24, 0, -1), k=rng.randrange(45))
        for _ in range(120)
    ]

    expected = []
    for doc_id, words in enumerate(texts):
        blocks = [
            set(words[start : start + 16]) for start in range(0, len(words) + 1, 8)
        ]
        scores = {
            label: max(len(block & set(template)) / len(template) for block in blocks)
            for label, template in templates.items()
        }
        matches = {
            label: score for label, score in scores.items() if score >= containment
        }
        expected.append(
            (doc_id, ",".join(sorted(matches)), max(matches.values(), default=0.0))
        )
    assert 5 < len({labels for _, labels, _ in expected})

    notices = [(label, " ".join(words)) for label, words in templates.items()]
    result_df = scan_licenses(
        make_documents_df(spark, [" ".join(words) for words in texts]),
        notices,
        [],
        containment,
        stride=8,
    )
    assert to_multiset(result_df, "doc_id", "labels", "score") == Counter(expected)


def test_phrase_and_template_matching_with_edge_cases(spark):
    reworded_notice = "Permission is hereby granted, free of charge, to any\nhuman obtaining a copy of this software"
    cases = [
        (None, 0, 0, None, None, "", "", 0.0),
        ("-- !", 0, 0, None, None, "", "", 0.0),
        (
            "CC-BY-NC; UNDER\nthe (MIT) license, cc_by_nc",
            10,
            3,
            0,
            7,
            "cc-by-nc,mit",
            "cc-by-nc,mit",
            1.0,
        ),
        (
            "under the MİT license, apache license version 20",
            8,
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
        (
            "version 3 of the GNU General Public License. cc by nc",
            11,
            1,
            8,
            8,
            "cc-by-nc",
            "cc-by-nc,gpl-3",
            1.0,
        ),
        (reworded_notice, 16, 0, None, None, "", "mit", 14 / 15),
        (
            "x " * 200_000 + "Apache License, Version 2",
            200_004,
            1,
            200_000,
            200_000,
            "apache-2",
            "apache-2",
            1.0,
        ),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, [(None, case[0]) for case in cases] * 2)
    )
    assert to_multiset(result_df) == Counter((None, *case[1:]) for case in cases * 2)


def test_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.license_labels(spark, sample_dir)
    assert_same_rows(
        result_df.drop("labels", "score"),
        run_reference_sql("license_phrase_places", sample_dir),
    )
