"""Tests for license detection, comparing automata with regexes and scans with reference SQL.

All copyright holders are fictional.
"""

import itertools
import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, assert_equals_sql, documents
from tests.support import assert_same_rows, collect_rows
from tillbook.llm.license_templates import TEMPLATES
from tillbook.llm.licenses import LICENSE_MENTIONS_SQL, TokenAutomaton, scan_licenses
from tillbook.llm.queries import license_labels


@pytest.mark.parametrize(
    ("region", "pattern"),
    [
        ('<<var;name="x";words=2>>', ".{0,2}"),
        ('<<var;name="x";original="<year>";match=".{0,5}">>', ".{0,3}"),
        ('<<var;name="x";match=".+">>', ".*"),
    ],
)
def test_automaton_matches_equivalent_regex(region, pattern):
    automaton = TokenAutomaton(
        'A <<beginOptional;name="y">>b, <<beginOptional>>c<<endOptional>> b<<endOptional>> a '
        f"{region} c c"
    )
    for words in itertools.product("abc", repeat=8):
        expected = bool(re.search(f"a(bc?b)?a{pattern}cc", "".join(words)))
        assert (automaton.progress([word.encode() for word in words]) == 1) == expected


@pytest.mark.parametrize(
    "markup", ["<<beginOptional>> a", "a <<endOptional>>", "<<var>>", "a <<b>>"]
)
def test_rejects_malformed_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_mentions_match_reference_sql(spark, tmp_path):
    mentions = [
        "MIT_License; mit\nLICENSE",
        "mit licenses émit license",
        "Apache License",
    ]
    long_text = f"{EDGE_CASE_TEXTS[-1]} general general public license, Apache-license"
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, *mentions, long_text]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_equals_sql(
        license_labels(spark, str(tmp_path)), LICENSE_MENTIONS_SQL, documents=docs
    )


def test_license_match_requires_exact_mandatory_wording(spark):
    mit_text = re.sub(
        "<<.*?>>", "", re.sub("<<var.*?>>", "Example Works Ltd", TEMPLATES[0][1])
    )
    rows = [
        (1, mit_text.upper().replace("\n", "\n * ")),
        (2, mit_text.replace("free of charge", "for a fee")),
        (3, "Licensed under CC BY-NC 4.0. All rights reserved."),
        *[(None, "It is licensed under the GNU General Public License, version 3.")]
        * 2,
        (4, "I dislike the MIT license."),
        (5, None),
        (6, "// SPDX-License-Identifier: LGPL-2.1-or-later"),
    ]
    actual = collect_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "licenses", "score")
    )
    licensed = [(1, ["mit"]), (3, ["all-rights-reserved", "cc-by-nc-4.0"])]
    licensed += [(None, ["gpl-3.0"])] * 2 + [(6, ["lgpl-2.1"])]
    # The modified text's first word still matches one of the 48 words in another template.
    unlicensed = [(2, [], 1 / 48), (4, [], 0.0), (5, [], 0.0)]
    assert_same_rows(actual, [*((*row, 1.0) for row in licensed), *unlicensed])


def test_modified_license_is_scored_by_matched_prefix(spark):
    actual_df = scan_licenses(
        documents(spark, [(1, "a b c d e f not g h")]), [("x", "a b c d e f g h")]
    )
    assert collect_rows(actual_df.select("licenses", "score")) == [([], 0.75)]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
