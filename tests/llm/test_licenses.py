"""Tests that licenses are detected regardless of position or formatting, and that size pruning drops no matches."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from callweave.llm import queries
from callweave.llm.license_templates import TEMPLATES, Template
from callweave.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.made_up import make_edge_case_rows, generate_prose


def _dice_coefficient(left: str, right: str) -> float:
    a, b = (
        set(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in (left, right)
    )
    return 2 * len(a & b) / (len(a) + len(b))


def _max_dice_coefficient(sentence: str, template: str) -> float:
    words = sentence.split()
    window_size = len(template.split())
    windows = [
        " ".join(words[i : i + window_size])
        for i in range(len(words) - window_size + 1)
    ]
    return max(_dice_coefficient(passage, template) for passage in [sentence, *windows])


def test_detects_each_template_as_wrapped_comment_in_long_text(documents):
    def format_as_comment(text: str) -> str:
        return textwrap.fill(
            text.upper(), 60, initial_indent="// ", subsequent_indent="// "
        )

    texts = [
        f"{generate_prose(i, 300)}\n{format_as_comment(template.text)}\n{generate_prose(-i, 300)}"
        for i, template in enumerate(TEMPLATES)
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(enumerate(texts))), "doc_id", "licenses"
    )
    assert actual == [
        (i, ((template.license, 1.0),)) for i, template in enumerate(TEMPLATES)
    ]


@pytest.mark.parametrize("min_dice", [0.6, 0.8, 1.0])
def test_pruned_search_matches_brute_force(documents, min_dice):
    rng = random.Random(1)
    templates = [
        Template(f"L{size}", generate_prose(size, size)[:-1])
        for size in (4, 7, 12, 30, 90)
    ]
    texts = []
    for _ in range(300):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randint(0, len(words) // 4)):
            pos = rng.choice([0, len(words), rng.randrange(len(words))])
            words[pos : pos + rng.randint(0, 1)] = [
                f"other{rng.randrange(1_000)}"
            ] * rng.randint(0, 1)
        texts.append(" ".join(words))

    best_matches = [
        max(
            (_max_dice_coefficient(text, template.text), template.license)
            for template in templates
        )
        for text in texts
    ]
    expected = [
        (pos, *(match if match[0] >= min_dice else (None, None)))
        for pos, match in enumerate(best_matches)
    ]
    result_df = scan_licenses(documents(enumerate(texts)), templates, min_dice)
    assert_same_rows(result_df.select("doc_id", "dice", "license").collect(), expected)


def test_lists_multiple_notices_and_distinguishes_similar_licenses(documents):
    cases = {
        "Copyright 2020. All rights reserved. Released under the MIT Licence.": "MIT,LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the Beerware License.": "",
        "The MIT library was released under the old rules of the license office.": "",
    }
    result_df = scan_licenses(documents(enumerate(cases))).selectExpr(
        "text", "array_join(licenses.license, ',')"
    )
    assert dict(result_df.collect()) == cases


def test_detects_each_template_inside_long_sentence(documents):
    texts = [
        re.sub(
            r"\W+",
            " ",
            f"{generate_prose(i, 300)} {template.text} {generate_prose(-i, 300)}",
        )
        for i, template in enumerate(TEMPLATES)
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(enumerate(texts))), "doc_id", "licenses"
    )
    assert actual == [
        (i, ((template.license, 1.0),)) for i, template in enumerate(TEMPLATES)
    ]


def test_detects_inline_notices_without_suppressing_adjacent_matches(documents):
    # These notices are synthetic test data.
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    cases = {
        "This project is licensed under the MIT License.": "MIT",
        "Everything that you find here is licensed under\nthe MIT License unless a file says otherwise.": "MIT",
        "Copyright 2020 by the Example Company, all rights reserved": all_rights_reserved,
        "Our code is licensed under the MIT License and our text is released under CC BY 4.0 too.": "CC-BY-4.0,MIT",
        "We offer it all under the GNU General Public License, version 3. All rights reserved.": f"GPL-3.0,{all_rights_reserved}",
        "This project is licensed under the Beerware License, which is shorter than the MIT License.": "",
    }
    result_df = scan_licenses(documents(enumerate(cases))).selectExpr(
        "text", "array_join(licenses.license, ',')"
    )
    assert dict(result_df.collect()) == cases


def test_edge_case_rows_have_no_license(documents):
    result_df = scan_licenses(documents(make_edge_case_rows())).select(
        "doc_id", "license", "dice", "licenses"
    )
    assert_same_rows(
        result_df.collect(),
        [(doc_id, None, None, []) for doc_id, _ in make_edge_case_rows()],
    )


def test_scans_samples_without_shuffle_or_python_udfs(
    spark, sample_tables, sample_rows
):
    result_df = queries.stated_licenses(spark, sample_tables)
    expected_ids = {
        (doc_id,)
        for doc_id, text in sample_rows
        if re.search("(?i)licens|rights reserved", text)
    }
    assert set(collect_sorted_rows(result_df.dropna(), "doc_id")) == expected_ids
    assert not any(
        node in get_physical_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_rejects_invalid_arguments(documents):
    with pytest.raises(ValueError, match="min_dice"):
        scan_licenses(documents([]), min_dice=0)
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents([]), [Template("X", "free")])
