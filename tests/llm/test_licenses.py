import math
import random
import re

import pytest
from pyspark.sql import functions as F

from fundmill.llm import frames, licenses
from fundmill.llm.license_texts import (
    BSD_CONDITIONS,
    BSD_ENDORSEMENT,
    TEMPLATES,
    Template,
)
from fundmill.llm.licenses import band_rows, count_bands, scan_licenses
from fundmill.llm.queries import license_matches
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, sample_rows
from tests.plans import physical_plan


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def reference_matches(rows: list[tuple]) -> list[tuple]:
    """Match every template with a sliding window, greedily keeping the best non-overlapping matches per family."""
    shingles_by_template = {template: shingles(template.text) for template in TEMPLATES}
    matches = []
    for doc_id, doc_shingles in (
        (doc_id, shingles(text)) for doc_id, text in set(rows)
    ):
        candidates = []
        used_positions = set()
        doc_shingle_set = set(doc_shingles)
        for template, template_shingles in shingles_by_template.items():
            required = {
                shingle
                for phrase in re.findall("{([^}]*)}", template.text)
                for shingle in shingles(phrase)
            }
            for start in range(
                len(doc_shingles)
                if len(doc_shingle_set & set(template_shingles))
                >= 0.8 * len(set(template_shingles))
                else 0
            ):
                window = doc_shingles[
                    start : start + math.ceil(1.25 * len(template_shingles))
                ]
                if (
                    len(shared := set(window) & set(template_shingles))
                    >= 0.8 * len(set(template_shingles))
                    and required <= shared
                ):
                    positions = {
                        (template.family, start + window.index(shingle))
                        for shingle in shared
                    }
                    candidates.append(
                        (
                            len(shared),
                            len(shared) / len(set(template_shingles)),
                            template.name,
                            positions,
                        )
                    )
        best_by_template = {}
        for _, containment, name, positions in sorted(candidates, reverse=True):
            if not positions & used_positions:
                best_by_template.setdefault(name, containment)
                used_positions |= positions
        matches += [(doc_id, *match) for match in best_by_template.items()]
    return matches


def test_sample_matches_reference_containment_without_python_udfs(
    spark, sample_folder, monkeypatch
):
    plans, original_stage = [], licenses.stage
    monkeypatch.setattr(
        licenses,
        "stage",
        lambda df: plans.append(physical_plan(df)) or original_stage(df),
    )
    matches_df = license_matches(spark, sample_folder)
    expected = reference_matches(sample_rows(sample_folder, "documents"))
    assert len({name for _, name, _ in expected}) >= 5
    assert_same_rows(matches_df.select("doc_id", "template", "containment"), expected)
    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD", " ".join([*plans, physical_plan(matches_df)])
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_edited_copies_at_every_offset_and_edge_case_rows_match_reference(
    spark, monkeypatch, broadcast
):
    rng = random.Random(0)
    rows = [row for row in EDGE_CASE_DOCUMENTS if broadcast or row[0] != 2**62]
    for template in TEMPLATES:
        for offset in range(4):
            words = template.text.upper().split()
            for pos in rng.sample(range(len(words)), len(words) // 16):
                words[pos] = "edited"
            rows.append(
                (
                    100 + len(rows),
                    f"{generate_text(0, offset)} {'\n * '.join(words)} {generate_text(1, 9 * (offset // 2))}",
                )
            )
    rows += 2 * [(None, f"{generate_text(2, 20_000)} All rights reserved.")]
    if not broadcast:
        monkeypatch.setattr(licenses, "MAX_BROADCAST_TEXT", 0)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    matches_df = scan_licenses(documents(spark, rows))
    assert_same_rows(
        matches_df.select("doc_id", "template", "containment"), reference_matches(rows)
    )


GNU = "under the GNU General Public License, version"

# Excerpts from the GPL-3.0 text that mention the license itself and related licenses (AGPL, LGPL).
GPL_3 = f"""GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 {generate_text(0, 200)} "This License" refers to version 3 of the
GNU General Public License. {generate_text(1, 200)} 13. Use with the GNU Affero General Public License. You have permission to
link or combine any covered work with a work licensed under version 3 of the GNU Affero General Public License into a
single combined work. {generate_text(2, 200)} This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License,
or (at your option) any later version. {generate_text(3, 50)} use the GNU Lesser General Public License instead of this."""

LABELLED = {
    GPL_3: {"GPL-3.0"},
    f"{GNU} 3": {"GPL-3.0"},
    f"{GNU} 1": set(),
    f"{GNU} 2 or {GNU} 3": {"GPL-2.0", "GPL-3.0"},
    f"{GNU} 2 {GNU.replace('GNU', 'GNU Lesser')} 2.1": {"GPL-2.0", "LGPL-2.1"},
    f"{GNU} 3. " * 3_000: {"GPL-3.0"},
    'As used herein, "this License" refers to version 3 of the GNU Lesser General Public License, and the "GNU GPL" '
    "refers to version 3 of the GNU General Public License.": {"LGPL-3.0"},
    BSD_CONDITIONS: {"BSD-2-Clause"},
    f"{BSD_CONDITIONS} {BSD_ENDORSEMENT.replace('the copyright holder', 'Made-Up Widgets Inc')}": {
        "BSD-3-Clause"
    },
    f"{BSD_CONDITIONS} {generate_text(4, 300)} {BSD_ENDORSEMENT}": {"BSD-2-Clause"},
    f" {generate_text(5, 80)} ".join(BSD_CONDITIONS.splitlines()): set(),
    "Licensed under the Apache License, Version 1.1": set(),
    "Licensed under CC BY-NC-SA 3.0": set(),
    "Licensed under CC BY-NC-SA 4.0": {"CC-BY-NC-SA-4.0"},
    "// SPDX-License-Identifier: MIT": {"MIT"},
    "# SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL-2.1"},
}


def test_hand_labelled_texts_match_exactly_the_expected_licenses(spark):
    matches = scan_licenses(documents(spark, enumerate(LABELLED))).collect()
    assert [
        {row.license for row in matches if row.doc_id == doc_id}
        for doc_id in range(len(LABELLED))
    ] == [*LABELLED.values()]
    gpl_3_matches = sorted(
        (row.first_word, row.template, row.closest)
        for row in matches
        if row.doc_id == 0
    )
    assert gpl_3_matches == [
        (0, "GPL-3.0 title", False),
        (209, "GPL-3.0 terms", False),
        (664, "GPL-3.0 header", True),
    ]


def test_each_sample_notice_matches_one_license(spark, sample_folder):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-Reserved",
    }
    rows = sample_rows(sample_folder, "documents")
    expected = [
        (doc_id, license)
        for doc_id, text in rows
        for notice, license in notices.items()
        if notice in text
    ]
    assert_same_rows(
        license_matches(spark, sample_folder).select("doc_id", "license"), expected
    )


def test_lsh_band_settings_meet_false_negative_bound(spark):
    min_similarity_by_size = {1: 1 / 4, 2: 2 / 4, 3: 3 / 4, 5: 2 / 6, 100: 3 / 5}
    rows_per_band = dict(
        spark.range(1, 101).select("id", band_rows(F.col("id"), 80, 1e-4)).collect()
    )
    assert min(rows_per_band.values()) == 1 and rows_per_band[100] > 1
    for size, similarity in min_similarity_by_size.items():
        assert (1 - similarity ** rows_per_band[size]) ** count_bands(1e-4) <= 1e-4


def test_empty_table_and_unusable_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    unusable = [
        Template("short", "X", "X", "restricted", "two words"),
        Template("null", "X", "X", None, None),
    ]
    for templates in ([], unusable):
        assert (
            scan_licenses(
                documents(spark, [(1, "just two words")]), templates
            ).collect()
            == []
        )
