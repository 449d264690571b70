"""Licence names: notices of like wording must not be taken for each other."""

import pytest

from tessera.llm.licenses import TEMPLATES, scan_licenses

NOTICES = {
    "Released under the BSD License": ["BSD"],
    "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
    "Distributed under the ISC license": ["ISC"],
    "Released under the Foo License": [],
    "Licensed under CC BY 4.0": ["CC-BY-4.0"],
    "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
    "Licensed under CC BY-NC 3.0": [],
    "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
    "This work is licensed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
    "Licensed under the Apache License 2.0": ["Apache-2.0"],
    "Licensed under the Apache License, Version 1.1": [],
    "Subject to the terms of the Mozilla Public License": [],
    "Released under the MIT License. Some words between the two. Released under the ISC License.": ["MIT", "ISC"],
}


@pytest.fixture(scope="module")
def found(spark):
    texts = [*NOTICES, *(f"Some words before. {t} And some after." for t in TEMPLATES.values())]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")).collect()
    return {texts[r.doc_id]: [m["license"] for m in r.matches] for r in rows}


def test_notices_get_the_right_name_or_none(found):
    assert {text: found[text] for text in NOTICES} == NOTICES


def test_every_template_finds_itself_alone(found):
    assert {name: found[f"Some words before. {t} And some after."] for name, t in TEMPLATES.items()} == {name: [name] for name in TEMPLATES}


def test_notices_side_by_side_are_told_apart(spark):
    text = " ".join([TEMPLATES["MIT"]] * 3)
    matches = scan_licenses(spark.createDataFrame([(1, text)], "doc_id LONG, text STRING")).first().matches
    length = len(TEMPLATES["MIT"])
    assert [(m["start"], m["end"]) for m in matches] == [(i * (length + 1), i * (length + 1) + length) for i in range(3)]


def test_without_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0
