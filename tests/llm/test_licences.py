"""Licence notices in made-up texts."""

from __future__ import annotations

import random

import pytest

from claimlens.llm.licences import REACH, LicenceMatcher, find_licences, licence_wordings

NOTICES = {
    "Released under the terms of the MIT License.": ["MIT"],
    "Copyright 2020 A. Author. All rights reserved.": ["LicenseRef-all-rights-reserved"],
    "SPDX-License-Identifier: MIT": ["MIT"],
    "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
    "SPDX-License-Identifier: MIT-0": [],
    "Licensed under CC BY 3.0": ["CC-BY-3.0"],
    "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
    "Licensed under the Creative Commons Attribution 4.0 International License": ["CC-BY-4.0"],
    "Redistribution and use in source and binary forms, with or without modification": ["LicenseRef-BSD"],
    "Licensed under the MIT License or the Apache License, Version 2.0": ["MIT", "Apache-2.0"],
    "Released under the MIT License. Data licensed under CC BY 4.0.": ["MIT", "CC-BY-4.0"],
    "you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation, either version 3 of the License, or any later version.": ["GPL-3.0"],
    "This library is under the GNU Lesser General\nPublic Licence, version 2.1.": ["LGPL-2.1"],
    "Not licensed under the MIT License.": [],
    "It isn't released under the MIT License.": [],
    "She studied at MIT and lost her driving licence.": [],
    "": [],
}


@pytest.fixture(scope="module")
def matcher() -> LicenceMatcher:
    return LicenceMatcher(licence_wordings())


def test_notices_are_found_alone_and_in_long_lines(spark):
    filler = "some words that say nothing of the kind " * 6000
    rows = [(2 * i + long, f"{filler * long}{text} {filler * long}") for i, text in enumerate(NOTICES) for long in (0, 1)]
    docs = spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")
    found = {r["doc_id"]: [n["licence"] for n in r["notices"]] for r in find_licences(docs).collect()}
    assert found.pop(99) == []
    assert found == {2 * i + long: names for i, names in enumerate(NOTICES.values()) for long in (0, 1)}


def test_every_wording_is_found_wherever_it_stands(matcher):
    """Planted wordings come back in order, also where passages meet."""
    rng = random.Random(8)
    known = [(name, wording) for name, wordings in licence_wordings().items() for wording in wordings]
    assert all(len(wording.split()) < REACH for _, wording in known)
    rng.shuffle(known)
    for start in range(0, len(known), 12):
        planted = known[start : start + 12]
        text = "".join(" ".join(rng.choices(["stone", "river", "cloud"], k=rng.randint(3, 90))) + f"; {w}; " for _, w in planted)
        assert [n.licence for n in matcher.notices(text)] == [name for name, _ in planted]
