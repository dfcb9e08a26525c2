"""Short notices and identifiers get the name of their own licence family."""

import random

import pytest

from centsible.llm import licenses

NOTICES = {
    "SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
    "// SPDX-License-Identifier: GPL-2.0-only": "gpl",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
    "SPDX-License-Identifier: MPL-2.0": "mpl",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: Unheard-Of-1.0": None,
    "Licensed under CC BY 4.0.": "cc-by",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY-NC-ND 4.0.": "cc-by-nc-nd",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    " * Permission to use, copy, modify, and distribute this software for any purpose\n * with or without fee is hereby granted, provided that": "isc",
    "MIT License": "mit",
    "# The MIT License": "mit",
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "gpl",
    "All code here is released under the MIT License.": "mit",
    "This file is licensed under the Apache License, Version 2.0.": "apache",
    "We hope you like it. Released under the MIT License.": "mit",
    "Copyright 2020 A. Writer. Licensed under the Mozilla Public License, version 2.0.": "mpl",
    "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0": "epl",
}

# Sentences about licences, made up for the test.
MENTIONS = [
    "The browser was released under the MIT License in 1998 and became popular.",
    "In 2007 the company's editor was released under the MIT License.",
    "Most of her photographs were licensed under CC BY 4.0 before the museum bought them.",
    "Their rival had been licensed under the Apache License, Version 2.0, which helped it to spread.",
    "MIT license fees rose in spring.",
    "He compared the GNU General Public License with the Mozilla Public License.",
    "Critics said the engine, licensed under the GNU Affero General Public License, version 3, scared firms away.",
]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(8)
    words = ["harbour", "window", "under", "this", "the", "of", "software", "terms", "is", "and", "copy", "garden"]
    return licenses.LicenseModel([" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(2000)])


@pytest.mark.parametrize("text", NOTICES)
def test_family(model, text):
    found = [hit[2] for hit in model.notices(f"Some text before.\n\n{text}\n\nAnd after.", 0.7, 0.6)]
    assert found == ([NOTICES[text]] if NOTICES[text] else [])


@pytest.mark.parametrize("title", licenses.TITLES)
def test_titles(model, title):
    assert [hit[2] for hit in model.notices(f"Text.\n\n{title.title()}\n\nMore text.", 0.7, 0.6)] == [licenses.TITLES[title]]


@pytest.mark.parametrize("text", MENTIONS)
def test_prose_about_licenses(model, text):
    assert model.notices(f"Some text before.\n\n{text}\n\nAnd after.", 0.7, 0.6) == []
