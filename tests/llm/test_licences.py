"""Licences named by tags, short statements and the openings of full licence texts."""

import pytest

from tillroll.llm import licences

STATED = [
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
    ("# SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0-only */", ["GPL-2.0"]),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"]),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL"]),
    ("# SPDX-License-Identifier: AGPL-3.0-only", ["AGPL-3.0"]),
    ("# SPDX-License-Identifier: BSD-3-Clause", ["BSD"]),
    ("# SPDX-License-Identifier: EPL-2.0", ["EPL-2.0"]),
    ("# SPDX-License-Identifier: BSL-1.0", ["BSL-1.0"]),
    ("# SPDX-License-Identifier: ISC", ["ISC"]),
    ("# SPDX-License-Identifier: Unlicense", ["Unlicense"]),
    ("# SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]),
    ("# SPDX-License-Identifier: CC0-1.0", ["CC0-1.0"]),
    ("Name: parser\nLicense: MIT\nVersion: 3", ["MIT"]),
    ("This project uses the MIT License.", ["MIT"]),
    ("This project uses the BSD socket interface.", []),
    ("He lost his license: the mitigation failed.", []),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    (
        "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and accompanying documentation covered by\n"
        'this license (the "Software") to use, reproduce, display, distribute',
        ["BSL-1.0"],
    ),
    (
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/",
        ["EPL-2.0"],
    ),
    (
        "Eclipse Public License - v 2.0\n\n    THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE\n    PUBLIC LICENSE (\"AGREEMENT\").",
        ["EPL-2.0"],
    ),
    (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published\n"
        "by the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
        ["AGPL-3.0"],
    ),
    ("                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/", ["Apache-2.0"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n", ["GPL-2.0"]),
    (
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n How to Apply These Terms to Your New Programs\n\n"
        "    This program is free software: you can redistribute it and/or modify\n    it under the terms of the GNU General Public License as published by\n"
        "    the Free Software Foundation, either version 3 of the License, or\n    (at your option) any later version.",
        ["GPL-3.0"],
    ),
    ("                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n", ["LGPL"]),
    ("                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n", ["AGPL-3.0"]),
]


@pytest.mark.parametrize("text, stated", STATED)
def test_stated_licences(text, stated):
    assert licences.match_rules(licences.sentence_ids(text)) == stated


def test_every_rule_has_known_sentences():
    known = licences.SENTENCES.keys() | licences.NAMES.keys()
    assert all(name in known for _, rule in licences.RULES for name in rule)


def test_rows_with_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "License: MIT"), (3, "License: MIT"), (4, "word " * 200_000 + "\nLicense: ISC")]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licences) for r in found) == [(1, []), (2, []), (3, ["MIT"]), (3, ["MIT"]), (4, ["ISC"])]
