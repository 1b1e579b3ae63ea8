"""Everyday licence notices are found under their own name.  The texts around them are made up."""

from shelfcast.llm.licenses import find_notices

FOUND = {
    "MIT": "This project is licensed under the MIT License.",
    "Apache-2.0": "The library is licensed under the Apache License 2.0.",
    "BSD-2-Clause": "It is licensed under the BSD 2-Clause License;",
    "GPL-2.0": "The tool is licensed under the GNU General Public License v2.0",
    "GPL-3.0": "The tool is licensed under the GNU General Public License v3.0",
    "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
            "held liable for any damages arising from the use of this software.",
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "Artistic-2.0": "You may copy it under the terms of the Artistic License 2.0.",
    "GFDL-1.3": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                "Documentation License, Version 1.3 or any later version",
}
NOTHING = ("The bar is licensed under the old city rules and the MIT students love it.",
           "It is licensed under the GNU General Public License", "This work is licensed under a permit", "", None)


def test_everyday_notices_are_found_by_name(spark):
    texts = [f"Some words come first. {notice} Then others follow, page after page." for notice in FOUND.values()]
    rows = [(i, t) for i, t in enumerate([*texts, *NOTHING])] + [(0, texts[0]), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS license")
    found = sorted((r.doc_id if r.doc_id is not None else -1, r.license) for r in find_notices(docs).collect())
    assert found == sorted([*enumerate(FOUND), (0, "MIT"), (-1, "MIT")])
    assert find_notices(docs.limit(0)).count() == 0
