"""Find licence notices in documents, also slightly changed ones.

Every text is covered with overlapping windows as long as each notice.  A window and a notice meet
when they share one of eight MinHash values, a band each.  Windows start so densely that one lies
within a sixteenth of its length of any notice; a notice that keeps four fifths of its shingles then
has a Jaccard similarity of at least 0.58 with that window and meets it with a probability of more
than 0.999, an unchanged one almost surely.  The share of the notice's shingles that the window and
its surroundings hold is then counted exactly.  Relatives share most of their words, so where several
notices match at one place, only the one with the most shingles there counts.

Case and punctuation at the end of words do not matter.  Null, empty and short texts hold no notice.
Repeated rows are reported each.  An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.shingles import (
    WITHOUT_MARKS,
    mix,
    over_windows,
    text_blocks,
    window_hashes,
    word_hashes,
)
from shelfcast.llm.storage import documents

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 8
SEEDS = np.random.default_rng(5).integers(1, 1 << 63, BANDS, dtype=np.uint64)

_GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3"))
_CC = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_TITLES = (("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License 2.0"),
           ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
           ("MPL-2.0", "Mozilla Public License 2.0"), ("Artistic-2.0", "Artistic License 2.0"))
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:")
_BSD_TWO = (f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
            "copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
            "other materials provided with the distribution.")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"

#: Usual notices by SPDX identifier: one-line statements, standard headers and the titles of full texts.
NOTICES = (
    *((name, f"is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
             f"License as published by the Free Software Foundation, either version {version} of the License")
      for name, kind, version in _GNU),
    *((name, f"licensed under the GNU {kind} Public License, version {version}.") for name, kind, version in _GNU),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software "
                "Foundation"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short, _ in _CC),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {long} 4.0 International License.")
      for short, long in _CC),
    *((name, f"licensed under the GNU {kind} Public License v{float(version)}") for name, kind, version in _GNU),
    *((f"CC-{short}-3.0", f"Licensed under CC {short} 3.0.") for short, _ in _CC),
    *((f"CC-{short}-3.0", f"This work is licensed under a Creative Commons {long} 3.0 Unported License.")
      for short, long in _CC),
    *((name, f"is licensed under the {title}") for name, title in _TITLES),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                "neighboring rights to this software to the public domain worldwide."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); "
                "you may not use this file except in compliance with the License. "
                "You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", _BSD),
    ("BSD-2-Clause", f"{_BSD_TWO} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_TWO} 3. Neither the name of the copyright holder nor the names of its contributors may "
                     "be used to endorse or promote products derived from this software without specific prior "
                     f"written permission. {_BSD_END}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("BUSL-1.1", "Licensed under the Business Source License 1.1"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0 which accompanies this distribution, and is available at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Artistic-2.0", "under the terms of the Artistic License 2.0"),
    *((f"GFDL-{version}", "Permission is granted to copy, distribute and/or modify this document under the terms of the "
                          f"GNU Free Documentation License, Version {version}") for version in ("1.2", "1.3")),
)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = word_hashes(data, offsets, WITHOUT_MARKS)
    return window_hashes(words, SHINGLE_WORDS), bounds


class NoticeIndex:
    """The MinHash values of notices, by length in shingles."""

    def __init__(self, notices: tuple[tuple[str, str], ...] = NOTICES):
        self.names = [name for name, _ in notices]
        self.shingles = []
        for _, text in notices:
            data = np.frombuffer(text.encode(), np.uint8)
            self.shingles.append(np.unique(_shingles(data, np.array([0, len(data)]))[0]))
        if not all(map(len, self.shingles)):
            raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words")
        self.by_width: dict[int, list[int]] = {}
        for notice, shingles in enumerate(self.shingles):
            self.by_width.setdefault(len(shingles), []).append(notice)
        self.bands = []
        for seed in SEEDS:
            widths = []
            for width, some in self.by_width.items():
                values = np.array([mix(self.shingles[n] ^ seed).min() for n in some])
                flags = np.zeros(1 << 16, bool)
                flags[values >> np.uint64(48)] = True
                widths.append((width, max(1, width // 8), flags, values, some))
            self.bands.append((seed, widths))

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """(notice, first shingle) of the windows that meet a notice."""
        out = set()
        beyond = np.full(max(self.by_width), np.iinfo(np.uint64).max)
        for seed, widths in self.bands:
            hashed = np.append(mix(shingles ^ seed), beyond)
            for width, step, flags, values, some in widths:
                least = over_windows(np.minimum, hashed, width)[::step]
                at = np.flatnonzero(flags[least >> np.uint64(48)])
                met, which = np.nonzero(least[at][:, None] == values)
                out.update((some[n], int(k) * step) for k, n in zip(at[met], which, strict=True))
        return out

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str, int, float]]:
        """(text, licence, first word, containment) of the licences in the texts of ``data``."""
        shingles, bounds = _shingles(data, offsets)
        matches = {}
        for notice, at in self.candidates(shingles):
            wanted = self.shingles[notice]
            beside = len(wanted) // 8
            last = int(np.searchsorted(bounds, at + len(wanted) + beside, "left"))
            for text in range(max(0, int(np.searchsorted(bounds, at, "right")) - 1), min(last, len(bounds) - 1)):
                low = max(bounds[text], at - beside)
                high = min(bounds[text + 1] - SHINGLE_WORDS + 1, at + len(wanted) + beside)
                if low < high:
                    held = np.isin(shingles[low:high], wanted)
                    count = len(np.unique(shingles[low:high][held]))
                    if count / len(wanted) >= CONTAINMENT:
                        places = np.flatnonzero(held) + low
                        matches[notice, text, int(places[0]), int(places[-1])] = count, places
        found: dict[tuple[int, str], tuple[float, int]] = {}
        names = sorted(set(self.names))
        taken = np.zeros(len(shingles), np.int16)
        for (notice, text, first, _), (count, places) in sorted(
                matches.items(), key=lambda m: (-m[1][0], -m[1][0] / len(self.shingles[m[0][0]]), m[0])):
            name = self.names[notice]
            own = names.index(name) + 1
            if 2 * np.isin(taken[places], (0, own)).sum() > len(places):
                taken[places[taken[places] == 0]] = own
                match = count / len(self.shingles[notice]), int(bounds[text]) - first
                found[text, name] = max(found.get((text, name), match), match)
        return [(*key, -first, share) for key, (share, first) in sorted(found.items())]


def find_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """(doc_id, license, first_word, containment): the best match of each licence in each document."""
    index = NoticeIndex(notices)

    def scan(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), 1 << 18):
                found = index.find(data, offsets)
                if found:
                    text, license_, first, share = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([row + t for t in text])), pa.array(license_),
                         pa.array(first, pa.int64()), pa.array(share, pa.float64())],
                        ["doc_id", "license", "first_word", "containment"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(scan, "doc_id bigint, license string, first_word bigint, containment double"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_notices(documents(spark, data_dir))
