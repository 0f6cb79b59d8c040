"""Licence notices and their inheritance in a small made-up tree."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tillage.llm.license_texts import NOTICES
from tillage.llm.licenses import NoticeIndex, file_licenses

APACHE, MIT = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."


def known(spdx, start=""):
    return next(text for name, text in NOTICES if name == spdx and text.startswith(start))


def commented(text):
    return "\n".join(f" * {line}" for line in text.split("\n")) + "\n *\n */\nint main() {}\n" + "x = 1\n" * 50


@pytest.mark.parametrize("text, expected", [
    ("ISC License\n\nCopyright (c) 2020, A. Person\n\n" + known("ISC"), "ISC"),
    ("MIT License\n\nCopyright (c) 2020 A. Person\n\n" + known("MIT"), "MIT"),
    ("Copyright 2020 A. Person\n\n" + known("BSD-2-Clause"), "BSD-2-Clause"),
    ("Copyright 2020 A. Person\n\n" + known("BSD-3-Clause"), "BSD-3-Clause"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989", "GPL-2.0"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0"),
    ("                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright", "LGPL-3.0"),
    ("                                 Apache License\n                           Version 2.0, January 2004\n"
     "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS", "Apache-2.0"),
    (commented(known("GPL-2.0", "This program")), "GPL-2.0"),
    (commented(known("GPL-3.0", "This program")), "GPL-3.0"),
    (commented(known("LGPL-2.1", "This library")), "LGPL-2.1"),
    ("code\nThis is not released under the MIT License.\ncode", None),
    ("Released under the MIT License.\nLicensed under the Apache License, Version 2.0.", None),
    ("a permission slip for the school trip", None),
    ("word " * 200_000 + "\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
])
def test_licences_are_told_apart(text, expected):
    assert NoticeIndex().scan(text)[0] == expected


def test_cosines_equal_dense_vectors():
    counts = [re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+", text.lower()) for _, text in NOTICES]
    words = sorted({w for c in counts for w in c} | {"zebra"})
    held = np.array([sum(w in c for c in counts) for w in words])
    scale = (np.log((1 + len(counts)) / (1 + held)) + 1) * [2.0 if w[0].isdigit() else 1.0 for w in words]
    passage = "Zebra zebra licensed under the GNU General Public License version 3"
    dense = np.array([[c.count(w) for w in words] for c in [*counts, passage.lower().split()]]) * scale
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    got = NoticeIndex().similarities(passage)
    assert [name for _, name in got] == [name for name, _ in NOTICES]
    assert np.allclose([cosine for cosine, _ in got], dense[:-1] @ dense[-1])


def test_own_notice_then_nearest_ancestor(spark):
    files = [
        ("LICENSE", MIT), ("a/LICENSE.txt", APACHE), ("a/b/x.py", "code\n" + "more code\n" * 9), ("a/b/y.py", f"text\n{MIT}\ncode"),
        ("c/z.py", ""), ("top.py", None), ("ab/q.py", "a permission slip for the school trip"), (None, "x"), ("a/b/x.py", "code"),
    ]
    table = spark.createDataFrame([(*f, "?") for f in files], "path string, text string, license string")
    got = {(r.path, r.license, r.declared_in) for r in file_licenses(table).collect()}
    assert got == {
        ("LICENSE", "MIT", "LICENSE"), ("a/LICENSE.txt", "Apache-2.0", "a/LICENSE.txt"), ("a/b/x.py", "Apache-2.0", "a"),
        ("a/b/y.py", "MIT", "a/b/y.py"), ("c/z.py", "MIT", ""), ("top.py", "MIT", ""), ("ab/q.py", "MIT", ""), (None, None, None),
    }
    assert file_licenses(table).count() == len(files)
    assert file_licenses(table.limit(0)).count() == 0
