"""Page text and licence notices on small made-up pages and documents."""

from __future__ import annotations

from airspace.llm import licenses, page_text

SCHEMA = "page_id long, url string, html string, text string, site string"


def _texts(spark, pages):
    rows = [(i, url, html, "x", "y") for i, (url, html) in enumerate(pages)]
    return {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_marked_side_parts_go_and_blocks_stay(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home">
    <header>Site</header><nav><ul><li>A<li>B</ul></nav><div class="cookie-notice">We use cookies</div>
    <main><article><header><h1>Head &amp; line</h1></header><p>One   <b>bold</b>
    word<p>Two&nbsp;&eacute;<br>more<script>var x = "</p>";</script><ul><li>a<li>b</ul></article>
    <section id="comments"><p>First!</p></section></main><aside>Ads</aside><form>Join <input></form><footer>&copy;</footer></body></html>"""
    got = _texts(spark, [("http://a.example/1", page), (None, None), ("", ""), ("nonsense", "plain < text"), ("http://a.example/2", "<article><p>cut off")])
    assert got == {0: "Head & line\nOne bold word\nTwo é more\na\nb", 1: "", 2: "", 3: "plain < text", 4: "cut off"}


def test_branches_that_a_site_repeats_go(spark):
    """Nothing marks the strip as boilerplate but its repetition; copies of a page do not count as repetition."""
    body = "<div class='strip'>Call us now</div><div class='body'><p>Story {0} tells of {0}</p><p>And ends with {0}</p></div>"
    pages = [(f"https://www.site.example/{i}", body.format(i)) for i in range(12)]
    pages += [(f"https://copies.example/{i}", body.format(7)) for i in range(12)]
    got = _texts(spark, pages)
    assert got[3] == "Story 3 tells of 3\nAnd ends with 3"
    assert got[20] == "Call us now\nStory 7 tells of 7\nAnd ends with 7"


def test_wrappers_named_like_side_parts_keep_the_article(spark):
    """Alone on its host, and among pages that let the host's style tree judge."""
    article = "<p>Story {0} is told at some length, and tells of {0}</p><p>It ends with {0}</p>"
    side = "<div class='sidebar'>Popular this week: {0}</div>"
    layouts = [
        f"<div class='content has-sidebar'><h1>Head {{0}}</h1>{article}</div>{side}",
        f"<article class='post category-social'><div class='entry-header'><h2>Head {{0}}</h2></div>{article}{side}</article>",
        f"<form id='aspnetForm'><div class='entry-header'><h1>Head {{0}}</h1></div>{article}{side}</form>",
    ]
    pages = [(f"https://{n}-{i}.example/{j}", layout.format(f"{i}{j}")) for i, layout in enumerate(layouts) for n in (1, 8) for j in range(n)]
    got = _texts(spark, pages)
    for at, (url, _) in enumerate(pages):
        told = url.split("-")[1][0] + url[-1]
        assert got[at] == f"Head {told}\nStory {told} is told at some length, and tells of {told}\nIt ends with {told}"


def test_licences_are_named_by_their_closest_notice(spark):
    texts = [
        "Some prose.\nReleased under the MIT License.\nMore prose.",
        "LICENSED UNDER CC BY-NC 4.0",
        "Licensed under CC BY 4.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "This work is licensed under the GNU General Public License, version 2.\nLicensed under the Apache License, Version 2.0.",
        "// SPDX-License-Identifier: MPL-2.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this\nsoftware and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including",
        "The driver lost his license after the race.",
        None,
        "",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.find_licenses(df).collect()
    assert sorted((r["doc_id"], r["license"]) for r in rows) == [
        (0, "MIT"), (1, "CC-BY-NC-4.0"), (2, "CC-BY-4.0"), (3, "GPL-3.0"), (4, "Apache-2.0"), (4, "GPL-2.0"), (5, "MPL-2.0"), (6, "MIT"),
    ]
    assert {r["changed"] for r in rows} == {0}
    assert licenses.find_licenses(df.limit(0)).collect() == []


def _licences(spark, texts):
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return sorted((r["doc_id"], r["license"], r["line"], r["changed"]) for r in rows)


def test_notices_wrapped_over_lines_are_found(spark):
    gpl = """# Tool
    # This program is free software: you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation, either version 3 of the License, or
    # (at your option) any later version."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
     * License, v. 2.0. If a copy of the MPL was not distributed with this
     * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    assert _licences(spark, [gpl, mpl]) == [(0, "GPL-3.0", 1, 0), (1, "MPL-2.0", 0, 0)]


def test_every_notice_of_a_long_line_is_found(spark):
    """Made-up prose with two notices on its one line, 5,000 words apart."""
    words = [f"{a}{b}" for a in ("ten", "mar", "sol", "ri", "ka") for b in ("der", "na", "vo", "list", "mu", "ge")]
    prose = " ".join(words[i * i % 29] for i in range(5000))
    near = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    far = f"{prose} Licensed under CC BY 4.0. {prose} Licensed under the Mozilla Public License, version 2.0. {prose}"
    assert _licences(spark, [near, far]) == [(0, "Apache-2.0", 0, 0), (0, "MIT", 0, 0), (1, "CC-BY-4.0", 0, 0), (1, "MPL-2.0", 0, 0)]


def test_sister_licences_are_told_apart(spark):
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    opening = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:\n"
    )
    clauses = opening + (
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation\nand/or other materials provided with the distribution.\n"
    )
    third = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.\n"
    )
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"
    texts = [
        gnu.format("", 2), gnu.format("", 3), gnu.format("Lesser ", 3), gnu.format("Affero ", 3), gnu.format("", 1),
        clauses + end, clauses + third + end, opening, "Licensed under the Apache License, Version 1.1.",
        (clauses + third + end).replace("1.", "*").replace("2.", "*").replace("3.", "*"),
    ]
    assert [(i, name) for i, name, _, _ in _licences(spark, texts)] == [
        (0, "GPL-2.0"), (1, "GPL-3.0"), (2, "LGPL-3.0"), (3, "AGPL-3.0"), (5, "BSD-2-Clause"), (6, "BSD-3-Clause"), (9, "BSD-3-Clause"),
    ]
