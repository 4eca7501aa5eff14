from eventfold.llm import license_scan

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""


def test_declared_licenses(documents):
    texts = {
        "Some text without end\nReleased under the MIT License.": ["MIT"],
        "Text. This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0", "CC-BY-NC-4.0"],
        BSD: ["BSD-2-Clause"], "Intro.\n" + BSD + NAMES: ["BSD-3-Clause"],
        "RELEASED UNDER THE MIT LICENSE! Released under the MIT License.": ["MIT"],
        "A licensed plumber released the water.": [], "The MIT License is short.": [], "": [], None: [],
        "word. " * 30_000 + "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"]}
    docs = documents(list(texts))
    found = {r["doc_id"]: r["licenses"] for r in license_scan.declared_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
    assert license_scan.declared_licenses(docs.unionByName(docs)).count() == 2 * len(texts)
    assert license_scan.declared_licenses(docs.limit(0)).collect() == []


GPL = """Copyright (C) 2020  A. Writer

This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1}.

This program is distributed in the hope that it will be useful,"""
CC = "A Title by A. Writer\n\nThis work is licensed under a Creative Commons {} 4.0\nInternational License. To view a copy"
HEADERS = {
    """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""": "MIT",
    "Copyright 2020 A. Writer\n\n" + BSD: "BSD-2-Clause",
    "Copyright 2020 A. Writer\n\n" + BSD + "\n" + NAMES: "BSD-3-Clause",
    """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""": "Apache-2.0",
    GPL.format(":", ", either version 3 of the License, or\n(at your option) any later version"): "GPL-3.0-or-later",
    GPL.format(";", "; either version 2 of the License, or\n(at your option) any later version"): "GPL-2.0-or-later",
    GPL.format(":", ", version 3"): "GPL-3.0-only",
    GPL.format(";", "; version 2"): "GPL-2.0-only",
    CC.format("Attribution"): "CC-BY-4.0",
    CC.format("Attribution-ShareAlike"): "CC-BY-SA-4.0",
    CC.format("Attribution-NonCommercial"): "CC-BY-NC-4.0",
    """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""": "ISC",
    """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.""": "0BSD",
    """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""": "Zlib",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""": "MPL-2.0",
} | {
    GPL.replace("GNU General", f"GNU {kind} General").format(";", end.format(version)): f"{short}-{spdx}-{when}"
    for kind, short, version, spdx in (("Lesser", "LGPL", "2.1", "2.1"), ("Lesser", "LGPL", "3", "3.0"),
                                       ("Affero", "AGPL", "3", "3.0"))
    for end, when in (("; either version {} of the License, or (at your option) any later version", "or-later"),
                      (", version {}", "only"))
}


def test_official_headers_of_every_licence(documents):
    assert set(HEADERS.values()) == {name for name, _ in license_scan.RULES}
    commented = [" * " + text.replace("\n", "\n * ") for text in HEADERS]
    found = license_scan.declared_licenses(documents([*HEADERS, *commented])).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [[name] for name in HEADERS.values()] * 2


def test_notices_and_tags_by_name(documents):
    texts = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0+ */\nint x;": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: LGPL-2.1-only\nimport os": ["LGPL-2.1-only"],
        "Licensed under the MIT license (see LICENSE)": ["MIT"],
        "Usage. This software is distributed under the terms of the BSD 3-Clause License.": ["BSD-3-Clause"],
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": ["BSL-1.0"],
        "This program is released under the GNU GPL v3 or later.": ["GPL-3.0-or-later"],
        "This project is licensed under the AGPLv3": ["AGPL-3.0-only"],
        "This project is not licensed under the GPL version 3.": [], "It was not released under the MIT License.": [],
        "We were under the MIT dome.": [], "This project is licensed under the terms of our contract.": []}
    found = license_scan.declared_licenses(documents(list(texts))).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == list(texts.values())
