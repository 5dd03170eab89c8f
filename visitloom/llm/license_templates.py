"""Text templates for licence detection: licence names, standard notices and opening grant clauses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text template. Key phrases in square brackets must match exactly; the rest is fuzzy-matched."""

    name: str
    label: str
    wording: str


# Name-only templates for the three most common licences.
BASE_TEMPLATES = (
    Template("mit-name", "mit", "[MIT License]"),
    Template("apache-name", "apache", "[Apache License]"),
    Template("gpl-name", "gpl", "[General Public License]"),
)

TEMPLATES = (
    *BASE_TEMPLATES,
    Template("lgpl-name", "lgpl", "[Lesser General Public License]"),
    Template("agpl-name", "agpl", "[Affero General Public License]"),
    Template("mpl-name", "mpl", "[Mozilla Public License]"),
    Template("epl-name", "epl", "[Eclipse Public License]"),
    Template("boost-name", "boost", "[Boost Software License]"),
    Template("cc0-name", "cc0", "[CC0 1.0]"),
    Template("cc-by-short", "cc-by", "[CC BY 4.0]"),
    Template("cc-by-name", "cc-by", "[Creative Commons Attribution 4.0]"),
    Template("cc-by-sa-short", "cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa-name", "cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nc-short", "cc-by-nc", "[CC BY-NC]"),
    Template(
        "cc-by-nc-name", "cc-by-nc", "[Creative Commons Attribution-NonCommercial]"
    ),
    Template("cc-by-nd-short", "cc-by-nd", "[CC BY-ND]"),
    Template(
        "cc-by-nd-name", "cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"
    ),
    Template("rights-reserved", "all-rights-reserved", "[All rights reserved]"),
    Template("mit-tag", "mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache-tag", "apache", "[SPDX-License-Identifier: Apache]"),
    Template("gpl-tag", "gpl", "[SPDX-License-Identifier: GPL]"),
    Template("bsd-tag", "bsd", "[SPDX-License-Identifier: BSD]"),
    Template(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction], including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "apache-notice",
        "apache",
        'Licensed under the [Apache License], Version 2.0 (the "License"); you may not use this file except '
        "[in compliance with] the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl-notice",
        "gpl",
        "This program is free software: you can [redistribute it] and/or modify it under the terms of the "
        "[GNU General Public License] as published by the Free Software Foundation",
    ),
    Template(
        "bsd-grant",
        "bsd",
        "[Redistribution and use] in source and binary forms, with or without modification, [are permitted] provided "
        "that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "[Permission to use], copy, modify, and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "zlib-grant",
        "zlib",
        "[Permission is granted to anyone] to use this software for any purpose, including commercial applications, "
        "and to alter it and [redistribute it freely], subject to the following restrictions",
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)
