"""Templates for the licence scanner: names, identifiers, notices and opening sentences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text template that identifies the licence ``label``.

    Square brackets mark key phrases, which must match exactly; other words may vary. A template
    without brackets is a single key phrase. ``relevance`` is the confidence, from 0 to 1, that
    the licence applies given a full match.
    """

    label: str
    text: str
    relevance: float


NAME, NOTICE = 0.6, 1.0

COMMON_NAMES = (
    Template("mit", "MIT License", NAME),
    Template("apache", "Apache License", NAME),
    Template("gpl", "General Public License", NAME),
)

OTHER_NAMES = (
    Template("agpl", "Affero General Public License", NAME),
    Template("bsd", "BSD License", NAME),
    Template("cc0", "CC0 1.0", NAME),
    Template("epl", "Eclipse Public License", NAME),
    Template("gfdl", "Free Documentation License", NAME),
    Template("isc", "ISC License", NAME),
    Template("lgpl", "Lesser General Public License", NAME),
    Template("mpl", "Mozilla Public License", NAME),
    Template("proprietary", "All rights reserved", NAME),
)

# SPDX identifier prefix for each label.
SPDX_IDENTIFIERS = {
    "agpl": "AGPL",
    "apache": "Apache",
    "bsd": "BSD",
    "cc0": "CC0",
    "epl": "EPL",
    "gpl": "GPL",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl": "MPL",
    "unlicense": "Unlicense",
}

# Creative Commons licence abbreviations, full names and versions.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Standard notices and opening sentences from the official licence texts.
NOTICES = {
    "apache": (
        "Licensed under the [Apache] License, Version 2.0 (the License); you may not use this file "
        "except [in compliance with the License]. You may obtain a copy of the License at"
    ),
    "bsd": (
        "[Redistribution and use] in [source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "gpl": (
        "This program is [free software]: you can redistribute it and/or modify it under the terms "
        "of the [GNU General Public] License as published by the Free Software Foundation"
    ),
    "isc": (
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted, provided that the above copyright notice"
    ),
    "mit": (
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]"
    ),
    "mpl": "This Source Code Form is subject to the terms of the [Mozilla Public] License, v. 2.0",
    "unlicense": "This is [free and unencumbered] software released into the [public domain]",
    "zlib": (
        "[Permission is granted to anyone] to use this software for any purpose, including "
        "commercial applications, and to alter it and [redistribute it freely]"
    ),
}

TEMPLATES = (
    *COMMON_NAMES,
    *OTHER_NAMES,
    *(Template(label, text, NOTICE) for label, text in NOTICES.items()),
    *(
        Template(label, f"SPDX-License-Identifier: {identifier}", NOTICE)
        for label, identifier in SPDX_IDENTIFIERS.items()
    ),
    *(
        Template(f"cc-{short_name}", f"{name} {version}", NAME)
        for short_name, full_name in CREATIVE_COMMONS.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
        for version in CREATIVE_COMMONS_VERSIONS
    ),
)
