"""Default templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A labelled license text. Phrases must match word for word; notices allow fuzzy matches."""

    label: str
    text: str
    is_phrase: bool = False


# License names, matched as exact phrases.
PHRASES = (
    Template("mit", "MIT License", is_phrase=True),
    Template("apache", "Apache License", is_phrase=True),
    Template("gpl", "General Public License", is_phrase=True),
)

# Grant clauses from public licenses and their standard file headers.
LICENSE_GRANTS = {
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "reserved": "All rights reserved.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

# File header shared by the GNU licenses.
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation"
)
GNU_NAMES = {"agpl": "Affero General", "gpl": "General", "lgpl": "Lesser General"}

# Creative Commons license abbreviations mapped to their full names.
CREATIVE_COMMONS_NAMES = {
    "cc0": "Zero",
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}

# Labels that are also the first token of an SPDX identifier.
SPDX_FAMILIES = (
    "agpl",
    "apache",
    "bsd",
    "cc0",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)

STANDARD_TEMPLATES = (
    *PHRASES,
    *(Template(label, text) for label, text in LICENSE_GRANTS.items()),
    *(Template(label, GNU_HEADER.format(name)) for label, name in GNU_NAMES.items()),
    *(
        Template(label, f"Creative Commons {name}")
        for label, name in CREATIVE_COMMONS_NAMES.items()
    ),
    *(Template(label, f"under {label}") for label in CREATIVE_COMMONS_NAMES),
    *(Template(label, f"SPDX-License-Identifier: {label}") for label in SPDX_FAMILIES),
)
