"""Text templates for common license notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice, labeled with its SPDX identifier where one exists."""

    license: str
    text: str


_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses and recommended headers from the licenses, plus common one-line notices.
TEMPLATES = (
    Template("MIT", "under the MIT License"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template("Apache-2.0", "under the Apache License, Version 2.0"),
    Template("MPL-2.0", "under the Mozilla Public License, Version 2.0"),
    Template("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("BSD-2-Clause", "under the BSD 2-Clause License"),
    Template("BSD-3-Clause", "under the BSD 3-Clause License"),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("CC0-1.0", "dedicated to the public domain under CC0 1.0"),
    Template("All-Rights-Reserved", "All rights reserved"),
    *(
        Template(identifier, text)
        for identifier, name, version in _GNU_LICENSES
        for text in (
            f"under the {name}, version {version}",
            f"you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either version {version} of the License",
        )
    ),
    *(
        Template(f"CC-{code}-{version}", text)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
        for text in (
            f"under CC {code} {version}",
            f"Creative Commons {terms} {version}",
        )
    ),
)

# Every template contains one of these keywords, so only the text around them is scanned.
LICENSE_KEYWORDS = (
    "license",
    "licensed",
    "licence",
    "licenced",
    "rights reserved",
    "hereby granted",
    "redistribution and use",
    "public domain",
    "creative commons",
    "cc by",
)

# A notice that differs from its template in one of these words, or in a number, has a different
# meaning and must not match.
DISTINGUISHING_WORDS = frozenset(
    {
        *("no", "not", "never", "without", "except"),
        *("mit", "apache", "mozilla", "bsd", "gnu", "lesser", "library", "affero"),
        *(
            "nc",
            "nd",
            "sa",
            "noncommercial",
            "noderivatives",
            "sharealike",
            "commercial",
        ),
    }
)
