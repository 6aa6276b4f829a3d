"""Templates for the names and standard notices of common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License text that assigns ``label`` to spans with a word-level similarity of at least ``min_score``."""

    label: str
    text: str
    min_score: float = 0.8


def exact_phrase(label: str, text: str) -> Template:
    """Create a template that requires an exact word-for-word match."""
    return Template(label, text, min_score=1.0)


# Generic names of the three most common license families.
LICENSE_FAMILY_TEMPLATES = (
    exact_phrase("mit", "MIT License"),
    exact_phrase("apache", "Apache License"),
    exact_phrase("gpl", "General Public License"),
)

# Names and identifiers that must match exactly, since a single word can change the license.
OTHER_LICENSE_TEMPLATES = (
    exact_phrase("lgpl", "Lesser General Public License"),
    exact_phrase("agpl", "Affero General Public License"),
    exact_phrase("gfdl", "GNU Free Documentation License"),
    exact_phrase("mpl", "Mozilla Public License"),
    exact_phrase("epl", "Eclipse Public License"),
    exact_phrase("bsd", "BSD License"),
    exact_phrase("cc0", "CC0 1.0"),
    *(
        exact_phrase(f"cc-{terms}", f"CC {terms} {version}")
        for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for version in ("2.0", "3.0", "4.0")
    ),
    *(
        exact_phrase(family, f"SPDX-License-Identifier: {family}")
        for family in ("mit", "apache", "gpl", "lgpl", "agpl", "mpl", "bsd", "isc")
    ),
    exact_phrase("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of the licenses and their standard file header notices.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    *(
        Template(
            label,
            f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{variant}General Public License as published by the Free Software Foundation",
        )
        for label, work_type, variant in (
            ("gpl", "program", ""),
            ("lgpl", "library", "Lesser "),
            ("agpl", "program", "Affero "),
        )
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        Template(
            f"cc-{terms}",
            f"This work is licensed under a Creative Commons {name} 4.0 International License",
        )
        for terms, name in (
            ("by", "Attribution"),
            ("by-sa", "Attribution-ShareAlike"),
            ("by-nd", "Attribution-NoDerivatives"),
            ("by-nc", "Attribution-NonCommercial"),
            ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
            ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
        )
    ),
)

TEMPLATES = (*LICENSE_FAMILY_TEMPLATES, *OTHER_LICENSE_TEMPLATES, *NOTICE_TEMPLATES)
