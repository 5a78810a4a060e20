"""Templates for detecting licence notices. Braces mark the key phrases that every match must contain."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a licence. `relevance` (0 to 1) is the confidence that a match means the licence applies."""

    label: str
    text: str
    relevance: float = 1.0


def _name_templates(label: str, *names: str) -> list[Template]:
    """Build name-only templates. These have lower relevance because a text may merely mention the licence."""
    return [Template(label, f"{{{name}}}", relevance=0.5) for name in names]


def _gnu_notice_template(label: str, name: str) -> Template:
    return Template(
        label,
        f"is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} "
        "as published by the Free Software Foundation",
    )


# Names of the four most common licences.
COMMON_NAMES = (
    *_name_templates("gpl", "GNU General Public License"),
    *_name_templates("apache", "Apache License"),
    *_name_templates("cc-by", "CC BY"),
    *_name_templates("mit", "MIT License"),
)

OTHER_NAMES = (
    *_name_templates(
        "lgpl",
        "GNU Lesser General Public License",
        "GNU Library General Public License",
    ),
    *_name_templates("agpl", "GNU Affero General Public License"),
    *_name_templates("gfdl", "GNU Free Documentation License"),
    *_name_templates("mpl", "Mozilla Public License"),
    *_name_templates("epl", "Eclipse Public License"),
    *_name_templates("bsd", "BSD License", "BSD-style license"),
    *_name_templates("cc-by", "Creative Commons Attribution"),
    *_name_templates("cc-by-sa", "CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    *_name_templates(
        "cc-by-nc", "CC BY-NC", "Creative Commons Attribution-NonCommercial"
    ),
    *_name_templates(
        "cc-by-nd", "CC BY-ND", "Creative Commons Attribution-NoDerivatives"
    ),
    *_name_templates("cc0", "CC0 1.0"),
    *_name_templates("all-rights-reserved", "All rights reserved"),
)

# Standard notices that the licences ask authors to include in their work.
NOTICES = (
    _gnu_notice_template("gpl", "GNU General Public License"),
    _gnu_notice_template("lgpl", "GNU Lesser General Public License"),
    _gnu_notice_template("agpl", "GNU Affero General Public License"),
    Template(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the "
        "{GNU Free Documentation License}",
    ),
    Template(
        "apache",
        'under the {Apache License}, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at",
    ),
    Template(
        "mit",
        "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
    ),
    Template(
        "bsd",
        "Redistribution and use in {source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} "
        "{is hereby granted}, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. 2.0. If a copy of the MPL "
        "was not distributed with this file",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, {including commercial applications}, "
        "and to alter it and {redistribute it freely}, subject to the following restrictions",
    ),
    Template("boost", "Distributed under the {Boost Software License}, Version 1.0"),
    Template(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    Template(
        "cc0",
        "has {waived all copyright} and related or neighboring rights to this work",
    ),
)

# Machine-readable SPDX tags in source files, matched on the label that the identifier starts with.
SPDX_TAGS = tuple(
    Template(label, f"{{SPDX-License-Identifier: {label}}}")
    for label in "gpl lgpl agpl gfdl apache mit bsd isc mpl epl zlib unlicense cc0 cc-by".split()
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES, *SPDX_TAGS)
