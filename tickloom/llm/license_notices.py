"""Default notice templates for the license scanner."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "non_commercial", "reserved")

_SPELLINGS = ("License", "Licence")


class Template(NamedTuple):
    """One variant of a license notice. ``license`` is the SPDX identifier."""

    license: str
    category: str
    text: str


def _make_templates(license_id: str, category: str, *texts: str) -> list[Template]:
    return [Template(license_id, category, text) for text in texts]


def _expand_version_phrases(version: str, *phrases: str) -> list[str]:
    """Fill each phrase's ``{}`` with every common format of ``version``, adding "Licence" variants.

    Limit these to eight words: a longer notice can match without its last word, and so could match
    a different version.
    """
    short_version = version.removesuffix(".0")
    full_version = short_version if "." in short_version else f"{short_version}.0"
    prefixed_versions = [
        prefix + number
        for prefix in ("version ", "v", "v. ")
        for number in (short_version, full_version)
    ]
    spelling_variants = [
        phrase.replace("License", spelling)
        for phrase in phrases
        for spelling in _SPELLINGS
    ]
    return list(
        dict.fromkeys(
            phrase.format(label)
            for phrase in spelling_variants
            for label in (*prefixed_versions, full_version)
        )
    )


def _gnu_templates(license_id: str, name: str, version: str) -> list[Template]:
    acronym = license_id.partition("-")[0]
    return _make_templates(
        license_id,
        "copyleft",
        f"under the GNU {name} License, version {version}",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU "
        f"{name} License as published by the Free Software Foundation, either version {version} "
        "of the License, or (at your option) any later version.",
        *_expand_version_phrases(version, f"GNU {name} License {{}}"),
        *_expand_version_phrases(
            version, f"GNU {acronym} {{}}", f"under the {acronym} {{}}"
        ),
        f"under the {acronym}v{version}",
        f"the GNU {acronym}v{version}",
    )


def _creative_commons_templates(terms: str, name: str, category: str) -> list[Template]:
    return _make_templates(
        f"CC-{terms}-4.0",
        category,
        f"CC {terms} 4.0",
        f"Creative Commons {name} 4.0 International License",
    )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Common one-line license statements, plus each license's standard notice or opening grant.
TEMPLATES = (
    *_make_templates(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved"
    ),
    *_make_templates(
        "MIT",
        "permissive",
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    *_make_templates(
        "Apache-2.0",
        "permissive",
        "under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        *_expand_version_phrases("2.0", "Apache License {}", "Apache {} License"),
    ),
    *_make_templates(
        "BSD-2-Clause", "permissive", "BSD 2-Clause License", _BSD_CONDITIONS
    ),
    *_make_templates(
        "BSD-3-Clause",
        "permissive",
        "BSD 3-Clause License",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    *_make_templates(
        "ISC",
        "permissive",
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    *_make_templates(
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        *_expand_version_phrases(
            "2.0", "Mozilla Public License {}", "under the MPL {}"
        ),
    ),
    *_gnu_templates("GPL-2.0", "General Public", "2"),
    *_gnu_templates("GPL-3.0", "General Public", "3"),
    *_gnu_templates("LGPL-2.1", "Lesser General Public", "2.1"),
    *_gnu_templates("LGPL-3.0", "Lesser General Public", "3"),
    *_gnu_templates("AGPL-3.0", "Affero General Public", "3"),
    *_creative_commons_templates("BY", "Attribution", "permissive"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "non_commercial"
    ),
    *_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
    *_make_templates("CC0-1.0", "public_domain", "CC0 1.0 Universal"),
    *_make_templates(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
)
