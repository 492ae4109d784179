"""Built-in license texts and notices that the license scan uses by default."""

from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# License categories, from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


class License(NamedTuple):
    """A license with its SPDX identifier and the aliases (``names``) used for it in notices."""

    identifier: str
    terms: str
    names: tuple[str, ...]


def _version_aliases(name: str, major: str) -> tuple[str, ...]:
    return tuple(
        f"{name} {prefix}{major}{minor}"
        for prefix in ("", "v", "version ")
        for minor in ("", ".0")
    )


def _creative_commons(code: str, terms: str, title: str) -> License:
    name = f"Creative Commons {title} 4.0"
    return License(f"CC-{code}-4.0", terms, (name, f"{name} International"))


LICENSES = (
    License("CC0-1.0", "public_domain", ("CC0", "CC0 1.0 Universal")),
    License("Unlicense", "public_domain", ()),
    License("MIT", "permissive", ()),
    License("ISC", "permissive", ()),
    License("BSD-2-Clause", "permissive", ("2-Clause BSD", "Simplified BSD")),
    License("BSD-3-Clause", "permissive", ("3-Clause BSD", "New BSD")),
    License("Apache-2.0", "permissive", _version_aliases("Apache License", "2")),
    _creative_commons("BY", "permissive", "Attribution"),
    _creative_commons("BY-SA", "copyleft", "Attribution-ShareAlike"),
    License("MPL-1.1", "copyleft", ("Mozilla Public License 1.1",)),
    License("MPL-2.0", "copyleft", _version_aliases("Mozilla Public License", "2")),
    License(
        "LGPL-2.1",
        "copyleft",
        ("LGPLv2.1", "GNU Lesser General Public License version 2.1"),
    ),
    License(
        "LGPL-3.0",
        "copyleft",
        ("LGPLv3", *_version_aliases("GNU Lesser General Public License", "3")),
    ),
    License(
        "GPL-2.0",
        "copyleft",
        ("GPLv2", *_version_aliases("GNU General Public License", "2")),
    ),
    License(
        "GPL-3.0",
        "copyleft",
        ("GPLv3", *_version_aliases("GNU General Public License", "3")),
    ),
    License(
        "AGPL-3.0",
        "copyleft",
        ("AGPLv3", *_version_aliases("GNU Affero General Public License", "3")),
    ),
    License("GFDL-1.3", "copyleft", ("GNU Free Documentation License version 1.3",)),
    _creative_commons("BY-NC", "restricted", "Attribution-NonCommercial"),
    _creative_commons("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons("BY-ND", "restricted", "Attribution-NoDerivatives"),
    _creative_commons(
        "BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"
    ),
)

# The parts of a one-line notice, such as "This work is licensed under the MIT License".
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "the")

# Standard file headers recommended by these licenses.
_HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    **{
        f"GPL-{version}.0": (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"General Public License as published by the Free Software Foundation, either version {version} of the "
            "License, or (at your option) any later version."
        )
        for version in (2, 3)
    },
}

# SHA-256 of each long license's canonical text. A second digest, where present, omits the "how to apply" appendix.
_LONG_TEXT_DIGESTS = {
    "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a": "CC0-1.0",
    "9933ef71419e3300b420750a0db0df3e039a8a615a311b1c6ae6fa93ea8583e3": "Apache-2.0",
    "e0ff3ddab972fb7fdc1744bf9521f9268c9632e79150fa74c2c43b108f8722b5": "Apache-2.0",
    "60a58ce0e9144c70b0a522b28d9d39640cf466d0010bcd39bf3c0052c5c0d15e": "MPL-1.1",
    "4364cccd4652a8fc392b5b6aac62a9f0526ec37544086b4af80a74dc7acb5c22": "MPL-2.0",
    "e5e2e5cd67ccf54320313a1f389251935ab848290e99caef0d9cb3a996791685": "LGPL-2.1",
    "f1a17f49391f81a345d7b732a3fd42883522eabdf4d27701a0baf4ff968cda76": "LGPL-2.1",
    "b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59": "LGPL-3.0",
    "d1b6f1ad9f103bb3e13064789167f83386f52867f64064a3c360e4b3fe2d172e": "GPL-2.0",
    "2a11f3c702bf3c671da9265de1409820da83b9d75424efe64a27cf55b5a23cc2": "GPL-2.0",
    "b9f4844a90d43a00c24f2bd4fad39059ae8dc75f427cbe7c3a815f85e4f72ebf": "GPL-3.0",
    "526a01de97784f2b49c167dfefbec19a7f2ee390c39ec90e226afb0de5c369d0": "GPL-3.0",
    "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47": "GFDL-1.3",
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return one row per built-in license text or notice variant: ``license``, ``terms`` and ``text``."""
    rows = [
        {
            "license": "all-rights-reserved",
            "terms": "reserved",
            "text": "All rights reserved.",
        }
    ]
    for lic in LICENSES:
        rows += [
            {"license": lic.identifier, "terms": lic.terms, "text": text}
            for text in _generate_wordings(lic)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def long_text_digests(spark: SparkSession) -> DataFrame:
    """Return the ``digest``, ``license`` and ``terms`` of the long license texts, which are stored only as digests."""
    terms = {lic.identifier: lic.terms for lic in LICENSES}
    rows = [
        {"digest": digest, "license": name, "terms": terms[name]}
        for digest, name in _LONG_TEXT_DIGESTS.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_wordings(lic: License) -> list[str]:
    names = [lic.identifier, *lic.names]
    names += [f"{name} License" for name in names if "License" not in name]
    prefixes = [
        f"{subject} {verb} {article}"
        for subject in _SUBJECTS
        for verb in _VERBS
        for article in _ARTICLES
    ]
    variants = [
        f"{prefix} {name}" for prefix in ("License:", *prefixes) for name in names
    ]
    variants += [
        f"SPDX-License-Identifier: {lic.identifier}{suffix}"
        for suffix in ("", "-only", "-or-later")
    ]
    if lic.identifier in _HEADERS:
        variants.append(_HEADERS[lic.identifier])
    license_file = (
        resources.files(__package__) / "license_texts" / f"{lic.identifier}.txt"
    )
    if license_file.is_file():
        title, _, body = license_file.read_text(encoding="utf-8").partition("\n")
        variants += [
            f"{heading}\n{body}"
            for heading in (
                "",
                title,
                f"The {title}",
                f"The {title} ({lic.identifier})",
            )
        ]
    return variants
