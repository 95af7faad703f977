"""Notice templates used for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """The standard ``wording`` for a licence ``label``. Matching is fuzzy, but ``key_phrases`` must match exactly.

    A notice without key phrases is a base phrase, whose entire wording must match exactly.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


BASE_PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# GNU licences as (label, name, version).
_GNU = (
    ("gpl-2.0", "GNU General Public License", "version 2"),
    ("gpl-3.0", "GNU General Public License", "version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "version 3"),
    ("agpl-3.0", "GNU Affero General Public License", "version 3"),
)
_GNU_WORDINGS = (
    "licensed under the {name}, {version}",
    "under the terms of the {name} as published by the Free Software Foundation, either {version} of the License",
)

# Creative Commons licences as (short name, long name), followed by the supported versions.
_CREATIVE_COMMONS = (
    ("CC BY", "Attribution"),
    ("CC BY-SA", "Attribution-ShareAlike"),
    ("CC BY-ND", "Attribution-NoDerivatives"),
    ("CC BY-NC", "Attribution-NonCommercial"),
    ("CC BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("CC BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Short declarations and opening words of common licences. Labels follow SPDX identifiers, in lower case.
NOTICES = (
    *BASE_PHRASES,
    Notice("mit", "under the MIT License", ("MIT License",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        ("hereby granted", "free of charge"),
    ),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Notice(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    Notice("cc0-1.0", "under CC0 1.0 Universal", ("CC0 1.0",)),
    *(
        Notice(label, wording.format(name=name, version=version), (name, version))
        for label, name, version in _GNU
        for wording in _GNU_WORDINGS
    ),
    *(
        Notice(
            f"{short_name} {version}".lower().replace(" ", "-"),
            f"{prefix} {name} {version}",
            (f"{name} {version}",),
        )
        for short_name, long_name in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
        for prefix, name in (
            ("licensed under", short_name),
            ("licensed under a", f"Creative Commons {long_name}"),
        )
    ),
)
