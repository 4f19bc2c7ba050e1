"""Licence name and notice templates used for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text template. Phrases in square brackets are required. A full match scores `certainty`."""

    label: str
    text: str
    certainty: float = 1.0


NAME_TEMPLATES = (
    Template("mit", "[MIT License]", 0.5),
    Template("apache", "[Apache License]", 0.5),
    Template("gpl", "[General Public License]", 0.5),
)

# Standard notices for public licences, and distinctive sentences from their full texts.
NOTICE_TEMPLATES = (
    Template("mit", "Released under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to [deal in the Software without restriction]',
    ),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    *(
        Template(
            f"gpl-{v}.0",
            f"licensed under the [GNU General Public License], [version {v}]",
        )
        for v in (2, 3)
    ),
    *(
        Template(
            f"gpl-{v}.0",
            "you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published "
            f"by the Free Software Foundation, either [version {v}] of the License",
        )
        for v in (2, 3)
    ),
    Template("lgpl", "the GNU [Lesser General Public License]"),
    Template("agpl", "the GNU [Affero General Public License]"),
    Template("mpl-2.0", "the terms of the [Mozilla Public License], v. [2.0]"),
    Template("epl", "under the terms of the [Eclipse Public License]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    *(
        Template(f"cc-{terms}-{v}.0", f"Licensed under [CC {terms} {v}.0]")
        for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for v in (2, 3, 4)
    ),
    Template("all-rights-reserved", "[All rights reserved]", 0.5),
)
