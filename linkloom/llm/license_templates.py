"""Default license names and standard notices used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies the license ``label``. Matching ignores case and punctuation.

    A template with ``key_phrases`` is a notice: those phrases must match exactly, while the rest
    allows minor edits. A template without them is a mention, which must match in full.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name reported in matches: ``<label> notice`` for a notice, the text for a mention."""
        return f"{self.label} notice" if self.key_phrases else self.text


# Common names and identifiers of public licenses.
MENTIONS = (
    LicenseTemplate("mit", "mit license"),
    LicenseTemplate("apache", "apache license"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("lgpl", "lesser general public license"),
    LicenseTemplate("agpl", "affero general public license"),
    LicenseTemplate("mpl", "mozilla public license"),
    LicenseTemplate("epl", "eclipse public license"),
    LicenseTemplate("bsd", "bsd license"),
    LicenseTemplate("isc", "isc license"),
    LicenseTemplate("cc0", "cc0 1.0"),
    LicenseTemplate("cc-by", "cc by 4.0"),
    LicenseTemplate("cc-by", "creative commons attribution 4.0"),
    LicenseTemplate("cc-by-sa", "cc by-sa"),
    LicenseTemplate("cc-by-sa", "creative commons attribution-sharealike"),
    LicenseTemplate("cc-by-nc", "cc by-nc"),
    LicenseTemplate("cc-by-nc", "creative commons attribution-noncommercial"),
    LicenseTemplate("cc-by-nd", "cc by-nd"),
    LicenseTemplate("mit", "spdx-license-identifier: mit"),
    LicenseTemplate("apache", "spdx-license-identifier: apache"),
    LicenseTemplate("gpl", "spdx-license-identifier: gpl"),
    LicenseTemplate("bsd", "spdx-license-identifier: bsd"),
    LicenseTemplate("all-rights-reserved", "all rights reserved"),
)

# The opening sentences of each license's standard file header.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License",
        ("apache", "in compliance with"),
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
        ("redistribute it", "gnu general public"),
    ),
    LicenseTemplate(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
        ("redistribute it", "gnu lesser general public"),
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
        ("subject to the terms", "mozilla public"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = MENTIONS + NOTICES
