"""Full license texts and common license notices, keyed by SPDX identifier.

Each text file is named after its identifier. Variants of a text add a suffix after an ``@``.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from deckspark.llm.corpus import create_literal_table, get_resource

_FILE_SUFFIX_PATTERN = r"(@.*)?\.txt$"

# Short notices and the opening sentences of standard license headers.
NOTICES = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
]
# GNU licenses with their versions, and Creative Commons terms with their full names.
GNU_LICENSES = [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def get_notice_texts() -> list[tuple[str, str]]:
    """Return all built-in license notices as ``(spdx_id, text)`` pairs."""
    texts = list(NOTICES)
    for spdx_id, variant, version in GNU_LICENSES:
        name = f"the GNU {variant} Public License"
        header = (
            f"you can redistribute it and/or modify it under the terms of {name} as published by"
            f" the Free Software Foundation, either version {version} of the License"
        )
        short_notice = f"This work is licensed under {name}, version {version}."
        texts += [(spdx_id, short_notice), (spdx_id, header)]
    for terms, name in CREATIVE_COMMONS_TERMS.items():
        long_notice = (
            f"licensed under a Creative Commons {name} 4.0 International License"
        )
        texts += [
            (f"CC-{terms}-4.0", text)
            for text in (f"Licensed under CC {terms} 4.0.", long_notice)
        ]
    return texts


def load_full_texts() -> list[tuple[str, str]]:
    """Load the full text of each bundled license as ``(spdx_id, text)`` pairs."""
    files = sorted(get_resource("licenses").iterdir(), key=lambda file: file.name)
    return [
        (re.sub(_FILE_SUFFIX_PATTERN, "", file.name), file.read_text("utf-8"))
        for file in files
    ]


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notices and full license texts as a ``license, text`` DataFrame."""
    return create_literal_table(
        spark, get_notice_texts() + load_full_texts(), "license string, text string"
    )


def read_templates(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of ``.txt`` files (e.g. the SPDX list) as a ``license, text`` DataFrame."""
    texts = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return texts.select(
        regexp_replace(file_name, _FILE_SUFFIX_PATTERN, ""), "value"
    ).toDF("license", "text")
