"""Default license families for scanning, and synthetic labelled paragraphs generated from their notices."""

import random
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

UNKNOWN = "unknown"

# Each family's common names and excerpts from its public license text.
NOTICES = {
    "agpl": ("GNU Affero General Public License", "AGPL-3.0", "AGPLv3", "GNU AGPL"),
    "apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache Software License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License",
    ),
    "bsd": (
        "BSD License",
        "BSD 3-Clause",
        "BSD 2-Clause",
        "BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "mit": (
        "MIT License",
        "MIT Licence",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
    ),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
    "public-domain": (
        "CC0 1.0",
        "The Unlicense",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
}

# Templates for embedding a license name in a sentence. Notices longer than MAX_NAME_WORDS are already sentences.
MAX_NAME_WORDS = 7
SENTENCE_TEMPLATES = (
    "{}.",
    "{}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Copyright (c) 2021 the authors. {}.",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Distributed under the terms of the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation, either version 3 of the License, or any later version.",
)

# Licenses outside the known families, and synthetic sentences that use license terms in unrelated contexts.
UNKNOWN_LICENSE_NAMES = (
    "Example License",
    "Site License, version 2",
    "Open Data License 1.0",
    "terms of use",
    "same license",
)
HARD_NEGATIVES = (
    "They studied at MIT and now have a driving license.",
    "The Apache web server, version 2.0, answers most requests.",
    "A general meeting is open to the public.",
    "All seats are reserved, and the rights of members remain.",
    "The gnu is a lesser known antelope.",
    "The letter was sent by post, with a cc to the library.",
    "Creative people met in the commons to talk about attribution.",
    "Mozilla released version 3 of its software on BSD and other systems.",
    "The public may register a domain free of charge.",
    "Permission was granted to use the source of the river.",
    "The shop lost its license under a confidential agreement.",
)
FILLER_WORDS = "a an and are as at be by for from has in is it not of on or that the this to was with you xyz".split()


def generate_notice_examples(
    spark: SparkSession,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    per_family: int = 200,
) -> DataFrame:
    """Generate synthetic ``text`` and ``family`` rows: notices in varied wording and context, plus unknown examples."""
    rng = random.Random(0)

    def augment_notice(notice: str) -> str:
        if len(notice.split()) <= MAX_NAME_WORDS:
            return rng.choice(SENTENCE_TEMPLATES).format(notice)
        return " ".join(word for word in notice.split() if rng.random() > 0.1)

    def add_filler(text: str) -> str:
        prefix, suffix = (
            rng.choices(FILLER_WORDS, k=rng.choice((0, 0, 0, 3, 20, 60)))
            for _ in range(2)
        )
        return " ".join([*prefix, text, *suffix])

    def sample_unknown_text() -> str:
        return rng.choice(
            (
                "",
                rng.choice(HARD_NEGATIVES),
                augment_notice(rng.choice(UNKNOWN_LICENSE_NAMES)),
            )
        )

    rows = [
        (augment_notice(rng.choice(notices[family])), family)
        for family in notices
        for _ in range(per_family)
    ]
    rows += [(sample_unknown_text(), UNKNOWN) for _ in range(len(rows) // 2)]
    return spark.createDataFrame(
        [(add_filler(text), family) for text, family in rows],
        "text string, family string",
    )
