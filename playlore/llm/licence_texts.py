"""Training data for the licence classifier and reference templates for checking its predictions."""

import re
from itertools import pairwise

UNKNOWN_FAMILY = "unknown"

# Names used to cite each licence family.
LICENCE_NAMES = {
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache-2.0",
        "Apache Software License",
    ),
    "MIT": ("MIT License", "Expat License"),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
    ),
    "ISC": ("ISC License",),
    "MPL": ("Mozilla Public License", "MPL 2.0"),
    "EPL": ("Eclipse Public License", "EPL 2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL 3.0",
        "GPL 2.0",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ),
    "AGPL": ("GNU Affero General Public License", "AGPL", "AGPLv3"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
    ),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "public-domain": (
        "CC0",
        "Creative Commons Zero",
        "Unlicense",
        "Public Domain Dedication",
    ),
}

# Sentence templates for citing a licence, and optional suffixes for the licence name.
CITATION_TEMPLATES = (
    "{}",
    "Image credit: Jo Sample ({})",
    "Source code and documentation: {}",
    "Read the {} for details.",
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This file is distributed under the terms of the {}.",
    "Content is available under {} unless otherwise noted.",
    "SPDX-License-Identifier: {}",
    "Copyright 2020 the authors. All rights reserved. Use is governed by the {}.",
)
VERSION_SUFFIXES = ("", ", version 3", " 4.0 International")

# Excerpts from each family's licence text or standard notice that grant or withhold rights.
LICENCE_NOTICES = {
    "Apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {LICENCE_NAMES[family][0]} as published by the Free Software Foundation",
        )
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ),
}

# Synthetic sentences that grant no licence, although many contain licence vocabulary.
NEGATIVE_EXAMPLES = (
    "She renewed her driving license at the county office.",
    "The restaurant is fully licensed and open to the general public.",
    "He studied at MIT before he released his first album.",
    "Er kam mit dem Zug, und alle waren mit ihm zufrieden.",
    "The Apache helicopter was flown under the terms of a treaty.",
    "Install the Apache web server, version 2.4, and restart it.",
    "The gnu is a large antelope that lives on open plains.",
    "All seats are reserved for members of the library.",
    "Human rights groups published a copy of the report.",
    "Please cc the team by Friday, and attach the source file.",
    "The eclipse was visible to the public free of charge.",
    "Permission to build was granted without any conditions.",
    "The House of Commons debated support for creative work.",
    "The attribution of this painting is subject to debate.",
    "Register a domain name before the program is released.",
    "This software writes binary files, and its documentation is available online.",
    "The foundation distributed free meals to any person in need.",
    "Smoking is strictly prohibited in this part of the building.",
    "Tous les enfants ont des droits, et sa famille le sait.",
    "Todos los asientos de la sala están libres.",
    "The operating system began as a BSD variant.",
    "A lesser author would not have written this work.",
    "The prisoner was released under the new law in 2020.",
    "Prices rose by 4.0 percent, and wages by 2.0 or 3.0 percent.",
    "Licensed under the supervision of the state medical board.",
    "This work is licensed under the terms agreed with the customer.",
    "Thank you for reading, and see the next page for more.",
    "The weather stayed mild for most of the week.",
)

TEMPLATES = {
    family: LICENCE_NAMES.get(family, ()) + LICENCE_NOTICES.get(family, ())
    for family in LICENCE_NAMES | LICENCE_NOTICES
}


def build_labelled_paragraphs() -> list[tuple[str, str]]:
    """Build (family, paragraph) training pairs from citations, notices and negative examples."""
    citations = [
        (
            family,
            template.format(name + VERSION_SUFFIXES[(i + j) % len(VERSION_SUFFIXES)]),
        )
        for family, names in LICENCE_NAMES.items()
        for i, name in enumerate(names)
        for j, template in enumerate(CITATION_TEMPLATES)
    ]
    sentences = [
        (family, notice)
        for family, notices in LICENCE_NOTICES.items()
        for notice in notices
    ]
    sentences += [(UNKNOWN_FAMILY, sentence) for sentence in NEGATIVE_EXAMPLES]

    def prepend_distractors(
        examples: list[tuple[str, str]], num_variants: int
    ) -> list[tuple[str, str]]:
        return [
            (
                family,
                f"{NEGATIVE_EXAMPLES[(5 * i + 3 * variant) % len(NEGATIVE_EXAMPLES)]} {text}",
            )
            for i, (family, text) in enumerate(examples)
            for variant in range(num_variants)
        ]

    with_copyright = [
        (family, f"Copyright 2020 the authors. {text}") for family, text in sentences
    ]
    with_distractors = prepend_distractors(citations, 1) + prepend_distractors(
        sentences, 8
    )
    return (
        citations
        + sentences
        + with_copyright
        + with_distractors
        + _build_hard_negatives()
    )


def _build_hard_negatives() -> list[tuple[str, str]]:
    """Build negative examples in which words from a licence name appear alone or non-adjacent."""
    names = [name for family_names in LICENCE_NAMES.values() for name in family_names]
    bigrams = {
        bigram for name in names for bigram in pairwise(re.findall(r"\w+", name))
    }
    return [
        (UNKNOWN_FAMILY, text)
        for first, second in sorted(bigrams)
        for text in (
            first,
            second,
            f"{first} perhaps {second}",
            f"{second} meanwhile {first}",
        )
    ]
