"""License notice templates and negative examples for the license classifier.

Square brackets mark the key phrase of a template, which must appear verbatim in a text.
"""

# License names and aliases, by license family.
LICENSE_NAMES = {
    "MIT": ("the [MIT License]", "the [MIT licence]", "the [Expat License]"),
    "BSD": (
        "the [BSD License]",
        "the [BSD 2-Clause] License",
        "the [BSD 3-Clause] License",
    ),
    "Apache": (
        "the [Apache License]",
        "the [Apache License], Version 2.0",
        "the [Apache 2.0] license",
    ),
    "GPL": (
        "the [GNU General Public License]",
        "the [GNU GPL]",
        "the [GPLv2]",
        "the [GPLv3]",
    ),
    "LGPL": (
        "the GNU [Lesser General Public License]",
        "the [GNU LGPL]",
        "the [LGPLv3]",
    ),
    "AGPL": (
        "the GNU [Affero General Public License]",
        "the [GNU AGPL]",
        "the [AGPLv3]",
    ),
    "GFDL": ("the [GNU Free Documentation License]", "the [GNU FDL]"),
    "MPL": ("the [Mozilla Public License]", "the [MPL 2.0]"),
    "CC-BY": (
        "[CC BY 3.0]",
        "[CC BY 4.0]",
        "a [Creative Commons Attribution 4.0] License",
    ),
    "CC-BY-SA": (
        "[CC BY-SA]",
        "[CC BY-SA] 4.0",
        "a [Creative Commons Attribution-ShareAlike] License",
    ),
    "CC-BY-ND": (
        "[CC BY-ND]",
        "[CC BY-ND] 4.0",
        "a [Creative Commons Attribution-NoDerivatives] License",
    ),
    "CC-BY-NC": (
        "[CC BY-NC]",
        "[CC BY-NC] 4.0",
        "[CC BY-NC]-SA 4.0",
        "[CC BY-NC]-ND 4.0",
        "a [Creative Commons Attribution-NonCommercial] License",
        "a [Creative Commons Attribution-NonCommercial]-ShareAlike 4.0 License",
        "a [Creative Commons Attribution-NonCommercial]-NoDerivatives 4.0 License",
    ),
    "public-domain": ("[CC0]", "[CC0] 1.0 Universal", "the [Unlicense]"),
}

# Names of licenses that belong to none of these families.
OTHER_LICENSE_NAMES = (
    "the License",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the ISC licence",
    "the Common Development and Distribution License",
    "the European Union Public Licence",
    "the Microsoft Public License",
    "the Nethack General Public License",
    "the Open Database License",
    "the SIL Open Font License",
    "a Creative Commons Sampling Plus 1.0 License",
    "a separate written agreement",
)

# Sentence patterns that grant the named license.
GRANTS = (
    "Licensed under {}.",
    "Released under {}.",
    "Published under {}.",
    "Available under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}; see the file LICENSE for details.",
    "You may use it under {}, version 3 or any later version.",
)

# Sentence patterns that name a license but negate the grant.
NEGATED_GRANTS = (
    "This project is [not] licensed under {}.",
    "This work is [not] released under {}.",
    "It is [no longer] available under {}.",
    "It was [never] published under {}.",
    "It may [not] be distributed under the terms of {}.",
)

# Characteristic sentences from the license texts and their standard notices.
CLAUSES = {
    "MIT": (
        "SPDX-[License-Identifier: MIT]",
        "[Permission is hereby granted, free of charge, to any person obtaining a copy of this]",
    ),
    "BSD": (
        "SPDX-[License-Identifier: BSD]-3-Clause",
        "[Redistribution and use in source and binary forms], with or without modification",
    ),
    "Apache": (
        "SPDX-[License-Identifier: Apache]-2.0",
        "[Licensed to the Apache Software Foundation] under one or more license agreements",
    ),
    "GPL": (
        "SPDX-[License-Identifier: GPL]-3.0",
        "You should have received a copy of the [GNU General Public License]",
    ),
    "LGPL": (
        "SPDX-[License-Identifier: LGPL]-3.0",
        "You should have received a copy of the GNU [Lesser General Public License]",
    ),
    "AGPL": (
        "SPDX-[License-Identifier: AGPL]-3.0",
        "You should have received a copy of the GNU [Affero General Public License]",
    ),
    "GFDL": (
        "[Permission is granted to copy, distribute and/or modify this document]",
    ),
    "MPL": (
        "SPDX-[License-Identifier: MPL]-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License]",
    ),
    "public-domain": (
        "This work is [dedicated to the public domain].",
        "This is free and unencumbered software [released into the public domain].",
    ),
    "proprietary": (
        "[All rights reserved].",
        "Copyright by the authors. [All rights reserved].",
        "[Alle Rechte vorbehalten].",
        "[Tous droits réservés].",
        "[Todos los derechos reservados].",
        "[No part of this publication may be reproduced] without prior written permission.",
        "[Unauthorized copying of this file] is strictly prohibited.",
    ),
}

# Sentences that use license vocabulary but neither grant nor reserve any rights.
HARD_NEGATIVES = (
    "You need a driving license to rent a car.",
    "The bar is licensed under the laws of the state.",
    "The prisoner was released under the terms of the treaty.",
    "The book was published under a pen name.",
    "The form is available under the second tab.",
    "The study at MIT was released to the general public.",
    "The Apache web server is available in version 2.0.",
    "The GNU compiler runs on BSD and on other systems.",
    "Mozilla has released a later version of the browser.",
    "Creative Commons is an organisation.",
    "All seats are reserved, and the rights of all are equal.",
    "This work is in the file, see the details.",
    "Put the team in cc by Monday.",
)


def build_templates() -> list[tuple[str, str]]:
    """Return all built-in notice templates as (family, text) pairs."""
    aliases = [
        (family, name) for family, names in LICENSE_NAMES.items() for name in names
    ]
    grants = [
        (family, grant.format(name)) for family, name in aliases for grant in GRANTS
    ]
    return grants + [
        (family, text) for family, texts in CLAUSES.items() for text in texts
    ]


def build_negative_examples() -> list[list[str]]:
    """Return three example groups: hard negatives, grants of other licenses and negated grants."""
    known_names = [name for names in LICENSE_NAMES.values() for name in names]
    return [
        list(HARD_NEGATIVES),
        [grant.format(name) for name in OTHER_LICENSE_NAMES for grant in GRANTS],
        [negation.format(name) for name in known_names for negation in NEGATED_GRANTS],
    ]
