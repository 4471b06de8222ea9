"""Default training and reference texts for the licence classifier. Callers can supply their own templates."""

# Templates per licence family: names, identifiers and sentences from the published text or standard notice.
TEMPLATES = {
    "AGPL": (
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
        "Licensed under the GNU AGPL",
        "Licensed under AGPLv3",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International",
        "Creative Commons Attribution License",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
        "creativecommons.org/licenses/by-nc/4.0",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
        "creativecommons.org/licenses/by-nd/4.0",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International",
        "creativecommons.org/licenses/by-sa/4.0",
    ),
    "GPL": (
        "GNU General Public License",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
        "Licensed under the GNU GPL",
        "Licensed under GPLv2",
        "Licensed under GPLv3",
    ),
    "ISC": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-3.0",
        "Licensed under the GNU LGPL",
    ),
    "MIT": (
        "MIT License",
        "Licensed under MIT",
        "SPDX-License-Identifier: MIT",
        "opensource.org/licenses/MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "MPL": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "mozilla.org/MPL/2.0",
    ),
    "Proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ),
    "Public-Domain": (
        "CC0 1.0",
        "Creative Commons Zero",
        "SPDX-License-Identifier: Unlicense",
        "dedicated to the public domain",
        "released into the public domain",
    ),
}

# Generic wording that can surround any licence name, so it must not be predictive of a single family.
NOTICE_FORMATS = (
    "{}",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under {}, version 3.",
    "Distributed under the terms of the {}; see the file LICENSE for details.",
    "Copyright (c) 2020 the authors. {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} "
    "as published by the Free Software Foundation, either version 2 of the License, or any later version.",
)

# Synthetic sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "She renewed her driving license at the public office.",
    "The general public is invited; all seats are reserved.",
    "All human rights apply to any person, with or without a permit.",
    "He studied at MIT and now works on the Apache web server, version 2.0.",
    "Er kam mit dem Zug, und alle waren da.",
    "Mozilla released version 4.0 of its browser for GNU and BSD systems.",
    "The creative team met in the commons of the international library.",
    "Please send a copy by mail and CC the office in Raleigh, NC.",
    "The domain name was dedicated to the use of the public.",
    "Parking is free of charge with permission of the licensed operator.",
)
