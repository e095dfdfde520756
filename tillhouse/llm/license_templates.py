"""Default patterns for licence scanning: key phrases and the standard notices of common licences."""

#: (label, phrase) pairs. A phrase matches wherever its words appear consecutively.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# GNU licence names by label, and their recommended notice.
_GNU_LICENSES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public
    License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
    later version."""

# Creative Commons licence names by label.
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

#: (label, template) pairs. A template matches wherever most of its words appear in order.
TEMPLATES = (
    (
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    ("apache-2.0", "under the Apache License, Version 2.0"),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    ("cc0", "CC0 1.0 Universal"),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
        above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    ),
    ("mit", "under the MIT License"),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *((label, _GNU_NOTICE.format(name)) for label, name in _GNU_LICENSES.items()),
    *(
        (label, f"under the GNU {name} Public License")
        for label, name in _GNU_LICENSES.items()
    ),
    *(
        (label, f"under a Creative Commons {name}")
        for label, name in _CREATIVE_COMMONS.items()
    ),
    *((label, f"licensed under {label}") for label in _CREATIVE_COMMONS),
)
