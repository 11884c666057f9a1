"""License names, notices and grants by label, in the template markup of the SPDX License List.

Matching ignores case and punctuation. A label may have several templates.
"""

# Licenses mentioned by name only.
NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_VERSION = "<<beginOptional>>Version<<endOptional>>"
_HOLDER = '<<var;name="holder";original="the copyright holder">>'
_SOFTWARE = '<<var;name="subject";original="Software";words=2>>'
_BY_THE_FOUNDATION = (
    "<<beginOptional>>as published by the Free Software Foundation; "
    "<<beginOptional>>either<<endOptional>><<endOptional>>"
)

# One-sentence notices that specify a version or variant.
NOTICES = (
    (
        "apache-2.0",
        f"Apache <<beginOptional>>Software<<endOptional>> License, {_VERSION} 2.0",
    ),
    ("gpl-2.0", f"GNU General Public License {_BY_THE_FOUNDATION} version 2"),
    ("gpl-3.0", f"GNU General Public License {_BY_THE_FOUNDATION} version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    (
        "mpl-2.0",
        'Mozilla Public License, <<var;name="version";original="v.";words=1>> 2.0',
    ),
    ("cc-by-4.0", "CC BY 4.0"),
    (
        "cc-by-4.0",
        "Creative Commons Attribution 4.0 <<beginOptional>>International<<endOptional>>",
    ),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    (
        "rights-reserved",
        f"<<beginOptional>>Copyright {_HOLDER}<<endOptional>> All rights reserved.",
    ),
)

# Grant clauses of short licenses, which often appear without the license name.
GRANTS = (
    (
        "mit",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        <<beginOptional>>and associated documentation files<<endOptional>> (the "{_SOFTWARE}"), to deal
        in the {_SOFTWARE} without restriction, including <<beginOptional>>without limitation
        <<endOptional>> the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: <<var;name="bullet";original="1.";words=1>>
        Redistributions of source code must retain the <<beginOptional>>above<<endOptional>> copyright
        notice, this list of conditions and the following disclaimer.""",
    ),
    (
        "bsd-3-clause",
        f"""Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or
        promote products derived from this {_SOFTWARE} without <<beginOptional>>specific<<endOptional>>
        prior written permission.""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*NAMES, *NOTICES, *GRANTS)
